"""Test Viterbi decoding against brute force, and language identification on synthetic languages."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_records
from tickloom.llm.arrays import RaggedArray, lengths_to_offsets
from tickloom.llm.language import identify_languages, fit_language_model
from tickloom.llm.viterbi import viterbi_decode

SYLLABLES = {
    "north": "ska ver tor und gen sch ei ra".split(),
    "south": "ción la do mi que ta os ra".split(),
    "east": "да но ски про ве ли".split(),
    "far": list("山川日月水火木金土"),
}


def generate_language_text(language: str, seed: object, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(lang, i, 80), None, lang)
        for lang in SYLLABLES
        for i in range(8)
    ]
    rows += [
        (1, None, None, "north"),
        (2, "12 34", None, "digits"),
        *make_edge_case_documents(),
    ]
    return fit_language_model(documents(spark, rows))


@pytest.mark.parametrize("penalty", [0, 3, 8, 100])
def test_viterbi_path_maximizes_score(penalty):
    def score_path(emissions: np.ndarray, path) -> int:
        n_switches = np.count_nonzero(np.diff(path))
        return (
            sum(step_scores[label] for step_scores, label in zip(emissions, path))
            - penalty * n_switches
        )

    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets(rng.integers(7, size=25))
    scores = RaggedArray(rng.integers(-9, 9, size=(offsets[-1], 3)), offsets)
    for emissions, path in zip(
        scores, RaggedArray(viterbi_decode(scores, penalty), offsets)
    ):
        all_paths = product(range(3), repeat=len(path))
        assert score_path(emissions, path) == max(
            score_path(emissions, candidate) for candidate in all_paths
        )


def test_spans_split_on_language_changes_but_ignore_single_loanword(spark, model):
    segments = [("south", 30), ("north", 60), ("east", 1), ("far", 5)]
    texts = [
        generate_language_text(language, "mixed", n_words)
        for language, n_words in segments
    ]
    loanword_text = f"{generate_language_text('north', 'a', 20)} la {generate_language_text('north', 'b', 20)}".upper()
    docs = documents(spark, [(0, "🙂 " + ". ".join(texts)), (1, loanword_text)])
    mixed_row, loanword_row = to_records(
        identify_languages(docs, model).orderBy("doc_id")
    )

    mixed_text = "🙂 " + ". ".join(texts)
    spans = [
        (span["lang"], mixed_text[span["start"] : span["stop"]])
        for span in mixed_row["spans"]
    ]
    assert spans == [(language, text) for (language, _), text in zip(segments, texts)]
    assert mixed_row["lang_pred"] == "north" and 0.5 < mixed_row["score"] < 0.8
    assert [span["lang"] for span in loanword_row["spans"]] == [
        "north"
    ] and loanword_row["score"] > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 ½ _ \u0301 ..."), (2, "ελληνικά")]
    predictions = to_records(identify_languages(documents(spark, rows), model))
    assert model.languages == sorted(SYLLABLES)
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    undetermined = [row for row in predictions if row["lang_pred"] not in SYLLABLES]
    assert {row["doc_id"] for row in undetermined} == {-5, -4, -3, None, 1}
    assert {
        (row["lang_pred"], row["score"], *row["spans"]) for row in undetermined
    } == {("und", 0)}


def test_handles_empty_input_or_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_model = fit_language_model(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "word"), (2, None)]), untrained_model
    )
    assert count_rows(predictions_df, "lang_pred") == {("und",): 2}
