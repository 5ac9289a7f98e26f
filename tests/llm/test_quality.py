"""Tests for document quality metrics and per-host boilerplate removal."""

from collections import Counter

from tests.llm.corpus import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import to_records
from tickloom.llm.quality import METRIC_COLUMNS, QualityRules, apply_quality_rules


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    repeated_ngram_text = "a b c d e f g h i j a b c d e"
    texts = [
        "x " * 5,
        "x " * 6,
        "#1 $2 <b> 50% a|b & *\n \n \nsame\nsame\nSame\nsame ",
        *(
            f"{repeated_ngram_text} " + " ".join(map(str, range(n_extra_words)))
            for n_extra_words in (34, 35)
        ),
        *(generate_text(seed, 300, "ab") for seed in range(5)),
        "la " * 50_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = apply_quality_rules(documents(spark, rows))
    actual = count_rows(result_df, "doc_id", "text", *METRIC_COLUMNS, "base_failed")
    assert actual == Counter(
        (doc_id, text, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_boilerplate_is_detected_per_host_ignoring_duplicate_documents(spark):
    footer = generate_text("footer", 40)
    rare_line = generate_text("rarer", 9)
    footer_variants = [footer, footer.upper(), " " + footer.replace(" ", "\t ")]
    rows = [
        (i, f"{generate_text(i, 30)}\n\n{footer_variants[i % 3]}", "big")
        for i in range(12)
    ]
    rows += [
        (20 + i, f"{rare_line}\n{generate_text(20 + i, 30)}", "big") for i in range(6)
    ]
    rows += [
        (30, f"{footer}\n{generate_text(30, 12)}", "big"),
        (31, f"{footer}\n{generate_text(31, 12)}", "small"),
    ]
    rows += [(40 + i, generate_text("copied", 30), "big") for i in range(30)]
    rows += [(None, f"{footer}\n{generate_text(i, 20)}", None) for i in range(6)] * 2

    result_df = apply_quality_rules(
        documents(spark, rows), QualityRules(max_line_share=0.4)
    )
    records = to_records(result_df)
    by_id = {row["doc_id"]: row for row in records}
    assert len(records) == len(rows)
    assert [row["doc_id"] for row in records if not row["kept"]] == [30]
    assert by_id[30]["depleted"] and by_id[30]["n_template_words"] == 40
    assert [by_id[i]["text"] for i in range(12)] == [
        f"{generate_text(i, 30)}\n" for i in range(12)
    ]
    trimmed_ids = {row["doc_id"] for row in records if row["n_template_lines"] == 1}
    assert trimmed_ids == {*range(12), 30, None}
    assert by_id[0]["words"] == "words" and result_df.columns.count("kept") == 1


def test_empty_input_returns_empty_result(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
