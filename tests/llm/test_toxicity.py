"""Test block-max search against a full scan and the toxicity classifier on synthetic insults."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_records
from tickloom.llm.arrays import RaggedArray
from tickloom.llm.block_max import ENTRY_DTYPE, BlockMaxIndex
from tickloom.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Made-up words used as placeholders for real insults.
INSULTS = ["blorp", "grizzle", "snarf", "wumpus"]


def to_sparse_vectors(matrix: np.ndarray) -> RaggedArray:
    rows = [
        np.array([(term, row[term]) for term in np.flatnonzero(row)], ENTRY_DTYPE)
        for row in matrix
    ]
    return RaggedArray.of_arrays(rows, ENTRY_DTYPE)


def make_document_text(doc_id: int) -> str:
    insults = (
        random.Random(doc_id).choices(INSULTS, k=1 + doc_id % 3)
        if doc_id % 5 == 0
        else []
    )
    return f"{generate_text(doc_id, 40)} {'! '.join(insults).upper()}"


def test_block_max_search_is_exact_with_ties_and_skips_blocks():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 9, (size, 40)) * (rng.random((size, 40)) < 0.05)
        for size in (999, 1100)
    )
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    index = BlockMaxIndex.build(to_sparse_vectors(vectors), n_terms=40, block_size=16)
    neighbor_ids, scores, n_visited_blocks = index.search(
        to_sparse_vectors(queries), k=5
    )

    dot_products = queries @ vectors.T
    expected_top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert (scores == np.take_along_axis(dot_products, expected_top_k, axis=1)).all()
    assert (neighbor_ids == np.where(scores > 0, expected_top_k, -1)).all()
    assert n_visited_blocks < 0.5 * np.count_nonzero(queries @ index.maxima)


def test_classifies_unseen_documents_and_returns_evidence(spark):
    rows = [(i, make_document_text(i)) for i in range(400)] + make_edge_case_documents()
    rows.append((500, f"{generate_text('long', 30_000)} snarf"))
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [(1, None), (None, 1), (777, 1), (0, 1), (-5, 0), (-4, 1), (9001, 0)]
    docs_df = documents(spark, rows)
    labels_df = with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    model = fit_toxicity(docs_df, labels_df, ToxicitySettings(max_examples=250))
    predictions = to_records(score_toxicity(docs_df, model))

    assert model.vocabulary.terms == INSULTS and 240 < model.n_examples.sum() <= 250
    doc_frequency = sum("blorp" in (text or "").lower() for _, text in rows)
    assert model.vocabulary.idf[0] == pytest.approx(
        np.log((len(rows) + 1) / (doc_frequency + 0.5))
    )
    assert len(predictions) == len(rows)
    assert {row["doc_id"] for row in predictions if row["score"] > 0.1} == {
        *range(0, 400, 5),
        500,
    }
    for row in predictions:
        assert sum(entry["votes"] for entry in row["evidence"]) in (0, 15)
        if row["terms"]:
            nearest = row["evidence"][0]
            assert row["score"] > 0.9 and nearest["example_id"] in range(0, 300, 5)
            assert any(
                term.upper() in make_document_text(nearest["example_id"])
                for term in row["terms"]
            )


@pytest.mark.parametrize("rows", [[], [(1, "snarf")]])
def test_scores_are_low_without_training_examples(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, [], LABELS_SCHEMA))
    )
    assert [row["score"] < 0.05 for row in to_records(scored_df)] == [True] * len(rows)
