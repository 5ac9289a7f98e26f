"""Test corpus queries on the sample tables against reference SQL, the tokenizer and held-out labels."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import encode_with_reference
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_same_rows
from tickloom.llm import queries, statements

SQL_BY_QUERY = {
    queries.near_dedup: statements.NEAR_DEDUP,
    queries.line_dedup: statements.LINE_DEDUP,
    queries.quality_rules: statements.QUALITY_RULES,
    queries.decontamination: statements.DECONTAMINATION,
}
QUERIES_WITHOUT_SQL = [
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.language_id,
    queries.html_extraction,
    queries.token_files,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, sample_dir).toArrow(), query)
            for query in [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL]
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def tables(sample_dir) -> dict[str, pa.Table]:
    names = "documents", "benchmark", "labels", "pages"
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in names}


def join_result_to_input(
    result: pa.Table, input_table: pa.Table, join_key: str = "doc_id"
):
    return (
        input_table.to_pandas()
        .merge(result.to_pandas(), "left", join_key, validate="1:1")
        .sort_values(join_key)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, tables, query):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        assert_same_rows(results(query), pa.table(connection.sql(SQL_BY_QUERY[query])))


def test_token_checksums_match_reference_tokenizer(results, tables):
    encoded = join_result_to_input(results(queries.bpe_round_trip), tables["documents"])
    written = join_result_to_input(results(queries.token_files), tables["documents"])
    expected_ids = encode_with_reference(encoded.text)
    serialized_ids = (",".join(map(str, token_ids)) for token_ids in expected_ids)
    assert list(encoded.ids_sha256) == [
        sha256(text.encode()).hexdigest() for text in serialized_ids
    ]
    assert list(encoded.decoded_sha256) == [
        sha256(t.encode()).hexdigest() for t in encoded.text
    ]
    assert list(written.ids_crc32) == [
        zlib.crc32(np.array([*token_ids, 2], "<u4")) for token_ids in expected_ids
    ]
    assert list(written.start + written.n_tokens) == list(
        (encoded.n_tokens + 1).cumsum()
    )


def test_substring_dedup_matches_brute_force(results, tables):
    actual = join_result_to_input(results(queries.substring_dedup), tables["documents"])
    expected = [
        (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(span_bounds) // 2,
            sha256(kept_bytes).hexdigest(),
        )
        for _, n_bytes, kept_bytes, *span_bounds in brute_force_substring_dedup(
            list(zip(actual.doc_id, actual.text)), 400
        )
    ]
    assert (
        list(zip(actual.n_bytes, actual.n_removed, actual.n_spans, actual.kept_sha256))
        == expected
    )


def test_language_id_accuracy_on_held_out_set(results, tables):
    predictions = join_result_to_input(
        results(queries.language_id), tables["documents"]
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_toxicity_metrics_on_held_out_set(spark, sample_dir):
    # The smaller sample has too few toxic examples to cover the insults in its rarer languages.
    data_dir = Path(sample_dir).with_name("sf0.1")
    scores = queries.toxicity(spark, str(data_dir)).toArrow()
    held_out = join_result_to_input(
        scores, pq.read_table(data_dir / "labels.parquet")
    ).query("held_out")
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives > 0.9 * held_out.predicted.sum()
        and true_positives > 0.8 * held_out.toxic.sum()
    )
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.02


def test_html_extraction_returns_article_text(results, tables):
    actual = join_result_to_input(
        results(queries.html_extraction), tables["pages"], "page_id"
    )
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in actual.html
    )
    plain_texts = (
        html.unescape(re.sub("<[^>]*>", " ", article)) for article in articles
    )
    assert list(actual.text) == [" ".join(text.split()) for text in plain_texts]
