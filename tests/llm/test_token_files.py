"""Tests for directly addressable codes and round-tripping a corpus through token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    count_rows,
    documents,
    encode_with_reference,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, to_records, session_settings
from tickloom.llm.direct_codes import DirectCodes, compute_optimal_widths, encode
from tickloom.llm.token_files import TokenFiles, write_token_files


@pytest.mark.parametrize("size", [0, 1, 63, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 9, 16, 32])
def test_direct_codes_support_random_access_and_range_reads(size, bits):
    rng = np.random.default_rng(size)
    values = rng.integers(2**bits, size=size) >> rng.integers(bits + 1, size=size)
    codes = DirectCodes(encode(values))
    positions = rng.permutation(size)
    assert len(codes) == size
    assert codes.take(positions).tolist() == values[positions].tolist()
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(size + 1, size=(9, 2))),
    ]:
        assert codes.read(start, stop).tolist() == values[start:stop].tolist()


def test_small_values_are_encoded_compactly():
    values = np.tile([3] * 99 + [60_000], 100)
    assert compute_optimal_widths(values)[0] == 2
    assert 8 * len(encode(values)) < 3.5 * len(values)


def test_rejects_corrupt_buffers_and_out_of_range_positions():
    buffer = encode(np.arange(1000))
    for corrupt_buffer in (buffer[:-8], b"x" + buffer[1:]):
        with pytest.raises(ValueError):
            DirectCodes(corrupt_buffer)
    with pytest.raises(IndexError):
        DirectCodes(buffer).take([1000])


def test_token_files_store_all_documents_in_order_with_random_access(spark, tmp_path):
    rows = [
        (i * 37 % 101, generate_text(i, i)) for i in range(60)
    ] + make_edge_case_documents()
    path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), path, end_id=2)
    files = TokenFiles(spark, path)
    records = sorted(to_records(files.documents()), key=lambda row: row["start"])

    assert files.index.count() > 4
    assert Counter((row["doc_id"], *row["ids"]) for row in records) == Counter(
        (doc_id, *ids, 2)
        for (doc_id, _), ids in zip(
            rows, encode_with_reference(text for _, text in rows)
        )
    )
    doc_ids = [row["doc_id"] for row in records]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row["start"] for row in records] == [
        0,
        *accumulate(r["n_tokens"] for r in records),
    ][:-1]
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in records
    )

    tokens = [token for row in records for token in row["ids"]]
    valid_positions = {
        *range(0, len(tokens), 97),
        len(tokens) - 1,
        *(row["start"] for row in records),
    }
    positions_df = create_df(
        spark,
        [(pos,) for pos in [*valid_positions, 0, -1, None, len(tokens)]],
        "position BIGINT",
    )
    actual = count_rows(files.tokens_at(positions_df), "position", "token_id")
    assert actual == {(pos, tokens[pos]): 1 for pos in valid_positions}


def test_empty_input_writes_no_documents(spark, tmp_path):
    files = write_token_files(documents(spark, []), str(tmp_path / "tokens"), end_id=2)
    assert files.documents().count() == 0
