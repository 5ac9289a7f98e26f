"""Test BWT merging against sorted suffixes and substring deduplication against brute force."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_records
from tickloom.llm import bwt
from tickloom.llm.arrays import RaggedArray
from tickloom.llm.substring_dedup import MergePartitioning, remove_repeated_substrings


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[start : start + window_size])
        for t in texts
        for start in range(len(t) - window_size + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[hash(text[start : start + window_size])] > 1:
                removed_mask[start : start + window_size] = True
        span_bounds = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        result[
            doc_id,
            len(text),
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            *span_bounds,
        ] += 1
    return result


def run_substring_dedup(spark, rows: list[tuple], *settings) -> Counter:
    return Counter(
        (row["doc_id"], row["n_bytes"], row["kept"])
        + tuple(bound for span in row["removed"] for bound in span.values())
        for row in to_records(
            remove_repeated_substrings(documents(spark, rows), *settings)
        )
    )


def test_bwt_merge_returns_suffix_order_and_lcp_across_shards():
    rng = random.Random(1)
    shards = [
        [bytes(rng.choices(b"ab", k=12)) for _ in range(size)] for size in (30, 1, 17)
    ]
    strings = [string for shard in shards for string in shard]
    transforms = [
        bwt.transform(
            RaggedArray.of_bytes(pa.array(shard)), np.zeros(len(shard), int), 12
        )
        for shard in shards
    ]
    for offset, order, lcp in bwt.merge(transforms):
        suffixes = [strings[index][offset:] for index in order]
        assert suffixes == sorted(string[offset:] for string in strings)
        assert lcp[1:-1].tolist() == [
            len(os.path.commonprefix(p)) for p in pairwise(suffixes)
        ]


def test_removes_repeated_substrings_at_exact_byte_offsets(spark):
    ascii_words = "ka lo mi ne su ra vo".split()
    shared_text = generate_text("quoted", 300)
    below_threshold = generate_text(1, 99, ascii_words)[:399]
    at_threshold = generate_text(2, 99, ascii_words)[:400]
    rows = [
        (i, f"{generate_text(i, 70 + i)} {shared_text[i:]} {generate_text(-i - 1, 70)}")
        for i in range(30)
    ]
    rows += [
        (40, f"<{below_threshold}>"),
        (41, f"[{below_threshold}]"),
        (42, f"<{at_threshold}>"),
        (43, at_threshold),
    ]
    rows += [
        (50, f"{generate_text(50, 90)} x {generate_text(50, 90)}"),
        (51, "é" * 200),
        (52, "z" * 401),
    ]
    rows += [
        (60, generate_text(60, 90)[:300]),
        (61, generate_text(60, 90)[300:]),
        (62, generate_text(60, 90)),
    ]
    rows += [
        (70 + i, apply_random_edits(generate_text(70, 500), i, 3)) for i in range(4)
    ]
    rows += [
        (80, f"{'=' * 524_000}{generate_text(70, 500)}"),
        *make_edge_case_documents(),
    ]
    actual = run_substring_dedup(spark, rows, 400, MergePartitioning(max_rivals=4))
    assert actual == brute_force_substring_dedup(rows, 400)
    assert (
        actual[42, 402, b"<>", 1, 401]
        == actual[40, 401, f"<{below_threshold}>".encode()]
        == 1
    )


@pytest.mark.parametrize(("size", "max_rivals"), [(13, 512), (30, 1)])
def test_dense_random_repeats_match_brute_force(spark, size, max_rivals):
    rng = random.Random(size)
    alphabet = ["a", "b"] if size < 20 else ["aba", "béb"]
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(700 // size))))
        for i in range(40)
    ]
    assert run_substring_dedup(
        spark, rows, size, MergePartitioning(max_rivals=max_rivals)
    ) == brute_force_substring_dedup(rows, size)


def test_empty_input_returns_empty_result(spark):
    assert not run_substring_dedup(spark, [])
