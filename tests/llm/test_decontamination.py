"""Test the containment search against a brute-force comparison of all pairs."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    count_rows,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, override_limits
from tickloom.llm.decontamination import find_contamination
from tickloom.settings import TASK_MEMORY_ROWS

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
RESULT_COLUMNS = "doc_id", "contaminated", "n_items", "containment", "item_id"


def build_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := build_shingles(text))
    ]
    result = Counter()
    for doc_id, text in rows:
        doc_shingles = build_shingles(text)
        matches = [
            (len(doc_shingles & item_shingles) / len(item_shingles), item_id)
            for item_id, item_shingles in shingled_items
            if 100 * len(doc_shingles & item_shingles) >= 80 * len(item_shingles)
        ]
        best_match = min(
            matches, key=lambda match: (-match[0], match[1]), default=(None, None)
        )
        result[doc_id, bool(matches), len(matches), *best_match] += 1
    return result


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 1])
def test_finds_all_contained_items_regardless_of_size(spark, broadcast_rows):
    items = [
        (size, generate_text(("item", size), size))
        for size in (4, 5, 6, 9, 14, 19, 20, 36, 67, 300)
    ]
    items += [
        (400 + i, f"which of the following is {generate_text(i, 8)}") for i in range(5)
    ]
    items += [(500, None), (501, ""), (502, items[5][1].upper()), items[6]]
    rows = make_edge_case_documents()
    for _, text in items[:12]:
        words = text.split()
        min_match_words = -(-(len(words) - 4) * 4 // 5) + 4
        variants = [
            ", ".join(words).upper(),
            *(" ".join(words[: min_match_words - k]) for k in (0, 1)),
        ]
        for variant in [
            *variants,
            *(apply_random_edits(text, seed, 1 + seed % 3) for seed in range(4)),
        ]:
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), 40)}\n{variant} {generate_text(variant, 40)}",
                )
            )
        rows.append((len(rows), variants[1]))
    rows += [
        (None, items[7][1]),
        (None, items[7][1]),
        (700, "Which of the following is it?"),
    ]
    rows.append(
        (
            701,
            f"{generate_text(1, 20_000)} {items[3][1]} {generate_text(2, 5_000)} {items[8][1]}",
        )
    )

    benchmark_df = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    with override_limits(spark, {TASK_MEMORY_ROWS: broadcast_rows}):
        actual = count_rows(
            find_contamination(documents(spark, rows), benchmark_df), *RESULT_COLUMNS
        )
    assert actual == brute_force_contamination(rows, items)
    assert actual[701, True, 2, 1.0, 9] == 1


def test_handles_empty_documents_or_benchmark(spark):
    single_row = [(1, generate_text(1, 20))]
    no_rows = []
    assert (
        find_contamination(
            documents(spark, no_rows), create_df(spark, single_row, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    flagged_df = find_contamination(
        documents(spark, single_row), create_df(spark, no_rows, BENCHMARK_SCHEMA)
    )
    assert count_rows(flagged_df, *RESULT_COLUMNS) == {(1, False, 0, None, None): 1}
