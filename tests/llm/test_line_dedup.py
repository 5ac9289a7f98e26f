"""Test line deduplication and its LSM-style index of sorted runs."""

import string
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    count_rows,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import create_df
from tickloom.llm.line_dedup import dedup_lines, dedup_next_batch
from tickloom.llm.line_index import HASH_COLUMNS, LineIndex
from tickloom.sources.files import Folder

COPYRIGHT_NOTICE = "Étude: all rights are reserved by the owners"


def brute_force_line_dedup(rows: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_keeps_common_lines_only_in_max_doc_id(spark):
    variants = [
        COPYRIGHT_NOTICE,
        f" \t{COPYRIGHT_NOTICE}\r",
        COPYRIGHT_NOTICE.upper(),
        COPYRIGHT_NOTICE.lower(),
        f"\u00a0{COPYRIGHT_NOTICE}",
    ]
    rows = [
        (i, f"{variants[i % 5]}\n{generate_text(i, 12)}\n\n{variants[i % 5]}\n")
        for i in range(20)
    ]
    rows += [(100 + i, "é" * 39 + "\n" + "🙂" * 40) for i in range(5)]
    rows += [
        (200 + i % 4, "held by four ids, although by eight whole rows")
        for i in range(8)
    ]
    rows += [(None, COPYRIGHT_NOTICE), *make_edge_case_documents()]

    deduped_df = dedup_lines(documents(spark, rows))
    actual = count_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == brute_force_line_dedup(rows)
    assert actual[103, "é" * 39, 2, 1] == actual[None, "", 1, 1] == 1
    assert count_rows(deduped_df, "row", "_other_2", "`a.b`") == {
        ("row", "_other_2", "a.b"): len(rows)
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, []), batches=1).count() == 0


def test_index_compacts_runs_by_level_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    def make_occurrences(batch: int):
        rows = [(7, 7, 10 * batch), (7, 7, 10 * batch + 1), (batch, 0, 10 * batch)] * 2
        return create_df(spark, rows, "high BIGINT, low BIGINT, doc_id BIGINT")

    def create_or_fail(
        folder: Folder, name: str, original_create=Folder.create
    ) -> None:
        if name.startswith("level1"):
            raise OSError("power cut")
        original_create(folder, name)

    path = str(tmp_path / "an 'odd' name")
    LineIndex(spark, path, fanout=2).add(0, make_occurrences(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create", create_or_fail)
        LineIndex(spark, path, fanout=2).add(1, make_occurrences(1))

    index = LineIndex(spark, path, fanout=2)
    for batch in (1, 2, 3, 4, 4):
        index.add(batch, make_occurrences(batch))
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    expected = [(7, 7, 10, 1), *((batch, 0, 1, 10 * batch) for batch in range(5))]
    assert count_rows(
        index.common_lines(1), *HASH_COLUMNS, "n_documents", "owner"
    ) == Counter(expected)

    with index.scan(index.runs()) as indexed_df:
        unmatched_df = make_occurrences(5).join(
            indexed_df.hint("merge"), HASH_COLUMNS, "left_anti"
        )
        assert get_executed_plan(unmatched_df).count("Exchange") == 1
        assert "Exchange" not in get_executed_plan(
            indexed_df.groupBy(HASH_COLUMNS).count()
        )
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]


def test_persistent_index_keeps_line_in_earliest_batch(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    first_df = dedup_next_batch(
        documents(spark, [(1, COPYRIGHT_NOTICE)]), index, 0, min_documents=2
    )
    second_df = dedup_next_batch(
        documents(spark, [(2, f"new\n{COPYRIGHT_NOTICE}")]), index, 1, min_documents=2
    )
    assert count_rows(first_df.union(second_df), "doc_id", "text") == {
        (1, COPYRIGHT_NOTICE): 1,
        (2, "new"): 1,
    }
