"""Test that table commits are atomic, idempotent per tag and never delete files."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, session_settings
from tickloom.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tickloom.sources.table import PARTITION_BY_SYMBOL, Table

SCHEMA = "symbol STRING, id BIGINT, version BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "a table"),
        StructType.fromDDL(SCHEMA),
        PARTITION_BY_SYMBOL,
    )
    table.append(
        create_df(spark, [("A", 1, 1), ("B", 1, 1), ("", 1, 1)], SCHEMA), "first"
    )
    return table


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_per_tag(spark, table):
    replayed_df = table.append(create_df(spark, [("Z", 9, 9)], SCHEMA), "first")
    assert (
        collect_sorted_rows(replayed_df)
        == collect_sorted_rows(table.read())
        == [("", 1, 1), ("A", 1, 1), ("B", 1, 1)]
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            table.read().withColumn("id", F.raise_error("stopped midway")), "second"
        )
    assert collect_sorted_rows(table.read()) == original_rows
    table.replace(create_df(spark, [("C", 3, 3)], SCHEMA), "second")
    assert collect_sorted_rows(table.read()) == [("C", 3, 3)]


def test_files_without_commit_marker_are_not_read(spark, table, monkeypatch):
    monkeypatch.setattr("tickloom.sources.files.Folder.create", lambda *_: None)
    with pytest.raises(Exception, match="_commits|marker"):
        table.append(create_df(spark, [("A", 2, 2)], SCHEMA))
    assert table.read().count() == 3


def test_replace_partitions_preserves_other_files_and_later_appends(spark, table):
    unaffected_files = {
        path for path in table.read().inputFiles() if "symbol=A" not in path
    }
    table.replace_partitions(create_df(spark, [("A", 2, 2), ("C", 2, 2)], SCHEMA))
    table.append(create_df(spark, [("A", 3, 3), ("C", 3, 3)], SCHEMA))
    table.replace_partitions(create_df(spark, [("C", 4, 4)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        ("", 1, 1),
        ("A", 2, 2),
        ("A", 3, 3),
        ("B", 1, 1),
        ("C", 4, 4),
    ]
    assert unaffected_files < set(table.read().inputFiles())


@pytest.mark.parametrize("listed_partitions", [1, 100])
def test_upsert_keeps_highest_precedence_row(
    spark, table, monkeypatch, listed_partitions
):
    monkeypatch.setattr(
        "tickloom.sources.table._MAX_LISTED_PARTITIONS", listed_partitions
    )
    updates_df = create_df(spark, [("A", 1, 0), ("", 1, 2), ("", 2, 1)], SCHEMA)
    assert table.upsert(updates_df, ["symbol", "id"], ["version"]).count() == 3
    assert collect_sorted_rows(table.read()) == [
        ("", 1, 2),
        ("", 2, 1),
        ("A", 1, 1),
        ("B", 1, 1),
    ]


def test_merge_batch_appends_new_keys_and_rewrites_only_updated_partitions(
    spark, table, tmp_path
):
    batches = [
        [("A", 2, 1), ("B", 2, 1)],
        [("A", 3, 1), ("A", 2, 0)],
        [("A", 4, 1), ("B", 1, 2)],
    ]
    for batch_id in (0, 1, 2, 2):
        batch_df = create_df(spark, batches[batch_id], SCHEMA)
        table.merge_batch(batch_df, ["symbol", "id"], ["version"], f"batch-{batch_id}")
    assert collect_sorted_rows(table.read().filter("symbol = 'B'")) == [
        ("B", 1, 2),
        ("B", 2, 1),
    ]
    on_disk_df = spark.read.parquet(str(tmp_path / "a table")).filter("symbol = 'A'")
    assert on_disk_df.count() == table.read().filter("symbol = 'A'").count() == 4


def test_lookup_does_not_list_old_commit_markers_or_pruned_partitions(
    spark, table, monkeypatch
):
    special_chars_df = create_df(spark, [("C/=%41 é", 1, 1)], SCHEMA)
    table.append(special_chars_df)
    table.append(create_df(spark, [("D", 1, 1)], SCHEMA))
    table.read_partitions_of(special_chars_df)
    glob_spy = Mock(wraps=table._folder.glob)
    scan_spy = Mock(wraps=table._scan)
    monkeypatch.setattr(table._folder, "glob", glob_spy)
    monkeypatch.setattr(table, "_scan", scan_spy)
    assert collect_sorted_rows(
        table.read_partitions_of(special_chars_df)
    ) == collect_sorted_rows(special_chars_df)
    assert collect_sorted_rows(table.read_from("symbol", "D")) == [("D", 1, 1)]
    assert {call.args[0] for call in glob_spy.mock_calls} == {
        "_commits/00000004/[0-9]*"
    }
    assert [len(call.args[0]) for call in scan_spy.mock_calls] == [1, 1]


def test_changes_include_appends_and_rewrites_from_other_writers(
    spark, table, tmp_path
):
    other_writer = Table(
        spark, str(tmp_path / "a table"), table.schema, PARTITION_BY_SYMBOL
    )
    other_writer.append(create_df(spark, [("A", 2, 1)], SCHEMA))
    changes_df, *metadata = table.changes(1)
    assert (collect_sorted_rows(changes_df), metadata) == ([("A", 2, 1)], [2, True])
    other_writer.replace_partitions(create_df(spark, [("B", 1, 2)], SCHEMA))
    changes_df, *metadata = table.changes(2)
    assert (collect_sorted_rows(changes_df), metadata) == ([("B", 1, 2)], [3, False])


def test_append_recomputes_rows_after_commit_conflict(spark, table):
    def build_next_row_with_conflict():
        next_row_df = table.read().selectExpr(
            "'A' symbol", "max(id) + 1 id", "1 version"
        )
        table.append(create_df(spark, [("A", 2, 1)], SCHEMA), "rival")
        return next_row_df

    assert collect_sorted_rows(table.append(build_next_row_with_conflict)) == [
        ("A", 3, 1)
    ]
    assert collect_sorted_rows(table.read().filter("symbol = 'A'").select("id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_last_added_skips_empty_appends_and_rewritten_partitions(spark, table):
    table.append(create_df(spark, [], SCHEMA))
    table.replace_partitions(create_df(spark, [("A", 1, 2)], SCHEMA))
    assert table.last_added().count() == 3


def test_compaction_supersedes_older_commits_without_removing_them(spark, table):
    table.append(create_df(spark, [("A", 2, 2)], SCHEMA))
    snapshot_df = table.read()
    table.compact()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(snapshot_df)
    assert len(table.read().inputFiles()) == 3
    assert len(table.superseded()) == 2


def test_tag_with_path_traversal_is_rejected(table):
    with pytest.raises(ValueError, match="tag"):
        table.append(table.read(), "../elsewhere")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_many_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), PARTITION_BY_SYMBOL, ["id"]
    )
    duplicates_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'A' symbol", "1 id", "1 version"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        written_df = table.append(duplicates_df)
    assert written_df.count() == 4000
    assert len(written_df.inputFiles()) == 4


def test_checkpoint_dir_is_required_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
