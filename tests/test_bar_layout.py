"""Test that the file count of the bar tables does not scale with the number of symbols."""

import pytest

from tests.support import column, create_df, at_hour
from tickloom.operators.bars import BAR_KEY
from tickloom.sources.table import PARTITION_BY_DAY, PARTITION_BY_SYMBOL, Table


def make_bars(table, n_symbols, close_price):
    rows = [
        {"symbol": f"S{n:02}", "ts": at_hour(0), "close_price": close_price}
        for n in range(n_symbols)
    ]
    return create_df(table.spark, rows, table.schema.toDDL())


def assert_symbols_share_files(table):
    table.merge_batch(make_bars(table, 60, 1.0), BAR_KEY, ["close_price"], "first")
    assert len(table.read().inputFiles()) <= 16
    table.merge_batch(make_bars(table, 1, 2.0), BAR_KEY, ["close_price"], "revision")
    assert column(table.read(), "close_price", "symbol") == [2.0] + [1.0] * 59


def test_live_bars_file_count_is_bounded(workspace):
    assert_symbols_share_files(workspace.live_bars)


def test_merge_requires_rewrite_when_partitioning_differs(spark, workspace):
    table = workspace.live_bars
    symbol_partitioned_table = Table(
        spark,
        f"{workspace.root}/live_bars",
        table.schema,
        PARTITION_BY_SYMBOL | PARTITION_BY_DAY,
    )
    symbol_partitioned_table.append(make_bars(table, 2, 1.0))
    with pytest.raises(RuntimeError, match="not divided by"):
        table.merge_batch(
            make_bars(table, 1, 2.0), BAR_KEY, ["close_price"], "revision"
        )
    table.replace(table.read())
    table.merge_batch(make_bars(table, 1, 2.0), BAR_KEY, ["close_price"], "revision")
    assert column(table.read(), "close_price", "symbol") == [2.0, 1.0]


def test_revised_history_file_count_is_bounded(workspace):
    assert_symbols_share_files(workspace.revised_history)
