"""Test that sampling split points for long series does not rescan the short ones."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, at_hour, override_limits
from tickloom.operators.blocks import Blocks
from tickloom.operators.incremental import extend_series
from tickloom.schemas import HISTORY, SERIES_TAILS
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS

LOW_LIMIT = {MAX_UNSPLIT_GROUP_ROWS: 100}


def make_bars(spark, symbols):
    rows = [
        {"symbol": symbol, "seq": n, "ts": at_hour(n // 2), "close_price": 1.0 + n % 7}
        for n, symbol in enumerate(symbols)
    ]
    return create_df(spark, rows, HISTORY.toDDL())


@pytest.fixture
def no_tails(spark):
    return create_df(spark, [], SERIES_TAILS.toDDL())


def test_sampling_scans_only_long_series(spark, workspace, no_tails):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("timestamp_ntz")
    def count_reads(ts):
        rows_read.add(1)
        return ts

    stored_df = workspace.history.append(
        make_bars(spark, ["LONG"] * 400 + list("ABCDEFGHIJ") * 20)
    )
    with override_limits(spark, LOW_LIMIT):
        extend_series(no_tails, stored_df.withColumn("ts", count_reads("ts")))
    assert rows_read.value == 400


@pytest.mark.parametrize(
    ("symbols", "cut"),
    [
        ([], set()),
        ([None] * 300 + ["A"], set()),
        (["", "it's", None] * 200 + ["A"], {"", "it's"}),
    ],
)
def test_pruned_and_full_sampling_split_the_same_groups(spark, symbols, cut):
    bars_df = make_bars(spark, symbols)
    with override_limits(spark, LOW_LIMIT):
        for partitioned_by_key in (False, True):
            plan = Blocks.plan(
                bars_df, ["symbol"], ["seq"], divided_by_key=partitioned_by_key
            )
            assert plan.n_rows == len(symbols)
            assert plan.largest_group == max(
                map(symbols.count, set(symbols)), default=0
            )
            assert {split_point["at"]["symbol"] for split_point in plan.cuts} == cut


def test_splitting_preserves_features_of_empty_and_null_symbols(spark, no_tails):
    bars_df = make_bars(spark, ["", None] * 150 + ["A"] * 20)
    with override_limits(spark, LOW_LIMIT):
        split_df = extend_series(no_tails, bars_df)
    assert_same_rows(split_df, extend_series(no_tails, bars_df))
