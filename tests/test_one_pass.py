"""Test that bars are written to the history table without recomputation. All rows are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at_hour,
    override_limits,
    session_settings,
    append_part_file,
)
from tests.test_models import spy_on_parquet_writes
from tickloom.operators import bars
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.settings import TASK_MEMORY_ROWS
from tickloom.sources.inputs import read_input, stream_input
from tickloom.streaming.features import CurrentFeatures

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


def with_read_counter(df, col_name, accumulator):
    """Wrap a column in an identity UDF that increments ``accumulator`` on every evaluation."""

    @F.udf(df.schema[col_name].dataType)
    def count_read(value):
        accumulator.add(1)
        return value

    return df.withColumn(col_name, count_read(col_name))


def make_raw_bar(seq, symbol, bar_time, close_price="1.5"):
    return {
        "seq": seq,
        "symbol": symbol,
        "bar_time": bar_time,
        "close_price": close_price,
    }


def read_symbol_files(df, symbol):
    paths = [path.removeprefix("file://") for path in df.inputFiles()]
    return [
        pq.ParquetFile(path).read() for path in paths if f"/symbol={symbol}/" in path
    ]


def test_feature_stream_parses_and_writes_each_bar_once(
    spark, workspace, tmp_path, reads
):
    append_part_file(
        tmp_path,
        "price_bars",
        [make_raw_bar(n, "BTC", str(at_hour(n))) for n in range(50)],
    )
    source_df = with_read_counter(
        stream_input(spark, str(tmp_path), "price_bars"), "bar_time", reads
    )
    with spy_on_parquet_writes() as write_spy:
        CurrentFeatures(workspace).run_to_end(source_df)
    assert reads.value == workspace.history.read().count() == 50
    assert (
        sum(
            "open_price" in call.args[0]._df.columns
            for call in write_spy.call_args_list
        )
        == 1
    )


def test_feature_stream_keeps_edge_case_bars_and_handles_empty_batches(
    spark, workspace, tmp_path
):
    invalid_bars = [
        make_raw_bar(1, "A", None),
        make_raw_bar(2, "A", "soon"),
        make_raw_bar(3, "A", str(at_hour(0)), None),
    ]
    edge_case_bars = [make_raw_bar(4, "BTC", str(at_hour(1)))] * 2 + [
        make_raw_bar(5, "", str(at_hour(2)), "0")
    ]
    input_dir = str(tmp_path)
    for batch in ([], invalid_bars, edge_case_bars):
        append_part_file(tmp_path, "price_bars", batch)
        CurrentFeatures(workspace).catch_up(
            stream_input(spark, input_dir, "price_bars")
        )
    clean_df = bars.clean_bars(read_input(spark, input_dir, "price_bars"))
    assert_same_rows(workspace.history.read(), bars.with_origin(clean_df, "stored"))
    features_df = workspace.current_features.read().select(
        "symbol", "n_bars", "seq", "ret_1"
    )
    assert sorted(features_df.collect()) == [("", 1, 5, None), ("BTC", 2, 4, 0.0)]


def test_feature_stream_splits_skewed_symbol_across_tasks(spark, workspace, tmp_path):
    for file_index in range(4):
        skewed_bars = [
            make_raw_bar(1000 * file_index + n, "BTC", str(at_hour(0)))
            for n in range(1000)
        ]
        append_part_file(tmp_path, "price_bars", skewed_bars)
    with session_settings(spark, SMALL_PARTITION_CONF):
        CurrentFeatures(workspace).run_to_end(
            stream_input(spark, str(tmp_path), "price_bars")
        )
    assert len(read_symbol_files(workspace.history.read(), "BTC")) > 1


def test_large_input_partition_is_split_into_sorted_files(spark, workspace):
    null_exprs = [f"NULL AS {name}" for name in ("ts", *BAR_VALUE_COLUMNS)]
    symbol_expr = "CASE WHEN id < 3 THEN 'SMALL' WHEN id > 3 THEN 'LARGE' END AS symbol"
    input_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "-id AS seq", symbol_expr, *null_exprs
    )
    with session_settings(spark, SMALL_PARTITION_CONF), override_limits(
        spark, {TASK_MEMORY_ROWS: 500}
    ):
        stored_df = workspace.history.append(
            bars.with_origin(input_df, "stored"), one_pass=True
        )
    assert Counter(row.symbol for row in stored_df.collect()) == {
        "SMALL": 3,
        "": 1,
        "LARGE": 3996,
    }
    assert len(read_symbol_files(stored_df, "SMALL")) == 1
    seqs_per_file = [
        file["seq"].to_pylist() for file in read_symbol_files(stored_df, "LARGE")
    ]
    assert max(map(len, seqs_per_file)) < 2000
    assert all(seqs == sorted(seqs) for seqs in seqs_per_file)
