"""Test that streams match batch results regardless of batch boundaries, failures and restarts."""

import random
from functools import partial
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tests import awkward
from tests.plain_trees import predict_stored_forest
from tests.support import (
    assert_same_rows,
    column,
    run_reference_sql,
    at_hour,
    to_records,
    append_part_file,
)
from tickloom.sources.inputs import read_input, stream_input
from tickloom.streaming.bars import CycleBars, FeedUpserts
from tickloom.streaming.market import CycleSignals

TABLES = awkward.tables()


def split_rows(rows, *split_fractions):
    bounds = [
        0,
        *(int(fraction * len(rows)) for fraction in split_fractions),
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(bounds)]


def shuffle_and_halve(table_name):
    return split_rows(
        random.Random(7).sample(TABLES[table_name], len(TABLES[table_name])), 0.5
    )


@pytest.fixture
def given(spark, awkward_dir):
    return lambda table_name: read_input(spark, awkward_dir, table_name)


@pytest.fixture
def deliver(spark, tmp_path, failing_commit):
    """Return a function that feeds batches to a job one at a time, restarting it for each.

    On the last batch, a failure is injected just before the commit to ``failing_table``, and the
    job is then restarted and run to completion.
    """

    def run(job, input_table, batches, failing_table):
        create_source = partial(stream_input, spark, str(tmp_path), input_table)
        for batch in batches[:-1]:
            append_part_file(tmp_path, input_table, batch)
            job.catch_up(create_source())
        append_part_file(tmp_path, input_table, batches[-1])
        with failing_commit(failing_table), pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            job.catch_up(create_source())
        job.run_to_end(create_source())

    return run


def assert_matches_reference_sql(df, query_name, data_dir):
    expected = run_reference_sql(query_name, data_dir)
    assert_same_rows(df.select(*expected.schema.names), expected)


def assert_each_long_alerted_once(workspace):
    signal_rows = to_records(workspace.signal_log.read())
    assert sorted(row["signal_id"] for row in signal_rows) == list(
        range(1, len(signal_rows) + 1)
    )
    alerted_ids = column(
        workspace.outbox.read().filter("kind = 'signal'"), "ref_id", "ref_id"
    )
    assert (
        alerted_ids
        == sorted(row["signal_id"] for row in signal_rows if row["status"] == "LONG")
        != []
    )


def get_forests_by_symbol(models):
    return {m["symbol"]: m["forest"] for m in to_records(models) if m["forest"]}


def assert_scores_match_models(score_rows, forests, data_dir):
    """Assert that each score is the model's prediction on the latest features, or 0 with no model."""
    features_by_symbol = {
        row["symbol"]: row
        for row in to_records(run_reference_sql("latest_features", data_dir))
    }
    for score_row in score_rows:
        forest = forests.get(score_row["symbol"])
        expected = (
            predict_stored_forest(forest, features_by_symbol[score_row["symbol"]])
            if forest
            else 0
        )
        assert score_row["has_model"] == bool(forest)
        assert score_row["p"] == approx(expected), score_row


def test_micro_batches_write_each_bar_once_and_list_only_their_date_partition(
    spark, workspace, tmp_path, monkeypatch
):
    for n in range(30):
        append_part_file(
            tmp_path,
            "price_ticks",
            [(n, "BTC-USD", at_hour(8 * n), 5, 1, at_hour(8 * n))],
        )
    scan_spy = Mock(wraps=workspace.live_bars._scan)
    monkeypatch.setattr(workspace.live_bars, "_scan", scan_spy)
    CycleBars(workspace).catch_up(stream_input(spark, str(tmp_path), "price_ticks", 1))
    assert max(len(call.args[0]) for call in scan_spy.mock_calls) == 2
    on_disk_df = spark.read.parquet(f"{workspace.root}/live_bars")
    assert on_disk_df.count() == len(workspace.live_bars.commits()) == 30


def test_feed_upsert_stream_matches_reference_sql(
    workspace, deliver, given, awkward_dir
):
    job = FeedUpserts(workspace, given("price_bars"))
    deliver(job, "feed_bars", shuffle_and_halve("feed_bars"), "revised_history")
    assert_matches_reference_sql(
        workspace.revised_history.read(), "upsert_bars", awkward_dir
    )


def test_late_ticks_for_scored_cycle_emit_one_signal_per_bar(workspace, deliver, given):
    def make_tick(tick_id, ticker, hour):
        return (tick_id, ticker, at_hour(hour), 5 + tick_id, 1, at_hour(hour))

    on_time_ticks = [make_tick(1, "BTC-USD", 1), make_tick(2, "BTC-USD", 2)]
    late_ticks = [make_tick(3, "ETH-USD", 0), make_tick(4, "BTC-USD", 1)]
    job = CycleSignals(workspace, given("symbol_params"))
    deliver(job, "price_ticks", [on_time_ticks, late_ticks], "signal_log")
    assert column(workspace.live_bars.read(), "tick_id", "ts") == [3, 4, 2]
    assert column(workspace.signal_log.read(), "symbol", "signal_id") == [
        "BTC",
        "ETH",
        "BTC",
    ]
    assert column(workspace.signal_log.read(), "price", "created_at") == [8, 6, 7]
    assert column(job.tails.read(), "close_price", "ts") == [8, 9, 7]
