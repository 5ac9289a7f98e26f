"""Tests for importing and syncing the price history."""

from datetime import timedelta

from tests.support import column, create_df, at_hour
from tickloom.operators.bars import classify_freshness


def test_history_is_stale_when_older_than_two_hours(spark):
    latest_bars = [
        ("A", at_hour(8)),
        ("B", at_hour(8) - timedelta(seconds=1)),
        ("C", at_hour(11)),
    ]
    bars_df = create_df(spark, latest_bars, "symbol STRING, ts TIMESTAMP_NTZ")
    params_df = create_df(spark, [(symbol,) for symbol in "ABCD"], "symbol_params")
    states = column(
        classify_freshness(bars_df, params_df, at_hour(10)), "state", "symbol"
    )
    assert states == ["current", "stale", "current", "missing"]
