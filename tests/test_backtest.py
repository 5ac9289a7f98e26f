"""Test that the backtest parses its history once and finds exits at any distance from the signal."""

from pathlib import Path
from unittest.mock import patch

from tests.support import column, create_df, at_hour
from tickloom.operators import bars
from tickloom.operators.first_touch import find_first_touch
from tickloom.plans.models import backtest_models

BARS_SCHEMA = """seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ,
    low_price DOUBLE, high_price DOUBLE, close_price DOUBLE"""
SIGNALS_SCHEMA = """signal_id BIGINT, symbol STRING, created_at TIMESTAMP_NTZ,
    stop_loss DOUBLE, take_profit DOUBLE"""


def test_history_is_parsed_once_for_models_and_exits(spark, sample_dir):
    with patch.object(
        bars, "parse_bars", side_effect=bars.parse_bars
    ) as parse_bars_spy:
        scorecard_df = backtest_models(
            spark, str(Path(sample_dir).with_name("sf0.001"))
        )
    assert parse_bars_spy.call_count == 1
    assert not scorecard_df.isEmpty()


def test_finds_exit_at_any_distance_from_signal(spark):
    spike_hours = [3, 19, 36, 255, 256, 272, 529, 790]
    bar_rows = [
        (n, "A", at_hour(n), 10.0, 20.0 if n in spike_hours else 10.0, 10.0)
        for n in range(800)
    ]
    signal_rows = [(n, "A", at_hour(n - 0.5), 5.0, 15.0) for n in range(801)]
    exits_df = find_first_touch(
        create_df(spark, signal_rows, SIGNALS_SCHEMA),
        create_df(spark, bar_rows, BARS_SCHEMA),
    )
    expected = [
        next((at_hour(hour) for hour in spike_hours if hour >= n), None)
        for n in range(801)
    ]
    assert column(exits_df, "exit_ts", "signal_id") == expected
