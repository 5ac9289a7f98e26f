"""Test indicators and features on series with known expected values."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import column, create_df, at_hour, override_limits, to_records
from tickloom.operators import features, indicators
from tickloom.operators.anchor import MissingAnchorError
from tickloom.operators.indicators import apply_indicator_steps
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS

BARS_SCHEMA = (
    "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, close_price DOUBLE, volume DOUBLE"
)


def make_series(spark, closes, volumes=None, symbol="BTC"):
    volumes = [1.0] * len(closes) if volumes is None else volumes
    rows = [(n, symbol, at_hour(n), *bar) for n, bar in enumerate(zip(closes, volumes))]
    return create_df(spark, rows, BARS_SCHEMA)


def compute_indicators(bars_df, *steps):
    return apply_indicator_steps(bars_df, *steps).toArrow().sort_by("seq").to_pydict()


def test_returns_are_null_when_base_close_is_zero(spark):
    actual = compute_indicators(
        make_series(spark, [100, 110, 0, 108.9, 108.9]), indicators.returns
    )
    assert actual["ret_1"] == approx([None, 0.1, -1.0, None, 0.0])
    assert actual["ret_3"] == approx([None, None, None, 0.089, -0.01])


def test_ema_starts_at_first_close_and_trend_is_zero_on_tie(spark):
    actual = compute_indicators(
        make_series(spark, [100, 151, 102]), indicators.ema_trend
    )
    assert actual["ema"] == approx([100, 102, 102], rel=1e-14)
    assert actual["trend"] == [0, 1, 0]


@pytest.mark.parametrize("uncut_rows", [10**6, 100])
def test_ema_of_long_series_uses_full_history(spark, uncut_rows):
    closes = 100 * np.exp(np.random.default_rng(0).normal(0, 0.01, 30_000).cumsum())
    # This outlier still dominates the EMA more than 10,000 bars later.
    closes[4000] = 1e200
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: uncut_rows}):
        actual = compute_indicators(
            make_series(spark, closes.tolist()), indicators.ema_trend
        )
    expected = pd.Series(closes).ewm(span=50, adjust=False).mean()
    np.testing.assert_allclose(actual["ema"], expected, rtol=1e-11)


def test_bollinger_bands_require_twelve_closes(spark):
    steps = (indicators.bollinger, indicators.volatility_regime)
    actual = compute_indicators(make_series(spark, range(1, 13)), *steps)
    assert actual["bb_position"] == approx([None] * 11 + [0.881356], abs=1e-6)
    assert actual["std_12"][-1] == approx(3.605551, abs=1e-6)
    assert actual["bandwidth"][-1] == approx(2.218801, abs=1e-6)


def test_constant_series_yields_exact_zeros(spark):
    steps = (indicators.bollinger, indicators.volatility_regime, indicators.ema_trend)
    actual = compute_indicators(make_series(spark, [54321.1] * 40), *steps)
    assert actual["bb_position"] == [None] * 11 + [0.0] * 29
    assert actual["vol_regime"] == [None] * 34 + [0.0] * 6
    assert actual["trend"] == [0] * 40


@pytest.mark.parametrize(
    ("volumes", "ratios"),
    [
        (range(1, 13), [None] * 11 + [12 / 6.5]),
        ([0] * 12, [None] * 11 + [0]),
        ([None] * 200, [1] * 200),
        ([None] * 199 + [5], [None] * 200),
        ([2] * 12 + [None] + [2] * 12, [None] * 11 + [1] + [None] * 12 + [1]),
    ],
)
def test_volume_ratio(spark, tiny_limits, volumes, ratios):
    bars_df = make_series(spark, [1] * len(volumes), volumes)
    assert compute_indicators(bars_df, indicators.volume_ratio)[
        "volume_ratio"
    ] == approx(ratios)


@pytest.mark.parametrize(
    ("symbol", "labels"), [("BTC", [1, 1, 0, 0, 0, 0]), ("SOL", [0] * 6)]
)
def test_move_label_threshold_is_inclusive(spark, symbol, labels):
    params_df = create_df(
        spark, [{"symbol": "BTC", "move_threshold": 0.01}], "symbol_params"
    )
    bars_df = make_series(spark, [100, 100, 100, 101, 98.5, 100], symbol=symbol)
    labelled_df = features.with_label(
        apply_indicator_steps(bars_df, indicators.future_move), params_df
    )
    assert column(labelled_df, "label", "seq") == labels


def test_training_rows_start_at_36th_bar_with_lagged_features(spark):
    features_df = features.bar_features(
        make_series(spark, [100 + n for n in range(50)])
    )
    params_df = create_df(spark, [], "symbol_params")
    rows = sorted(
        to_records(features.build_training_rows(features_df, params_df)),
        key=lambda row: row["seq"],
    )
    assert [row["seq"] for row in rows] == list(range(35, 50))
    assert rows[0]["ret_1"] == approx(134 / 133 - 1)
    assert (
        features.build_training_rows(
            features_df, params_df, known_moves_only=True
        ).count()
        == 12
    )


@pytest.mark.parametrize(
    ("direction", "volatility"), [("nearest", 0.5), ("backward", 0.1)]
)
def test_anchor_join_direction_controls_lookahead(spark, direction, volatility):
    eth_df = create_df(spark, [(9, "ETH", at_hour(1.75), 5.0, 1.0)], BARS_SCHEMA)
    features_df = features.bar_features(
        make_series(spark, [100, 110, 55]).union(eth_df), "BTC", direction
    )
    assert column(features_df.where("symbol = 'ETH'"), "anchor_vol_1") == approx(
        [volatility]
    )


@pytest.mark.parametrize("operator", [features.bar_features, features.latest_features])
def test_missing_anchor_symbol_raises(spark, operator):
    with pytest.raises(MissingAnchorError, match="BTC"):
        operator(make_series(spark, [1, 2], symbol="ETH"))
