"""Test price forecasts against pandas EMAs and a ridge regression fitted to each full series."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import (
    run_reference_sql,
    write_history_until,
    at_hour,
    override_limits,
    to_records,
)
from tickloom.models.forecast import PREDICTORS
from tickloom.plans.models import price_forecast
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS


def compute_reference_forecast(close: pd.Series) -> dict:
    def ema(values, span):
        return values.ewm(span=span, adjust=False).mean()

    macd = ema(close, 12) - ema(close, 26)
    signal = ema(macd, 9)
    lag_features = [close.shift(lag) for lag in (1, 2, 3, 5, 7, 14)]
    trend_features = [ema(close, 20), ema(close, 50), macd, signal, macd - signal]
    x = np.column_stack(trend_features + lag_features)[14:]
    y = close.to_numpy()[15:]
    tolerance = 1e-9 * close.abs().max()
    stddev = x[:-1].std(axis=0)
    z = (x - x[:-1].mean(axis=0)) / np.where(stddev > tolerance, stddev, np.inf)
    design_matrix = np.vstack([z[:-1], np.sqrt(1e-6 * len(y)) * np.eye(11)])
    beta = np.linalg.lstsq(design_matrix, np.append(y - y.mean(), np.zeros(11)))[0]
    fitted = y.mean() + z @ beta
    return {
        "n_rows": len(y),
        "close_price": close.iloc[-1],
        "forecast": approx(fitted[-1], abs=tolerance),
        "train_rmse": approx(np.sqrt(np.mean((fitted[:-1] - y) ** 2)), abs=tolerance),
        "coefficients": approx(dict(zip(PREDICTORS, beta)), abs=1000 * tolerance),
    }


def assert_forecasts_match_reference(spark, workspace, data_dir) -> set[str]:
    actual = {
        row.pop("symbol"): row
        for row in to_records(price_forecast(spark, data_dir, workspace))
    }
    coefficients = workspace.forecast_coefficients.read().toPandas().sort_values("rank")
    for symbol, ranked in coefficients.groupby("symbol"):
        assert list(ranked["rank"]) == list(range(1, 12))
        assert list(ranked["abs_coefficient"]) == sorted(
            ranked["coefficient"].abs(), reverse=True
        )
        actual[symbol]["coefficients"] = dict(
            zip(ranked["feature"], ranked["coefficient"])
        )
    bars = (
        run_reference_sql("clean_bars", data_dir).to_pandas().sort_values(["ts", "seq"])
    )
    assert actual == {
        symbol: compute_reference_forecast(series["close_price"])
        | {"ts": series["ts"].iloc[-1]}
        for symbol, series in bars.groupby("symbol")
        if len(series) >= 115
    }
    return set(actual)


def test_forecasts_match_reference_on_sample_data(spark, workspace, sample_dir):
    assert "BTC" in assert_forecasts_match_reference(spark, workspace, sample_dir)


@pytest.mark.parametrize("uncut_rows", [10, 50_000])
def test_handles_long_constant_linear_and_short_series(
    spark, workspace, tmp_path, uncut_rows
):
    random_walk = np.exp(np.random.default_rng(3).normal(0, 0.01, 7000).cumsum())
    closes_by_symbol = {
        "LONG": 40_000 * random_walk,
        "TINY": 1e-8 * random_walk[:115],
        "SHORT": random_walk[:114],
        "FLAT": np.full(200, 0.1),
        "ZERO": np.zeros(200),
        "STRAIGHT": np.arange(300.0),
    }
    bars = [
        {"symbol": symbol, "ts": at_hour(index), "close_price": close, "volume": 1.0}
        for symbol, series in closes_by_symbol.items()
        for index, close in enumerate(series.tolist())
    ]
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: uncut_rows}):
        forecast_symbols = assert_forecasts_match_reference(
            spark, workspace, write_history_until(tmp_path / "data", bars)
        )
    assert forecast_symbols == set(closes_by_symbol) - {"SHORT"}
