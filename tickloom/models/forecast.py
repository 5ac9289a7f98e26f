"""Per-symbol ridge regression that forecasts the next close from trend and lagged closes.

Spark aggregates the normal equations for all symbols together, so a series of any length is
reduced to one row of 77 values before it reaches the solver.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators import indicators
from tickloom.operators.averages import EmaSpec
from tickloom.operators.blocks import Blocks
from tickloom.sources.scratch import materialize

EMA_SPECS = (EmaSpec("ema_20", 20), EmaSpec("ema_50", 50))
CLOSE_LAGS = {f"close_lag_{lag}": lag for lag in (1, 2, 3, 5, 7, 14)}
PREDICTORS = (*(spec.name for spec in EMA_SPECS), *indicators.MACD_COLUMNS, *CLOSE_LAGS)

MIN_ROWS = 100
# The objective is the mean squared error plus this times the sum of squared coefficients.
L2_PENALTY = 1e-6
# A predictor counts as constant if its stddev is at most this fraction of the symbol's max close.
MIN_RELATIVE_STDDEV = 1e-9

_IS_TRAINING_ROW = " AND ".join(
    f"{name} IS NOT NULL" for name in (*PREDICTORS, "next_close")
)


def build_forecast_features(bars: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Return each bar with its :data:`PREDICTORS` and ``next_close`` (null on the last bar)."""

    def with_lagged_closes(df: DataFrame, blocks: Blocks) -> DataFrame:
        lags = {name: F.lag("close_price", lag) for name, lag in CLOSE_LAGS.items()}
        return df.withColumns(
            {name: lag.over(blocks.window) for name, lag in lags.items()}
        )

    def with_trend(df: DataFrame, blocks: Blocks) -> DataFrame:
        return indicators.with_macd(df, blocks, EMA_SPECS)

    features = indicators.apply_indicator_steps(
        bars, with_lagged_closes, indicators.next_bar, with_trend, blocks=blocks
    )
    return features.select("symbol", "ts", "close_price", *PREDICTORS, "next_close")


def fit_forecast_models(features: DataFrame) -> DataFrame:
    """Fit a model for each symbol with enough training rows.

    ``features`` is the materialized output of :func:`build_forecast_features`. Each model holds
    ``n_rows``, the ``intercept``, each predictor's centre and scale, and the ``coefficients`` of
    the standardised predictors. A constant predictor has a coefficient of 0.
    """
    scaling_stats = materialize(_compute_scaling_stats(features))
    scaled_df = _standardise_features(features.where(_IS_TRAINING_ROW), scaling_stats)
    gram_exprs = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(PREDICTORS, 2)
    ]
    target_exprs = [f"sum({name} * (next_close - intercept))" for name in PREDICTORS]
    equations = scaled_df.groupBy("symbol", "n_rows").agg(
        F.expr(f"array({', '.join(gram_exprs)}) AS products"),
        F.expr(f"array({', '.join(target_exprs)}) AS targets"),
    )
    coefficients = equations.mapInPandas(
        _solve_normal_equations, "symbol STRING, coefficients ARRAY<DOUBLE>"
    )
    return scaling_stats.join(coefficients, "symbol")


def predict_next_close(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return each modelled symbol's last bar with its ``forecast`` and ``train_rmse``."""
    terms = [f"coefficients[{index}] * {name}" for index, name in enumerate(PREDICTORS)]
    prediction = F.expr(f"intercept + ({' + '.join(terms)})")
    scaled_df = _standardise_features(features.dropna(subset=list(CLOSE_LAGS)), models)
    last_bar_columns = ("ts", "close_price", "forecast")
    return (
        scaled_df.withColumn("forecast", prediction)
        .groupBy("symbol", "n_rows")
        .agg(
            *[
                F.max(F.when(F.isnull("next_close"), F.col(c))).alias(c)
                for c in last_bar_columns
            ],
            F.expr("sqrt(avg(pow(next_close - forecast, 2))) AS train_rmse"),
        )
    )


def rank_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per symbol and predictor; ``rank`` 1 has the largest absolute coefficient."""
    coefficient_map = f"map_from_arrays(array{PREDICTORS}, coefficients)"
    coefficients = models.selectExpr(
        "symbol", f"explode({coefficient_map}) AS (feature, coefficient)"
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("abs_coefficient"), "feature"
    )
    return coefficients.withColumn("abs_coefficient", F.abs("coefficient")).withColumn(
        "rank", F.row_number().over(rank_window)
    )


def _compute_scaling_stats(features: DataFrame) -> DataFrame:
    def training_value_sql(name: str) -> str:
        return f"IF(trains, {name}, NULL)"

    def scale_sql(name: str) -> str:
        stddev = f"stddev_pop({training_value_sql(name)})"
        return f"IF({stddev} > {MIN_RELATIVE_STDDEV}D * max(abs(close_price)), 1 / {stddev}, 0D)"

    agg_exprs = (
        "count_if(trains) AS n_rows",
        f"avg({training_value_sql('next_close')}) AS intercept",
        *[f"avg({training_value_sql(name)}) AS {name}_centre" for name in PREDICTORS],
        *[f"{scale_sql(name)} AS {name}_scale" for name in PREDICTORS],
    )
    flagged_df = features.withColumn("trains", F.expr(_IS_TRAINING_ROW))
    return (
        flagged_df.groupBy("symbol")
        .agg(*map(F.expr, agg_exprs))
        .where(f"n_rows >= {MIN_ROWS}")
    )


def _standardise_features(features: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    scaled_columns = {
        name: F.expr(f"({name} - {name}_centre) * {name}_scale") for name in PREDICTORS
    }
    return features.join(scaling_stats, "symbol").withColumns(scaled_columns)


def _solve_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n_predictors = len(PREDICTORS)
    row_idx, col_idx = np.triu_indices(n_predictors)
    for batch in filter(len, batches):
        n_rows = batch["n_rows"].to_numpy()[:, None]
        gram = np.empty((len(batch), n_predictors, n_predictors))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = (
            np.stack(batch["products"]) / n_rows
        )
        targets = np.stack(batch["targets"]) / n_rows
        coefficients = np.linalg.solve(
            gram + L2_PENALTY * np.eye(n_predictors), targets[:, :, None]
        )
        yield pd.DataFrame(
            {"symbol": batch["symbol"], "coefficients": list(coefficients[:, :, 0])}
        )
