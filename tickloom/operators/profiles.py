"""Profiling statistics for the market data and the model's inputs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import month_start, time_literal
from tickloom.settings import ANCHOR_SYMBOL, FEATURES

FEATURE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
MOVE_PERCENTILES = (50, 75, 90, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_feature_drift(training_set: DataFrame, recent_from: datetime) -> DataFrame:
    """Compute drift per symbol and feature: (recent mean - past mean) / past standard deviation."""
    rows = training_set.withColumn("recent", F.col("ts") >= time_literal(recent_from))

    def feature_stats_sql(feature: str) -> str:
        past = f"IF(recent, NULL, {feature})"
        recent = f"IF(recent, {feature}, NULL)"
        # Merging partial variances can leave rounding noise where all values are equal.
        past_stddev = f"stddev_samp({past}) * INT(min({past}) < max({past}))"
        return f"""named_struct('feature', '{feature}', 'mean_past', avg({past}),
                                'mean_recent', avg({recent}), 'std_past', {past_stddev})"""

    per_symbol = rows.groupBy("symbol").agg(
        F.expr("count_if(NOT recent) AS n_past"),
        F.expr("count_if(recent) AS n_recent"),
        F.expr(f"array({', '.join(map(feature_stats_sql, FEATURES))}) AS features"),
    )
    return per_symbol.selectExpr("*", "inline(features)").selectExpr(
        "symbol",
        "feature",
        "n_past",
        "n_recent",
        "mean_past",
        "mean_recent",
        "std_past",
        "try_divide(mean_recent - mean_past, std_past) AS drift",
    )


def compute_feature_quantiles(
    training_set: DataFrame, percentiles: Sequence[int] = FEATURE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of every feature, per symbol."""
    percentile_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            _approx_percentile_map(name, percentiles).alias("percentiles"),
        )
        for name in FEATURES
    ]
    per_symbol = training_set.groupBy("symbol").agg(
        F.count("*").alias("n_rows"), F.array(*percentile_structs).alias("features")
    )
    return (
        per_symbol.selectExpr("symbol", "n_rows", "inline(features)")
        .selectExpr("*", "explode(percentiles) AS (pct, estimate)")
        .select("symbol", "feature", "pct", "n_rows", "estimate")
    )


def compute_move_size_quantiles(
    moves: DataFrame, percentiles: Sequence[int] = MOVE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of non-null future moves, and the positive label rate."""
    per_symbol = (
        moves.filter("future_move IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_moves"),
            F.avg("label").alias("positive_share"),
            _approx_percentile_map("future_move", percentiles).alias("percentiles"),
        )
    )
    return per_symbol.selectExpr("*", "explode(percentiles) AS (pct, estimate)").select(
        "symbol", "pct", "n_moves", "positive_share", "estimate"
    )


def _approx_percentile_map(column: str, percentiles: Sequence[int]) -> Column:
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    estimates_sql = f"percentile_approx(DOUBLE({column}), array({fractions_sql}), {PERCENTILE_ACCURACY})"
    return F.expr(
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {estimates_sql})"
    )


def compute_anchor_beta(
    hourly_bars: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Compute the beta and correlation of hourly returns against the anchor, per symbol and month."""
    # There is one bar per hour, so the date range bounds the size of each window partition.
    previous_bar = F.lag(F.struct("ts", "close_price")).over(
        Window.partitionBy("symbol").orderBy("ts")
    )
    returns = (
        hourly_bars.withColumn("previous", previous_bar)
        .filter("previous.ts = ts - INTERVAL 1 HOUR")
        .filter("least(previous.close_price, close_price) > 0")
        .selectExpr("symbol", "ts", "close_price / previous.close_price - 1 AS own")
    )
    is_anchor = F.col("symbol") == anchor
    anchor_returns = returns.filter(is_anchor).selectExpr("ts", "own AS market")
    paired_returns = returns.filter(~is_anchor).join(anchor_returns, "ts")
    anchor_has_variance = "min(market) < max(market)"
    symbol_has_variance = "min(own) < max(own)"
    return paired_returns.groupBy("symbol", month_start("ts").alias("month_start")).agg(
        F.expr("count(*) AS n_hours"),
        F.expr(f"IF({anchor_has_variance}, regr_slope(own, market), NULL) AS beta"),
        F.expr(f"""IF({anchor_has_variance} AND {symbol_has_variance},
                   try_divide(covar_pop(own, market), stddev_pop(own) * stddev_pop(market)),
                   NULL) AS correlation"""),
    )
