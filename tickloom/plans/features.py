"""Queries for technical indicators, model features and labels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import anchor, features, indicators, profiles
from tickloom.operators.bars import clean_bars, materialize_clean_series
from tickloom.settings import ANCHOR_SYMBOL, ANCHOR_FEATURES, BATCH_AS_OF, FEATURES
from tickloom.sources.inputs import read_input

DRIFT_PERIOD = timedelta(days=7)

_BAR_ID_COLUMNS = ("seq", "symbol", "ts")


def _compute_indicator(
    spark: SparkSession, data_dir: str, *steps: indicators.IndicatorStep
) -> DataFrame:
    raw_bars = read_input(spark, data_dir, "price_bars")
    blocks = indicators.plan_series_blocks(raw_bars, prepare=clean_bars)
    return indicators.apply_indicator_steps(clean_bars(raw_bars), *steps, blocks=blocks)


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_clean_series(read_input(spark, data_dir, "price_bars"))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return over 1, 3 and 12 bars."""
    df = _compute_indicator(spark, data_dir, indicators.returns)
    return df.select(*_BAR_ID_COLUMNS, "ret_1", "ret_3", "ret_12")


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar EMA over the full series and flag closes above it."""
    df = _compute_indicator(spark, data_dir, indicators.ema_trend)
    return df.select(*_BAR_ID_COLUMNS, "ema", "trend")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar mean, standard deviation, Bollinger Bands and close's band position."""
    df = _compute_indicator(spark, data_dir, indicators.bollinger)
    return df.select(
        *_BAR_ID_COLUMNS, "mean_12", "std_12", "bb_upper", "bb_lower", "bb_position"
    )


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bollinger bandwidth and its ratio to its 24-bar moving average."""
    df = _compute_indicator(
        spark, data_dir, indicators.bollinger, indicators.volatility_regime
    )
    return df.select(*_BAR_ID_COLUMNS, "bandwidth", "vol_regime")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume relative to its 12-bar moving average."""
    df = _compute_indicator(spark, data_dir, indicators.volume_ratio)
    return df.select(*_BAR_ID_COLUMNS, "volume_ratio")


def anchor_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anchor symbol's absolute returns over 1 and 3 bars."""
    raw_bars = read_input(spark, data_dir, "price_bars").filter(
        F.col("symbol") == ANCHOR_SYMBOL
    )
    blocks = indicators.plan_series_blocks(raw_bars, prepare=clean_bars)
    df = anchor.anchor_volatility(clean_bars(raw_bars), blocks=blocks)
    return df.select("seq", "ts", *ANCHOR_FEATURES)


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each non-anchor bar to the volatility of the anchor bar nearest in time."""
    series = _load_series(spark, data_dir)
    non_anchor_bars = series.filter(F.col("symbol") != ANCHOR_SYMBOL)
    joined = non_anchor_bars.join(anchor.build_anchor_lookup(series), "ts", "left")
    return joined.select(*_BAR_ID_COLUMNS, "anchor_ts", *ANCHOR_FEATURES)


def move_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price move over the next three bars and label whether it is large."""
    moves = _compute_indicator(spark, data_dir, indicators.future_move)
    labelled = features.with_label(moves, read_input(spark, data_dir, "symbol_params"))
    return labelled.select(*_BAR_ID_COLUMNS, "future_move", "label")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set by pairing each bar's label with the previous bar's nine features."""
    params = read_input(spark, data_dir, "symbol_params")
    return features.training_set(_load_series(spark, data_dir), params)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row per symbol, which the scanner uses for scoring."""
    return features.latest_features(_load_series(spark, data_dir))


def fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's unlagged features, forward-filling and then backfilling missing values."""
    return features.compute_filled_features(_load_series(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join historical scores to the features available at scoring time, without look-ahead."""
    scores = read_input(spark, data_dir, "model_scores")
    joined = features.join_point_in_time_features(scores, _load_series(spark, data_dir))
    return joined.select("score_id", "symbol", "bar_seq", *FEATURES)


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Measure feature drift of the last seven days against earlier data to detect stale models."""
    return profiles.compute_feature_drift(
        training_set(spark, data_dir), as_of - DRIFT_PERIOD
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature per symbol."""
    return profiles.compute_feature_quantiles(training_set(spark, data_dir))


def move_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of three-bar moves to help set the large-move threshold."""
    return profiles.compute_move_size_quantiles(move_label(spark, data_dir))
