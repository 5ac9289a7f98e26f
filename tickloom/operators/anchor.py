"""Anchor symbol volatility features, used by every model as a proxy for market-wide volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import time_literal
from tickloom.operators.asof import Direction, asof_join
from tickloom.operators.blocks import Blocks
from tickloom.operators.indicators import (
    SERIES_ORDER,
    next_bar,
    apply_indicator_steps,
    returns,
)
from tickloom.settings import ANCHOR_SYMBOL, ANCHOR_FEATURES
from tickloom.sources.scratch import materialize

TIMELINE_ORDER = ("anchor_ts", "anchor_seq")

# Each anchor feature is the absolute value of one of the anchor's returns.
_ANCHOR_RETURN_COLUMNS = {"anchor_vol_1": "ret_1", "anchor_vol_3": "ret_3"}
# The earliest possible match, plus the three-bar lookback needed for its returns.
_WARMUP_BARS = 4


class MissingAnchorError(ValueError):
    """Raised when the price history is non-empty but has no bars for the anchor symbol."""


def require_anchor(bars: DataFrame, anchor: str = ANCHOR_SYMBOL) -> None:
    """Raise :class:`MissingAnchorError` if ``bars`` is non-empty but has no anchor bars."""
    if bars.filter(F.col("symbol") == anchor).isEmpty() and not bars.isEmpty():
        raise MissingAnchorError(
            f"The price history has no usable bars of the anchor symbol {anchor}, "
            "whose volatility is a feature of every symbol."
        )


def anchor_volatility(
    bars: DataFrame, anchor: str = ANCHOR_SYMBOL, blocks: Blocks | None = None
) -> DataFrame:
    """Return each anchor bar's absolute returns and the next bar's timestamp."""
    anchor_bars = bars.filter(F.col("symbol") == anchor)
    abs_returns = [
        F.abs(ret).alias(feature) for feature, ret in _ANCHOR_RETURN_COLUMNS.items()
    ]
    returns_df = apply_indicator_steps(anchor_bars, returns, next_bar, blocks=blocks)
    return returns_df.select("seq", "ts", *abs_returns, "next_ts")


def build_anchor_timeline(
    bars: DataFrame, anchor: str = ANCHOR_SYMBOL, blocks: Blocks | None = None
) -> DataFrame:
    """Materialize anchor volatility, one row per timestamp, as the right side of as-of joins."""
    deduplicated_df = anchor_volatility(bars, anchor, blocks).filter(
        "next_ts IS DISTINCT FROM ts"
    )
    return materialize(
        deduplicated_df.selectExpr(
            "ts AS anchor_ts", "seq AS anchor_seq", *ANCHOR_FEATURES
        )
    )


def trim_anchor_history(
    bars: DataFrame, history: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Return the anchor's history, dropping early rows that are not needed to match ``bars``."""
    anchor_bars = history.filter(F.col("symbol") == anchor)
    prior_timestamps = anchor_bars.filter(
        F.col("ts") <= bars.agg(F.min("ts")).scalar()
    ).select("ts")
    start_ts = (
        prior_timestamps.orderBy(F.desc("ts"))
        .limit(_WARMUP_BARS)
        .agg(F.min("ts"))
        .first()[0]
    )
    return (
        anchor_bars
        if start_ts is None
        else anchor_bars.filter(F.col("ts") >= time_literal(start_ts))
    )


def join_nearest_anchor(bars: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join each bar to the timeline row nearest in time, preferring the earlier row on a tie."""
    return asof_join(bars, timeline, SERIES_ORDER, TIMELINE_ORDER, direction="nearest")


def build_anchor_lookup(
    bars: DataFrame,
    anchor: str = ANCHOR_SYMBOL,
    blocks: Blocks | None = None,
    direction: Direction = "nearest",
) -> DataFrame:
    """Build a lookup of the matching anchor bar for each distinct ``ts`` of the non-anchor bars.

    Symbols share bar timestamps, so the lookup is far smaller than the bars joined to it.
    """
    timestamps = materialize(
        bars.filter(F.col("symbol") != anchor).select("ts").distinct()
    )
    timeline = build_anchor_timeline(bars, anchor, blocks)
    matches = asof_join(
        timestamps, timeline, ("ts", "0"), TIMELINE_ORDER, direction=direction
    )
    return materialize(matches.select("ts", "anchor_ts", *ANCHOR_FEATURES))


def fill_anchor_from_own_returns(
    df: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Set the anchor features on the anchor symbol's rows from their own absolute returns."""
    is_anchor = F.col("symbol") == anchor
    return df.withColumns(
        {
            feature: F.when(is_anchor, F.abs(ret)).otherwise(F.col(feature))
            for feature, ret in _ANCHOR_RETURN_COLUMNS.items()
        }
    )


def forward_fill_anchor_features(
    matched_df: DataFrame, history: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Forward-fill null features of an anchor match with the symbol's last non-null value.

    Nulls occur only on the anchor's first bars and those after a zero close, so ``history`` is
    scanned only when there are nulls, and only for the affected symbols.
    """
    matched_df = materialize(fill_anchor_from_own_returns(matched_df, anchor))
    is_non_anchor = F.col("symbol") != anchor
    has_null_feature = " OR ".join(f"{feature} IS NULL" for feature in ANCHOR_FEATURES)
    gaps_df = matched_df.filter(is_non_anchor).filter(
        f"anchor_ts IS NOT NULL AND ({has_null_feature})"
    )
    if gaps_df.isEmpty():
        return matched_df

    affected_history = history.join(
        gaps_df.select("symbol").distinct(), "symbol", "left_semi"
    )
    history_matches = materialize(
        join_nearest_anchor(
            affected_history.select("symbol", *SERIES_ORDER),
            build_anchor_timeline(history, anchor),
        )
    )
    # Bars from the match's timestamp on share that match, so only earlier bars can supply a value.
    filled_df = matched_df.withColumn(
        "_until", F.expr("anchor_ts - INTERVAL 1 MICROSECOND")
    )
    for feature in ANCHOR_FEATURES:
        non_null_df = history_matches.filter(f"{feature} IS NOT NULL").selectExpr(
            "symbol", "ts AS _known_ts", "seq AS _known_seq", f"{feature} AS _known"
        )
        joined_df = asof_join(
            filled_df,
            non_null_df,
            ("_until", "seq"),
            ("_known_ts", "_known_seq"),
            ["symbol"],
        )
        filled_df = joined_df.withColumn(feature, F.coalesce(feature, "_known")).select(
            *filled_df.columns
        )
    return materialize(filled_df.drop("_until"))
