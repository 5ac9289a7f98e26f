"""Update features incrementally as bars arrive, without rereading the history.

The state of a series is its tail: its latest bars, at least as many as the widest window frame
needs, each with its point-in-time feature values.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators import indicators
from tickloom.operators.blocks import IS_OWN_ROW_COL, Blocks
from tickloom.operators.indicators import (
    LOOKBACK_BARS,
    SERIES_ORDER,
    apply_indicator_steps,
    plan_series_blocks,
)
from tickloom.operators.running import last_known, running_max, running_sum
from tickloom.schemas import SERIES_TAILS
from tickloom.settings import OWN_FEATURES

_BAR_COLUMNS = ("symbol", "seq", "ts", "close_price", "volume")
# Features computed over bounded window frames; these can be null.
_WINDOWED_FEATURES = tuple(name for name in OWN_FEATURES if name != "trend")


def extend_series(
    tails: DataFrame, bars: DataFrame, keep_last: int | None = None
) -> DataFrame:
    """Extend the series in ``tails`` with ``bars``, which must all come after their series' tail.

    A symbol without a tail starts a new series. The result has the tail schema and contains the
    existing rows plus one row per bar, flagged ``is_new``, with each feature forward-filled.

    With ``keep_last``, all bars are still processed, but rows before the last ``keep_last`` of a
    series may be dropped. This saves :func:`get_series_tails` from sorting entire series again.
    """
    state_cols = [name for name in SERIES_TAILS.names if name not in _BAR_COLUMNS]
    existing_rows = tails.select(*_BAR_COLUMNS, F.struct(*state_cols).alias("saved"))
    rows = existing_rows.unionByName(
        bars.select(*_BAR_COLUMNS), allowMissingColumns=True
    )
    rows = rows.withColumn("first_ema", F.coalesce("saved.ema", "close_price"))
    extended = apply_indicator_steps(
        rows,
        partial(_flag_retained_rows, count=keep_last),
        indicators.measured_volume_ratio,
        indicators.returns,
        indicators.bollinger,
        indicators.volatility_regime,
        _forward_fill_state,
        partial(indicators.ema_trend, start="first_ema"),
        blocks=plan_series_blocks(rows, divided_by_key=True),
    )
    return extended.filter("_kept").selectExpr(
        *SERIES_TAILS.names, "saved IS NULL AS is_new"
    )


def _flag_retained_rows(
    rows: DataFrame, blocks: Blocks, count: int | None
) -> DataFrame:
    """Add ``_kept``: true for the last ``count`` rows of each block, or for all rows if unset."""
    is_droppable = (
        F.lead(IS_OWN_ROW_COL, count, False).over(blocks.window)
        if count
        else F.lit(False)
    )
    return rows.withColumn("_kept", ~is_droppable)


def _forward_fill_state(rows: DataFrame, blocks: Blocks) -> DataFrame:
    # Existing rows lack their lookback history here, so restore their saved feature values.
    state_exprs = {
        name: f"IF(saved IS NULL, {name}, saved.{name})" for name in _WINDOWED_FEATURES
    }
    state_exprs["has_volume"] = "coalesce(saved.has_volume, volume IS NOT NULL)"
    state_exprs["_counted"] = "coalesce(saved.n_bars, 0)"
    state_exprs["_added"] = "INT(saved IS NULL)"
    filled = blocks.accumulate(
        rows.filter(IS_OWN_ROW_COL).withColumns(
            {name: F.expr(expr) for name, expr in state_exprs.items()}
        ),
        **{name: last_known(name) for name in _WINDOWED_FEATURES},
        has_volume=running_max("has_volume"),
        _counted=running_max("_counted"),
        _added=running_sum("_added"),
    )
    return filled.withColumn("n_bars", F.expr("_counted + _added"))


def get_series_tails(extended: DataFrame, count: int = LOOKBACK_BARS) -> DataFrame:
    """Return the last ``count`` rows of each series; by default, enough to resume from.

    Spark applies the limit in each task before the shuffle, so long series do not cause skew.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("n_bars"))
    )
    tails = extended.withColumn("_age", recency_rank).filter(f"_age <= {count}")
    return tails.selectExpr(*SERIES_TAILS.names)


class RewoundTails(NamedTuple):
    """Tails truncated to just before the earliest incoming bar of their series."""

    tails: DataFrame
    # The incoming bars, plus the truncated bars that must be reprocessed.
    bars: DataFrame
    # The symbols whose tail is now too short to resume from.
    exhausted: DataFrame


def rewind_tails(tails: DataFrame, bars: DataFrame) -> RewoundTails:
    """Prepare :func:`extend_series` inputs for late bars or revisions (same ``ts`` and ``seq``)."""
    sort_key = F.struct(*SERIES_ORDER)
    earliest_incoming = bars.groupBy("symbol").agg(F.min(sort_key).alias("first_new"))
    is_retained = F.coalesce(sort_key < F.col("first_new"), F.lit(True))
    flagged = tails.join(earliest_incoming, "symbol", "left").withColumn(
        "stays", is_retained
    )
    replay_bars = flagged.filter("NOT stays").join(
        bars, ["symbol", *SERIES_ORDER], "left_anti"
    )
    is_too_short = F.expr(
        f"min(n_bars) > 1 AND count_if(stays) < {LOOKBACK_BARS} AS too_short"
    )
    return RewoundTails(
        flagged.filter("stays").selectExpr(*SERIES_TAILS.names),
        bars.select(*_BAR_COLUMNS).union(replay_bars.select(*_BAR_COLUMNS)),
        flagged.groupBy("symbol")
        .agg(is_too_short)
        .filter("too_short")
        .select("symbol"),
    )
