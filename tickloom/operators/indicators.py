"""Technical indicators over each symbol's bars.

A series is ordered by ``ts``, then ``seq``. Every lag and window counts bars, not hours: gaps are
ignored, and bars with duplicate timestamps count separately. Indicators are steps for
:func:`apply_indicator_steps`, which runs any number of them in one shuffle::

    apply_indicator_steps(bars, returns, bollinger, volatility_regime)
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.averages import EmaSpec, with_emas, with_block_end_ema
from tickloom.operators.blocks import BLOCK_COL, IS_OWN_ROW_COL, Blocks

SERIES_ORDER = ("ts", "seq")

RETURN_LAGS = (1, 3, 12)
EMA_SPAN = 50
MACD_SPANS = (12, 26, 9)
MACD_COLUMNS = ("macd", "macd_signal", "macd_histogram")
BOLLINGER_BARS = 12
BOLLINGER_STDDEVS = 2
REGIME_BARS = 24
VOLUME_BARS = 12
MOVE_HORIZON_BARS = 3
# Added to denominators that are zero on a flat series.
EPSILON = 1e-9
# Relative tolerance within which a close is treated as equal to its EMA.
TREND_TOLERANCE = 1e-12

# Maximum window lookback and lookahead, in bars; a training row needs the next bar's move.
LOOKBACK_BARS = (BOLLINGER_BARS - 1) + (REGIME_BARS - 1)
LOOKAHEAD_BARS = MOVE_HORIZON_BARS + 1

_EMA = EmaSpec("ema", EMA_SPAN)
_TREND_SQL = f"INT(close_price - ema > {TREND_TOLERANCE} * abs(ema)) AS trend"

IndicatorStep = Callable[[DataFrame, Blocks], DataFrame]


def plan_series_blocks(bars: DataFrame, **options) -> Blocks:
    """Plan how to partition long series across tasks, with enough overlap for every indicator."""
    return Blocks.plan(
        bars, ["symbol"], SERIES_ORDER, LOOKBACK_BARS, LOOKAHEAD_BARS, **options
    )


def apply_indicator_steps(
    bars: DataFrame, *steps: IndicatorStep, blocks: Blocks | None = None
) -> DataFrame:
    """Apply the steps in order. ``blocks`` can be reused across DataFrames with the same series."""
    blocks = blocks or plan_series_blocks(bars)
    rows = blocks.spread(blocks.overlapping(bars))
    for step in steps:
        rows = step(rows, blocks)
    return rows.filter(IS_OWN_ROW_COL).drop(IS_OWN_ROW_COL, BLOCK_COL)


def returns(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``ret_1``, ``ret_3`` and ``ret_12``; null where the lagged close is missing or zero."""
    window = blocks.window
    lagged_closes = {lag: F.lag("close_price", lag).over(window) for lag in RETURN_LAGS}
    return rows.withColumns(
        {
            f"ret_{lag}": F.try_divide("close_price", close) - 1
            for lag, close in lagged_closes.items()
        }
    )


def bollinger(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``mean_12``, the sample ``std_12``, ``bb_upper``, ``bb_lower`` and ``bb_position``."""
    windowed = rows.withColumns(
        {
            "_closes": F.collect_list("close_price").over(
                _trailing_window(BOLLINGER_BARS, blocks)
            ),
            "_std": F.stddev_samp("close_price").over(
                _trailing_window(BOLLINGER_BARS, blocks)
            ),
        }
    )
    rolling_stats = windowed.withColumns(
        {
            "mean_12": _array_mean("_closes", BOLLINGER_BARS),
            "std_12": F.when(F.size("_closes") == BOLLINGER_BARS, F.col("_std")),
        }
    ).drop("_closes", "_std")
    # The rounding error in the mean of equal closes would be magnified by 1 / EPSILON.
    corrected_stats = rolling_stats.withColumn(
        "mean_12", F.expr("IF(std_12 = 0, close_price, mean_12)")
    )
    return corrected_stats.selectExpr(
        "*",
        f"mean_12 + {BOLLINGER_STDDEVS} * std_12 AS bb_upper",
        f"mean_12 - {BOLLINGER_STDDEVS} * std_12 AS bb_lower",
    ).selectExpr(
        "*",
        f"try_divide(close_price - bb_lower, bb_upper - bb_lower + {EPSILON}) AS bb_position",
    )


def volatility_regime(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``bandwidth`` and ``vol_regime``, its ratio to its rolling mean. Run after :func:`bollinger`."""
    bandwidth = F.expr(
        f"try_divide({2 * BOLLINGER_STDDEVS} * std_12, mean_12 + {EPSILON})"
    )
    with_bandwidth = rows.withColumn("bandwidth", bandwidth)
    return _with_ratio_to_rolling_mean(
        with_bandwidth, blocks, "bandwidth", REGIME_BARS, "vol_regime"
    )


def measured_volume_ratio(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``volume_ratio``, volume over its rolling mean; null if the window is missing a volume."""
    return _with_ratio_to_rolling_mean(
        rows, blocks, "volume", VOLUME_BARS, "volume_ratio"
    )


def volume_ratio(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Like :func:`measured_volume_ratio`, but default to 1.0 for series with no volume data."""
    flagged = blocks.any_known(rows, "volume", "has_volume")
    return default_missing_volume_ratio(measured_volume_ratio(flagged, blocks))


def default_missing_volume_ratio(rows: DataFrame) -> DataFrame:
    """Set ``volume_ratio`` to 1.0 where ``has_volume`` is false, and drop that flag."""
    ratio = F.expr("IF(has_volume, volume_ratio, 1D)")
    return rows.withColumn("volume_ratio", ratio).drop("has_volume")


def next_bar(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``next_seq``, ``next_ts`` and ``next_close``; null on the last bar of a series."""
    lead_cols = {"next_seq": "seq", "next_ts": "ts", "next_close": "close_price"}
    return rows.withColumns(
        {
            target: F.lead(source).over(blocks.window)
            for target, source in lead_cols.items()
        }
    )


def future_move(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``future_move``, the absolute return from this close to the close three bars later."""
    return rows.withColumn("future_move", future_move_at_offset(0, blocks))


def future_move_at_offset(offset: int, blocks: Blocks) -> Column:
    """Return the future move of the bar ``offset`` bars ahead."""
    window = blocks.window
    start_close = (
        F.lead("close_price", offset).over(window) if offset else F.col("close_price")
    )
    end_close = F.lead("close_price", offset + MOVE_HORIZON_BARS).over(window)
    return F.try_divide(F.abs(end_close - start_close), start_close)


def ema_trend(rows: DataFrame, blocks: Blocks, start: str = "close_price") -> DataFrame:
    """Add ``ema``, the recursive exponential moving average, and ``trend``: 1 if the close is above it.

    The EMA is seeded from the column ``start`` on the first bar of a series. This step changes the
    sort order, so it is cheapest to run last.
    """
    return with_emas(rows, blocks, [_EMA], start).selectExpr("*", _TREND_SQL)


def closing_trend(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Like :func:`ema_trend`, but only for the last bar of a series, avoiding the extra sort."""
    return with_block_end_ema(rows, blocks, _EMA).selectExpr("*", _TREND_SQL)


def with_macd(
    rows: DataFrame, blocks: Blocks, extra_emas: Sequence[EmaSpec] = ()
) -> DataFrame:
    """Add ``macd`` (fast minus slow EMA), ``macd_signal`` (its EMA) and ``macd_histogram``.

    An EMA of an EMA is a weighted sum of two EMAs of the close (partial fractions of the two
    filters), so one pass computes all three lines and any ``extra_emas``. Cheapest to run last.
    """
    fast, slow, signal = (EmaSpec(f"_ema_{span}", span) for span in MACD_SPANS)

    def signal_term_sql(inner_ema: EmaSpec) -> str:
        """Return SQL for the signal EMA of ``inner_ema`` minus that of the close, which cancels out."""
        weight = signal.alpha * inner_ema.decay / (inner_ema.decay - signal.decay)
        return f"{weight}D * ({inner_ema.name} - {signal.name})"

    macd_lines = with_emas(rows, blocks, [fast, slow, signal, *extra_emas]).selectExpr(
        *rows.columns,
        *[ema.name for ema in extra_emas],
        f"{fast.name} - {slow.name} AS macd",
        f"{signal_term_sql(fast)} - {signal_term_sql(slow)} AS macd_signal",
    )
    return macd_lines.selectExpr("*", "macd - macd_signal AS macd_histogram")


def _with_ratio_to_rolling_mean(
    rows: DataFrame, blocks: Blocks, input_col: str, window_size: int, output_col: str
) -> DataFrame:
    """Add the ratio of ``input_col`` to its rolling mean; null unless the window is complete."""
    windowed = rows.withColumn(
        "_values", F.collect_list(input_col).over(_trailing_window(window_size, blocks))
    )
    ratio = F.try_divide(input_col, _array_mean("_values", window_size) + EPSILON)
    return windowed.withColumn(output_col, ratio).drop("_values")


def _trailing_window(window_size: int, blocks: Blocks) -> WindowSpec:
    return blocks.window.rowsBetween(1 - window_size, 0)


def _array_mean(array_col: str, size: int) -> Column:
    """Return the mean of an array of ``size`` values, or null if the array is shorter.

    Spark recomputes every aggregate of a sliding frame from all of its values. Collecting the values
    and summing them in order gives the same result as ``avg`` and ``count``, with fewer updates.
    """
    sum_sql = " + ".join(f"get({array_col}, {i})" for i in range(size))
    return F.expr(f"(0D + {sum_sql}) / {size}")
