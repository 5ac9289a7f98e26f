"""Exact exponential moving averages (EMAs) of the close price over series split into blocks.

A window function cannot reference its own output, so the recursion is unrolled: each EMA is the
decayed sum of the block's closes plus the decayed EMA carried over from the previous block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.blocks import BLOCK_COL, IS_OWN_ROW_COL, Blocks, unbounded_frame

# Maximum ratio between any two weights within one chunk of bars.
_MAX_WEIGHT_RATIO = 1e200


@dataclass(frozen=True)
class EmaSpec:
    """An EMA of the close with output column ``name`` and smoothing factor 2 / (``span`` + 1)."""

    name: str
    span: int

    @property
    def alpha(self) -> float:
        """The weight of the latest close."""
        return 2 / (self.span + 1)

    @property
    def decay(self) -> float:
        """The weight of the previous EMA value."""
        return 1 - self.alpha

    @property
    def horizon(self) -> int:
        """The age, in bars, at which a close's weight underflows to 0.0 in double precision."""
        return math.ceil((math.log(math.ulp(0.0)) - math.log(2)) / math.log(self.decay))


def with_emas(
    df: DataFrame, blocks: Blocks, specs: Sequence[EmaSpec], start: str = "close_price"
) -> DataFrame:
    """Add the EMAs to every bar, seeded from the ``start`` column on the first bar of each series.

    The EMAs share one additional sort, so this is cheapest as the last step over a series.
    """
    sums_df = _with_decayed_sums(_with_block_counters(df, blocks, start), blocks, specs)
    return _finalize_emas(sums_df, blocks, specs, start, df.columns)


def with_block_end_ema(df: DataFrame, blocks: Blocks, spec: EmaSpec) -> DataFrame:
    """Add the EMA to the last bar of each block only, which avoids the additional sort."""
    term = F.expr(
        f"IF({IS_OWN_ROW_COL}, close_price * pow({spec.decay}D, _to_end), 0D)"
    )
    decayed_sum = F.when(
        F.col("_to_end") == 0, F.sum(term).over(unbounded_frame(blocks.window))
    )
    sums_df = _with_block_counters(df, blocks, "close_price").withColumn(
        f"_sum_{spec.name}", decayed_sum
    )
    return _finalize_emas(sums_df, blocks, [spec], "close_price", df.columns)


def _with_block_counters(df: DataFrame, blocks: Blocks, start: str) -> DataFrame:
    window = blocks.window
    running_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {
            "_n_own": F.count_if(IS_OWN_ROW_COL).over(running_frame),
            "_to_end": F.count("*").over(unbounded_frame(window))
            - F.row_number().over(window),
            "_first_start": F.first(start).over(running_frame),
            "_first_close": F.first("close_price").over(running_frame),
        }
    )


def _with_decayed_sums(
    df: DataFrame, blocks: Blocks, specs: Sequence[EmaSpec]
) -> DataFrame:
    """Add ``_sum_<name>``, the exponentially decayed running sum of the block's own closes.

    It is computed as a running sum with increasing weights, divided by the current weight. To avoid
    overflow, the weights reset in each chunk of bars. Chunks are aligned to the end of the block, so
    any chunk with predecessors is full and its rows can read all their closes with fixed lags.
    """
    min_decay = min(spec.decay for spec in specs)
    chunk_size = 2 ** int(math.log2(math.log(_MAX_WEIGHT_RATIO) / -math.log(min_decay)))
    lags = range(
        chunk_size, max(spec.horizon for spec in specs) + chunk_size, chunk_size
    )
    chunk_window = f"PARTITION BY symbol, {BLOCK_COL}, _to_end DIV {chunk_size} ORDER BY _to_end DESC"
    frame_prefix = f"{chunk_window} ROWS BETWEEN UNBOUNDED PRECEDING AND"

    term_exprs, sum_exprs = [], []
    for spec in specs:
        decay, weight_col, older_col = (
            spec.decay,
            f"_weight_{spec.name}",
            f"_older_{spec.name}",
        )
        lags_in_horizon = [lag for lag in lags if lag - chunk_size < spec.horizon]
        lag_terms = [
            f"IF(_n_own > {n}, {decay ** (n - chunk_size)}D * _lag_{n}, 0D)"
            for n in lags_in_horizon
        ]
        term_exprs.append(
            f"pow({decay}D, _to_end % {chunk_size} - {chunk_size // 2}) AS {weight_col}"
        )
        term_exprs.append(f"{' + '.join(lag_terms)} AS {older_col}")
        chunk_sum = f"sum(IF({IS_OWN_ROW_COL}, {weight_col} * close_price, 0D)) OVER ({frame_prefix} CURRENT ROW)"
        prior_sum = (
            f"sum({weight_col} * {older_col}) OVER ({frame_prefix} UNBOUNDED FOLLOWING)"
        )
        decayed_sum = f"{chunk_sum} / {weight_col} + {decay**chunk_size}D / {weight_col} * {prior_sum}"
        sum_exprs.append(f"{decayed_sum} AS _sum_{spec.name}")

    lag_cols = {
        f"_lag_{lag}": F.lag("close_price", lag).over(blocks.window) for lag in lags
    }
    weighted_df = df.withColumns(lag_cols).selectExpr(*df.columns, *term_exprs)
    return weighted_df.selectExpr(*df.columns, *sum_exprs)


def _finalize_emas(
    sums_df: DataFrame,
    blocks: Blocks,
    specs: Sequence[EmaSpec],
    start: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` and the EMAs, combining the decayed sums with each block's initial value."""
    if blocks.cuts:
        sums_df = blocks.attach(
            sums_df, _compute_block_initial_emas(blocks, specs, start)
        )

    def build_ema_sql(spec: EmaSpec) -> str:
        name, decay = spec.name, spec.decay
        initial_term = f"(_first_start - {spec.alpha}D * _first_close)"
        if blocks.cuts:
            initial_term = f"coalesce({decay}D * _entering_{name}, {initial_term})"
        decayed_initial_term = f"{initial_term} * pow({decay}D, _n_own - 1)"
        return f"{spec.alpha}D * _sum_{name} + {decayed_initial_term} AS {name}"

    return sums_df.selectExpr(*keep_cols, *map(build_ema_sql, specs))


def _compute_block_initial_emas(
    blocks: Blocks, specs: Sequence[EmaSpec], start: str
) -> DataFrame:
    """Compute the EMAs carried into each block of a split series, except its first block."""

    def build_block_summary(spec: EmaSpec) -> Column:
        alpha, decay = f"{spec.alpha}D", f"{spec.decay}D"
        return F.expr(f"""named_struct(
            'decay', pow({decay}, count(*)),
            'gain', sum({alpha} * close_price * pow({decay}, _age)),
            'head_start', max_by({start} - {alpha} * close_price, _age) * pow({decay}, max(_age))
        ) AS {spec.name}""")

    def build_initial_ema_sql(spec: EmaSpec) -> str:
        summary = f"b.{spec.name}"
        merge_sql = f"e * {summary}.decay + {summary}.gain + IF(b.opens, {summary}.head_start, 0D)"
        return f"aggregate(earlier, 0D, (e, b) -> {merge_sql}) AS _entering_{spec.name}"

    newest_first = Window.partitionBy("symbol", BLOCK_COL).orderBy(
        *map(F.desc, blocks.order)
    )
    with_age_df = blocks.assign(blocks.in_cut_groups(blocks.source)).withColumn(
        "_age", F.row_number().over(newest_first) - 1
    )
    summary_df = with_age_df.groupBy("symbol", BLOCK_COL).agg(
        F.count("*").alias("n"), *map(build_block_summary, specs)
    )
    symbol_window = Window.partitionBy("symbol").orderBy(BLOCK_COL)
    offsets_df = summary_df.withColumn(
        "end", F.sum("n").over(symbol_window)
    ).withColumns(
        {
            "opens": F.expr("end = n"),
            "next_block": F.lead(BLOCK_COL).over(symbol_window),
        }
    )
    horizon = max(spec.horizon for spec in specs)
    horizon_frame = (
        Window.partitionBy("symbol").orderBy("end").rangeBetween(-horizon, 0)
    )
    summary_struct = F.struct("opens", *[spec.name for spec in specs])
    return (
        offsets_df.withColumn(
            "earlier", F.collect_list(summary_struct).over(horizon_frame)
        )
        .filter("next_block IS NOT NULL")
        .selectExpr(
            "symbol", f"next_block AS {BLOCK_COL}", *map(build_initial_ema_sql, specs)
        )
    )
