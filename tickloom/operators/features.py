"""The model's nine features and its label, for training and for inference.

These operators scan their bars more than once. Pass a stored table, or the result of
:func:`tickloom.operators.bars.materialize_clean_series`, rather than unparsed text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import indicators
from tickloom.operators.anchor import (
    TIMELINE_ORDER,
    trim_anchor_history,
    build_anchor_lookup,
    build_anchor_timeline,
    forward_fill_anchor_features,
    join_nearest_anchor,
    fill_anchor_from_own_returns,
    require_anchor,
)
from tickloom.operators.asof import Direction, asof_join
from tickloom.operators.blocks import BLOCK_COL, IS_OWN_ROW_COL, Blocks
from tickloom.operators.indicators import (
    IndicatorStep,
    apply_indicator_steps,
    plan_series_blocks,
)
from tickloom.operators.params import with_params
from tickloom.operators.running import last_known, next_known
from tickloom.settings import ANCHOR_SYMBOL, FEATURES, OWN_FEATURES
from tickloom.sources.scratch import materialize

SERIES_COLUMNS = ("seq", "symbol", "ts", "close_price", "volume")


def with_label(moves: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``label``: 1 if ``future_move`` reaches the symbol's threshold, else 0."""
    label = F.expr("IF(future_move >= move_threshold, 1, 0)")
    with_threshold = with_params(moves, params, "move_threshold")
    return with_threshold.withColumn("label", label).drop("move_threshold")


def bar_features(
    bars: DataFrame,
    anchor: str = ANCHOR_SYMBOL,
    anchor_direction: Direction = "nearest",
) -> DataFrame:
    """Return each bar with its nine features, the next bar, and the next bar's ``future_move``.

    The result feeds both :func:`build_training_rows` and :func:`get_latest_features`. The nearest
    anchor bar may lie in the future; use the ``backward`` direction to prevent this look-ahead.
    """

    def with_next_bar_move(rows: DataFrame, blocks: Blocks) -> DataFrame:
        return rows.withColumn(
            "future_move", indicators.future_move_at_offset(1, blocks)
        )

    require_anchor(bars, anchor)
    with_anchor, blocks = _join_anchor_features(bars, anchor, anchor_direction)
    steps = (
        *_get_bounded_window_steps(
            indicators.next_bar, with_next_bar_move, _with_series_position
        ),
        indicators.ema_trend,
    )
    return fill_anchor_from_own_returns(
        apply_indicator_steps(with_anchor, *steps, blocks=blocks), anchor
    ).selectExpr(
        *("symbol", "seq", "ts", "close_price", "place"),
        *FEATURES,
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURES) + " AS complete",
        *("next_seq", "next_ts", "next_close", "future_move"),
    )


def build_training_rows(
    features: DataFrame, params: DataFrame, known_moves_only: bool = False
) -> DataFrame:
    """Pair each bar's label with all nine features of the previous bar, from :func:`bar_features`.

    The lag prevents a bar's close, from which its label is measured, from leaking into its
    features. The last three bars of a series are labelled 0 although their future move is not yet
    known; ``known_moves_only`` excludes such rows.
    """
    required_col = "future_move" if known_moves_only else "next_ts"
    return with_label(
        features.filter(f"complete AND {required_col} IS NOT NULL"), params
    ).selectExpr(
        "next_seq AS seq",
        "symbol",
        "next_ts AS ts",
        "next_close AS close_price",
        *FEATURES,
        "label",
    )


def training_set(
    bars: DataFrame, params: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Build the model's training set. A series of n complete, valid bars yields n - 35 rows."""
    return build_training_rows(bar_features(bars, anchor), params)


def get_latest_features(features: DataFrame) -> DataFrame:
    """Reduce :func:`bar_features` to each symbol's latest bar and last non-null feature values."""
    value_cols = [
        "seq",
        "ts",
        "close_price",
        *(name for name in FEATURES if name in features.columns),
    ]
    latest_exprs = [
        f"max_by({name}, IF({name} IS NULL, NULL, place)) AS {name}"
        for name in value_cols
    ]
    return features.groupBy("symbol").agg(*map(F.expr, latest_exprs))


def latest_features(bars: DataFrame, anchor: str = ANCHOR_SYMBOL) -> DataFrame:
    """Compute :func:`get_latest_features` from bars, joining only the latest bars to the anchor."""
    require_anchor(bars, anchor)
    blocks = plan_series_blocks(bars)
    symbol_features = apply_indicator_steps(
        bars,
        *_get_bounded_window_steps(_with_series_position),
        indicators.closing_trend,
        blocks=blocks,
    )
    latest = with_latest_anchor_features(
        get_latest_features(symbol_features), bars, anchor, blocks
    )
    return latest.selectExpr("symbol", "seq", "ts", "close_price", *FEATURES)


def with_latest_anchor_features(
    last_bars: DataFrame,
    history: DataFrame,
    anchor: str = ANCHOR_SYMBOL,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add the last known anchor features to the last bar of each series in ``history``."""
    last_bars = materialize(last_bars)
    timeline = build_anchor_timeline(
        trim_anchor_history(last_bars, history, anchor), anchor, blocks
    )
    with_anchor = join_nearest_anchor(last_bars, timeline)
    return forward_fill_anchor_features(with_anchor, history, anchor).drop(
        *TIMELINE_ORDER
    )


def compute_filled_features(bars: DataFrame, anchor: str = ANCHOR_SYMBOL) -> DataFrame:
    """Compute each bar's features, forward-filling nulls and back-filling any that remain."""
    nullable_features = [name for name in FEATURES if name != "trend"]

    def fill_nulls(rows: DataFrame, blocks: Blocks) -> DataFrame:
        fill_aggs = {f"_before_{name}": last_known(name) for name in nullable_features}
        fill_aggs |= {f"_after_{name}": next_known(name) for name in nullable_features}
        with_fill_values = blocks.accumulate(
            fill_anchor_from_own_returns(rows.filter(IS_OWN_ROW_COL), anchor),
            **fill_aggs,
        )
        filled_cols = {
            name: F.expr(f"coalesce(_before_{name}, _after_{name})")
            for name in nullable_features
        }
        return with_fill_values.withColumns(filled_cols).drop(*fill_aggs)

    with_anchor, blocks = _join_anchor_features(bars, anchor)
    rows = apply_indicator_steps(
        with_anchor,
        *_get_bounded_window_steps(),
        fill_nulls,
        indicators.ema_trend,
        blocks=blocks,
    )
    return rows.selectExpr("seq", "symbol", "ts", *FEATURES)


def join_point_in_time_features(
    scores: DataFrame, bars: DataFrame, anchor: str = ANCHOR_SYMBOL
) -> DataFrame:
    """Join each score to the features known as of its timestamp, and their bar's ``bar_seq``."""
    blocks = plan_series_blocks(bars)
    rows = apply_indicator_steps(
        bars,
        *_get_bounded_window_steps(indicators.next_bar),
        indicators.ema_trend,
        blocks=blocks,
    )
    symbol_features = drop_superseded_bars(rows, scores).selectExpr(
        "symbol", "ts AS bar_ts", "seq AS bar_seq", *OWN_FEATURES
    )
    score_order = ("ts", "score_id")
    with_anchor = asof_join(
        scores, build_anchor_timeline(bars, anchor, blocks), score_order, TIMELINE_ORDER
    )
    with_features = asof_join(
        with_anchor,
        materialize(symbol_features),
        score_order,
        ("bar_ts", "bar_seq"),
        ["symbol"],
    )
    return with_features.drop("bar_ts", *TIMELINE_ORDER)


def drop_superseded_bars(bars: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop bars whose ``next_ts`` is at or before the earliest ``ts`` in ``probes``."""
    min_probe_ts = probes.agg(F.min("ts")).scalar()
    return bars.filter(F.isnull("next_ts") | (F.col("next_ts") > min_probe_ts))


def _get_bounded_window_steps(*extra_steps: IndicatorStep) -> list[IndicatorStep]:
    """Return the bounded-window steps, ordered so that Spark merges them into two window passes."""
    first_pass = [
        indicators.volume_ratio,
        indicators.returns,
        *extra_steps,
        indicators.bollinger,
    ]
    return [*first_pass, indicators.volatility_regime]


def _join_anchor_features(
    bars: DataFrame, anchor: str, direction: Direction = "nearest"
) -> tuple[DataFrame, Blocks]:
    # Join the anchor first, before the indicator columns widen the rows.
    blocks = plan_series_blocks(bars)
    anchor_lookup = build_anchor_lookup(bars, anchor, blocks, direction).drop(
        "anchor_ts"
    )
    return bars.select(*SERIES_COLUMNS).join(anchor_lookup, "ts", "left"), blocks


def _with_series_position(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``place``, a monotonically increasing position within each series."""
    block_offset = F.expr(f"shiftleft(BIGINT({BLOCK_COL}), 32)")
    return rows.withColumn("place", block_offset + F.row_number().over(blocks.window))
