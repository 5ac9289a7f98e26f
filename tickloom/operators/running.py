"""Running aggregates that :mod:`tickloom.operators.blocks` can compute within each group."""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to accumulate ``column`` within a block of rows and across blocks."""

    column: str
    # Aggregates the rows of a block up to and including the current row.
    inclusive: Callable[[str, WindowSpec], Column]
    # The same, excluding the current row; over block summaries, it gives each block's carry-in.
    exclusive: Callable[[str, WindowSpec], Column]
    # Aggregates a whole block, given the column and the row positions.
    summary: Callable[[str, Column], Column]
    # Combines the within-block value and the block's carry-in into the final value.
    merge: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Return a cumulative sum aggregate."""
    return _build_running_aggregate(column, F.sum, _make_null_safe(operator.add))


def running_product(column: str) -> RunningAggregate:
    """Return a cumulative product aggregate."""
    return _build_running_aggregate(column, F.product, _make_null_safe(operator.mul))


def running_max(column: str) -> RunningAggregate:
    """Return a cumulative maximum aggregate."""
    return _build_running_aggregate(column, F.max, F.greatest)


def last_known(column: str) -> RunningAggregate:
    """Return an aggregate that forward-fills nulls with the last non-null value."""
    forward_fill = _build_running_aggregate(
        column, lambda name: F.last(name, ignorenulls=True), F.coalesce
    )
    return replace(forward_fill, summary=_pick_non_null_by_position(F.max_by))


def next_known(column: str) -> RunningAggregate:
    """Return an aggregate that back-fills nulls with the next non-null value."""

    # Unlike a frame that ends at UNBOUNDED FOLLOWING, this takes linear time.
    def next_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({name}) IGNORE NULLS").over(window)

    def current_or_next_non_null(name: str, window: WindowSpec) -> Column:
        return F.coalesce(name, next_non_null(name, window))

    return RunningAggregate(
        column,
        current_or_next_non_null,
        next_non_null,
        _pick_non_null_by_position(F.min_by),
        F.coalesce,
    )


def _build_running_aggregate(
    column: str, agg_func: Callable, merge_func: Callable
) -> RunningAggregate:
    def aggregate_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, w: agg_func(name).over(
            w.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return RunningAggregate(
        column,
        aggregate_up_to(0),
        aggregate_up_to(-1),
        lambda name, _: agg_func(name),
        merge_func,
    )


def _make_null_safe(binary_op: Callable) -> Callable[[Column, Column], Column]:
    return lambda left, right: F.coalesce(binary_op(left, right), left, right)


def _pick_non_null_by_position(agg_func: Callable) -> Callable[[str, Column], Column]:
    return lambda name, position: agg_func(name, F.when(F.isnotnull(name), position))
