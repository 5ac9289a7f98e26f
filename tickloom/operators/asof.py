"""As-of joins: match each row with the row of another table that is closest in time."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.blocks import accumulate
from tickloom.operators.running import last_known, next_known

Direction = Literal["backward", "forward", "nearest"]

_FILLS_BY_DIRECTION = {
    "backward": {"_earlier": last_known},
    "forward": {"_later": next_known},
    "nearest": {"_earlier": last_known, "_later": next_known},
}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    by: Sequence[str] = (),
    direction: Direction = "backward",
) -> DataFrame:
    """Left-join each row to its as-of match in ``right``; unmatched rows get nulls.

    Each order is a time column and a tie-breaker id for equal timestamps. Among the right rows
    with the same ``by`` keys, with no limit on distance, the match is

    * ``backward``: the last one at or before the left row's time;
    * ``forward``: the first one at or after it;
    * ``nearest``: the backward match, unless the first later row is strictly closer.

    All values come from the same matched row, so its nulls are preserved. Both sides are unioned
    into one timeline and shuffled once; there is no pairwise join, and neither side has to be
    small. If a group is split into blocks, the right side is read twice, so materialize it first
    if it is expensive to compute.
    """
    right_columns = [name for name in right.columns if name not in by]
    if duplicate_columns := set(right_columns) & set(left.columns):
        raise ValueError(
            f"Both sides of the as-of join have the columns {sorted(duplicate_columns)}."
        )
    (left_time, left_id), (right_time, right_id) = left_order, right_order

    # Include exact matches: at equal times, right rows sort after left rows only if going forward.
    probes = left.selectExpr(
        "*", f"{left_time} AS _time", "0 AS _side", f"{left_id} AS _id"
    )
    candidates = right.dropna(subset=[*by, right_time]).selectExpr(
        *by,
        f"{right_time} AS _time",
        f"{1 if direction == 'forward' else -1} AS _side",
        f"{right_id} AS _id",
        f"struct({', '.join(right_columns)}) AS _match",
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    fills = {
        name: fill_fn("_match")
        for name, fill_fn in _FILLS_BY_DIRECTION[direction].items()
    }
    filled_df = accumulate(timeline, by, ["_time", "_side", "_id"], **fills).filter(
        "_side = 0"
    )

    match_expr = next(iter(fills))
    if direction == "nearest":
        is_later_closer = f"_later.{right_time} - _time < _time - _earlier.{right_time}"
        match_expr = f"IF(_earlier IS NULL OR {is_later_closer}, _later, _earlier)"
    matched_df = filled_df.withColumn(
        "_match", F.expr(f"IF(_time IS NULL, NULL, {match_expr})")
    )
    return matched_df.selectExpr(*left.columns, "_match.*")
