"""Small relational helpers that are robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ordering = Sequence[str | Column]


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering, agg_func: Callable
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def get_top_n(rows: DataFrame, order: Ordering, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows by descending ``order``, with a leading 1-based ``rank_col``."""
    top_rows = rows.orderBy(*[F.desc(column) for column in order]).limit(limit)
    entry = F.struct(
        F.struct(*order).alias("key"), F.struct(*rows.columns).alias("row")
    )
    ranked = top_rows.agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return ranked.selectExpr("posexplode(entries)").selectExpr(
        f"pos + 1 AS {rank_col}", "col.row.*"
    )


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Null keys never match."""
    return rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`anti_join`, for a batch that is cheap to read twice and usually small.

    As long as the batch is small enough for Spark to broadcast, the stored keys are never shuffled.
    """
    duplicate_keys = (
        stored.select(*keys)
        .distinct()
        .join(batch.select(*keys), list(keys), "left_semi")
    )
    return batch.join(duplicate_keys, list(keys), "left_anti")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that are filtered on or used in lambdas.

    Spark would inline a plain projection into every filter and lambda that references it. The
    output of a generator is evaluated exactly once per row.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(values)))
