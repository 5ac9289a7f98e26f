"""Exact window functions over groups that are too large for one task.

``Window.partitionBy("symbol")`` sends all rows of a symbol to one task, and an unpartitioned window
does so for the whole table. This module splits an oversized group along its sort order into blocks
of similar size, and evaluates windows per block:

* Bounded frames (lags, rolling means) work across block boundaries because blocks overlap.
* Running aggregates (counts, sums, fills) are carried forward through one summary row per block.

The boundaries ("cuts") are sampled rows, as in Spark's range partitioning, so they adapt to the
data distribution. The sample only affects how work is divided; results never depend on it.
Groups that fit in one task are not split, and if all fit, the plan is that of a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.literals import nested_literal_sql
from tickloom.operators.running import RunningAggregate, running_sum
from tickloom.session import get_shuffle_parallelism
from tickloom.settings import SEED, TASK_MEMORY_ROWS, MAX_UNSPLIT_GROUP_ROWS

BLOCK_COL = "_block"
IS_OWN_ROW_COL = "_own"

# Using several blocks per task reduces skew from hash partitioning.
BLOCKS_PER_TASK = 8
# Limits the number of boundaries, and therefore the size of every table this module broadcasts.
MAX_BLOCKS = 16_384
# Sample enough rows per block to keep block sizes even and the overlap near 1/16 of a block.
MIN_SAMPLES_PER_BLOCK = 64
SAMPLES_PER_OVERLAP_ROW = 16
# Approximate number of copies of each row that chained windows hold in a task, one per sort.
WINDOW_COPY_FACTOR = 4
# Minimum rows per task to justify exceeding the session's configured parallelism.
MIN_TASK_ROWS = 10_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


@dataclass(frozen=True, eq=False)
class Blocks:
    """The block boundaries for the groups in ``source``. Create instances with :meth:`plan`."""

    source: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    largest_group: int
    # Sorted boundaries, as JSON values. Each holds the position of a block's first row ("at")
    # and the positions where the overlap starts and ends around it ("back", "ahead").
    cuts: tuple[dict, ...] = ()
    position_type: str = ""

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        divided_by_key: bool = False,
    ) -> "Blocks":
        """Count the rows in each group and split the groups that exceed the target task size.

        ``before`` and ``after`` set how many rows each block needs from the previous and next
        block. To plan for the output of an expensive row-wise transform, such as parsing, pass its
        input as ``rows`` and the transform as ``prepare``; planning then runs it on the sample only.

        Set ``divided_by_key`` if there is a single key and storage may be partitioned by it. Only
        the large groups are then sampled, so the sampling scan can prune the files of all others.
        """
        spark = rows.sparkSession
        sizes_df = rows.groupBy(*keys).count()
        if divided_by_key:
            total_rows, size_by_key = _collect_largest_groups(sizes_df, *keys)
            max_group_rows = max(size_by_key.values(), default=0)
        else:
            total_rows, max_group_rows = sizes_df.selectExpr(
                "nvl(sum(count), 0)", "nvl(max(count), 0)"
            ).first()
        unsplit_plan = cls(
            prepare(rows), tuple(keys), tuple(order), total_rows, max_group_rows
        )
        max_task_rows = max(TASK_MEMORY_ROWS.get(spark), MIN_TASK_ROWS)
        task_rows = max(
            MAX_UNSPLIT_GROUP_ROWS.get(spark),
            min(total_rows // get_shuffle_parallelism(spark), max_task_rows),
        )
        if max_group_rows <= task_rows:
            return unsplit_plan

        if divided_by_key:
            large_keys = [
                key for key, size in size_by_key.items() if size > task_rows / 2
            ]
            rows = rows.filter(F.col(*keys).isin(large_keys))
        block_rows = max(
            task_rows // BLOCKS_PER_TASK, total_rows // MAX_BLOCKS + 1, before, after
        )
        samples_per_block = max(
            MIN_SAMPLES_PER_BLOCK, SAMPLES_PER_OVERLAP_ROW * (before + after)
        )
        stride = min(samples_per_block, block_rows)
        fraction = stride / block_rows
        sample_df = prepare(rows.sample(fraction, SEED)).select(*keys, *order)
        candidates_df = unsplit_plan._candidate_cuts(sample_df, before, after)
        cuts_df = candidates_df.filter(
            f"size > {task_rows * fraction / 2} AND rank > 1 AND (rank - 1) % {stride} = 0"
        )
        cuts_json = cuts_df.agg(
            F.to_json(F.sort_array(F.collect_set("cut")), _LOSSLESS_JSON_OPTIONS)
        ).first()[0]
        position_type = sample_df.schema.simpleString()
        return replace(
            unsplit_plan, cuts=tuple(json.loads(cuts_json)), position_type=position_type
        )

    def _candidate_cuts(
        self, sample_df: DataFrame, before: int, after: int
    ) -> DataFrame:
        if self.keys:
            sample_df = sample_df.dropna(subset=list(self.keys))
        if before or after:
            sample_df = sample_df.distinct()
        # The sample is a subset of the table, so an offset of n sampled rows spans at least n rows.
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        position = self.position
        cut = F.struct(
            position.alias("at"),
            F.lag(position, before).over(group_window).alias("back"),
            F.lead(position, after).over(group_window).alias("ahead"),
        )
        return sample_df.select(
            cut.alias("cut"),
            F.row_number().over(group_window).alias("rank"),
            F.count("*").over(unbounded_frame(group_window)).alias("size"),
        ).filter("cut.ahead IS NOT NULL")

    @property
    def position(self) -> Column:
        """A row's global sort key: a struct of the key and order columns."""
        return F.expr(f"struct({', '.join(self.keys + self.order)})")

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by the keys and block number."""
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's block number, which is the number of boundaries at or before it.

        Uses a binary search with one projection per bit, so that it is compiled with the scan.
        Rows with a key value that appears in no boundary skip the search and stay in block 0.
        """
        assigned_df = rows.select(
            "*", F.lit(0).alias(BLOCK_COL), self._cut_position.alias("_position")
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._positions("at", slice(2**bit - 1, None, 2 ** (bit + 1)))
            next_bit = f"IF(_position >= get({pivots}, {BLOCK_COL}), 1, 0)"
            assigned_df = assigned_df.withColumn(
                BLOCK_COL, F.expr(f"2 * {BLOCK_COL} + {next_bit}")
            )
        return assigned_df.drop("_position")

    def overlapping(self, rows: DataFrame) -> DataFrame:
        """Assign blocks and copy overlap rows to the adjacent block with ``IS_OWN_ROW_COL`` false."""
        assigned_df = self.assign(rows)
        if not self.cuts:
            return assigned_df.withColumn(IS_OWN_ROW_COL, F.lit(True))
        target_blocks = f"""array(
            _home,
            IF(_position >= get({self._positions("back")}, _home), _home + 1, NULL),
            IF(_position < get({self._positions("ahead")}, _home - 1), _home - 1, NULL))"""
        return (
            assigned_df.withColumnRenamed(BLOCK_COL, "_home")
            .withColumn("_position", self._cut_position)
            .withColumn(BLOCK_COL, F.explode(F.expr(target_blocks)))
            .filter(f"{BLOCK_COL} IS NOT NULL")
            .withColumn(IS_OWN_ROW_COL, F.expr(f"{BLOCK_COL} = _home"))
            .drop("_home", "_position")
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a large block-assigned table for chained windows, sizing tasks by row count.

        Spark would coalesce partitions by the size of the narrow, compressed shuffle rows, which is
        a poor estimate of the wide rows that the windows produce. This adds no extra shuffle.
        """
        spark = rows.sparkSession
        n_tasks = WINDOW_COPY_FACTOR * self.n_rows // TASK_MEMORY_ROWS.get(spark)
        if n_tasks <= spark.sparkContext.defaultParallelism:
            return rows
        max_tasks = max(get_shuffle_parallelism(spark), self.n_rows // MIN_TASK_ROWS)
        # Spark drops a constant block number from the window keys, and would then shuffle again.
        partition_keys = (*self.keys, BLOCK_COL) if self.cuts else self.keys
        return rows.repartition(min(n_tasks, max_tasks), *partition_keys)

    def in_cut_groups(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of groups that have more than one block."""
        # A simple predicate per key can be pushed down through windows and joins to the scan.
        rows = rows.filter(self._has_cut_keys)
        if len(self.keys) > 1:
            rows = rows.join(
                F.broadcast(self._cut_blocks()), list(self.keys), "left_semi"
            )
        return rows

    def attach(self, rows: DataFrame, per_block_df: DataFrame) -> DataFrame:
        """Broadcast join a table with one row per block of a split group (at most two per boundary)."""
        return rows.join(F.broadcast(per_block_df), [*self.keys, BLOCK_COL], "left")

    def any_known(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Flag block-assigned rows whose group has any non-null value in the source ``column``."""
        block_has_value = F.count(column).over(unbounded_frame(self.window)) > 0
        if not self.cuts:
            return rows.withColumn(output_col, block_has_value)
        split_groups = self.in_cut_groups(self.source).groupBy(*self.keys)
        group_flags_df = split_groups.agg((F.count(column) > 0).alias(output_col))
        flagged_df = rows.join(F.broadcast(group_flags_df), list(self.keys), "left")
        return flagged_df.withColumn(
            output_col, F.coalesce(output_col, block_has_value)
        )

    def accumulate(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates to block-assigned rows, which must not include overlap rows."""
        in_block_cols = {
            name: agg.inclusive(agg.column, self.window)
            for name, agg in aggregates.items()
        }
        if not self.cuts:
            return rows.withColumns(in_block_cols)
        carry_aggs = {f"_entering_{name}": agg for name, agg in aggregates.items()}
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_entering_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = self.attach(
            rows.withColumns(in_block_cols), self._entering(rows, carry_aggs)
        )
        return joined_df.withColumns(merged_cols).drop(*carry_aggs)

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        ones_df = self.assign(rows.withColumn(output_col, F.lit(1)))
        return self.accumulate(
            ones_df, **{output_col: running_sum(output_col)}
        ).selectExpr(*rows.columns, output_col)

    @cached_property
    def _has_cut_keys(self) -> Column:
        predicate = F.lit(True)
        for key in self.keys:
            predicate &= F.col(key).isin(sorted({cut["at"][key] for cut in self.cuts}))
        return predicate

    @property
    def _cut_position(self) -> Column:
        """The :attr:`position`, or null if the key values show that the group is not split."""
        return F.when(self._has_cut_keys, self.position)

    def _entering(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        columns = sorted({agg.column for agg in aggregates.values()})
        non_null_df = rows.filter(
            " OR ".join(f"{column} IS NOT NULL" for column in columns)
        )
        position = self.position
        # Blocks with only nulls still need a summary row to carry earlier values forward.
        summary_df = (
            self.in_cut_groups(non_null_df)
            .unionByName(self._cut_blocks(), allowMissingColumns=True)
            .groupBy(*self.keys, BLOCK_COL)
            .agg(
                *[
                    agg.summary(agg.column, position).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COL)
        return summary_df.withColumns(
            {
                name: agg.exclusive(name, group_window)
                for name, agg in aggregates.items()
            }
        )

    def _cut_blocks(self) -> DataFrame:
        """Return the keys and block numbers on both sides of each boundary."""
        cuts_df = self.source.sparkSession.sql(
            f"SELECT posexplode({self._positions('at')})"
        )
        blocks_df = cuts_df.selectExpr(
            "col.*", f"explode(array(pos, pos + 1)) AS {BLOCK_COL}"
        )
        return blocks_df.select(*self.keys, BLOCK_COL)

    def _positions(self, field: str, cut_slice: slice = slice(None)) -> str:
        return nested_literal_sql(
            [cut[field] for cut in self.cuts[cut_slice]], f"ARRAY<{self.position_type}>"
        )


def _collect_largest_groups(sizes_df: DataFrame, key: str) -> tuple[int, dict]:
    """Return the total row count and the sizes of the ``MAX_BLOCKS`` largest groups."""
    rollup_df = sizes_df.rollup(key).agg(
        F.sum("count").alias("size"), F.grouping(key).alias("is_total")
    )
    top_rows = rollup_df.orderBy(F.desc("is_total"), F.desc("size")).take(
        1 + MAX_BLOCKS
    )
    total_rows = top_rows[0]["size"] if top_rows else 0
    return total_rows, {group[key]: group["size"] for group in top_rows[1:]}


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame that covers its entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, which may be empty, and sorted by ``order``."""
    blocks = Blocks.plan(rows, keys, order)
    new_cols = [name for name in aggregates if name not in rows.columns]
    return blocks.accumulate(blocks.assign(rows), **aggregates).selectExpr(
        *rows.columns, *new_cols
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    return Blocks.plan(rows, keys, order).number(rows, output_col)


def with_next_ids(
    rows: DataFrame, stored_df: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Assign sequential ids sorted by ``order``, starting after the maximum id in ``stored_df``."""
    max_id = F.coalesce(stored_df.agg(F.max(id_col)).scalar(), F.lit(0))
    return with_row_number(rows, [], order, id_col).withColumn(
        id_col, F.col(id_col) + max_id
    )
