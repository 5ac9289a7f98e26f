"""Traverse a chain of forward pointers in each group without processing a whole group in one task.

Rows are split into segments that fit in memory. For every row in a segment, a task computes where a
chain through that row would exit the segment. Pointer doubling over those exits finds the row at
which the actual chain enters each segment, and all segments are then traversed in parallel.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.settings import get_chunk_size
from tickloom.sources.scratch import materialize


def traverse_chains(df: DataFrame, key: str) -> DataFrame:
    """Return the rows reachable from the first row of each group.

    ``position`` must number the rows of a group from 1 without gaps. ``successor`` is a greater
    position, or null at the end of a chain. ``df`` is read several times.
    """
    segment_size = get_chunk_size(df.sparkSession)
    segment = F.expr(f"(position - 1) DIV {segment_size}")
    segmented_df = df.withColumn("_segment", segment)
    max_hops = segmented_df.agg(F.max("_segment")).first()[0]
    if max_hops:
        entries_df = _find_segment_entries(segmented_df, key, max_hops).withColumn(
            "_entry", F.lit(True)
        )
        flagged_df = segmented_df.join(entries_df, [key, "position"], "left")
    else:
        flagged_df = segmented_df.withColumn("_entry", F.col("position") == 1)
    visited_df = flagged_df.groupBy(key, "_segment").applyInArrow(
        _traverse_segment, flagged_df.schema
    )
    return visited_df.select(*df.columns)


def _find_segment_entries(
    segmented_df: DataFrame, key: str, max_hops: int
) -> DataFrame:
    pointers = segmented_df.select(key, "_segment", "position", "successor")
    exits = materialize(
        pointers.groupBy(key, "_segment").applyInArrow(
            _find_segment_exits, pointers.schema
        )
    )
    entries = segmented_df.filter("position = 1").select(key, "position")
    candidate_entries = (
        exits.selectExpr(key, "successor AS position").distinct().union(entries)
    )
    hops = exits.join(candidate_entries, [key, "position"], "left_semi").drop(
        "_segment"
    )
    for _ in range(max_hops.bit_length()):
        hops = materialize(hops.filter("successor IS NOT NULL"))
        new_entries = entries.join(hops, [key, "position"]).selectExpr(
            key, "successor AS position"
        )
        entries = materialize(entries.union(new_entries))
        next_hops = hops.selectExpr(key, "position AS _via", "successor")
        hops = (
            hops.withColumnRenamed("successor", "_via")
            .join(next_hops, [key, "_via"])
            .drop("_via")
        )
    return entries


def _find_segment_exits(segment: pa.Table) -> pa.Table:
    """Replace each successor with the first position its chain reaches outside the segment."""
    segment = segment.sort_by("position")
    first_position = segment["position"][0].as_py()
    exits = segment["successor"].to_pylist()
    for index in reversed(range(len(exits))):
        if exits[index] is not None and exits[index] - first_position < len(exits):
            exits[index] = exits[exits[index] - first_position]
    return segment.drop_columns("successor").append_column(
        "successor", pa.array(exits, "int64")
    )


def _traverse_segment(segment: pa.Table) -> pa.Table:
    """Return the rows the chain visits in this segment, or no rows if it never enters."""
    segment = segment.sort_by("position")
    first_position = segment["position"][0].as_py()
    successors = segment["successor"].to_pylist()
    index = segment["_entry"].index(True).as_py()
    visited = []
    while 0 <= index < len(successors):
        visited.append(index)
        index = -1 if successors[index] is None else successors[index] - first_position
    return segment.take(pa.array(visited, "int64"))
