"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
removes a constant fraction of the nodes regardless of topology, so long chains cost no more than
star graphs. At least one iteration always runs; the remaining edges are resolved in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.settings import get_chunk_size
from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a ``component``, identified by a member's id.

    Ids are 64-bit integers. Self-loops are ignored.
    """
    max_local_edges = get_chunk_size(edges.sparkSession)
    edges = _normalize_edges(edges)
    merge_maps: list[DataFrame] = []
    while not merge_maps or edges.count() > max_local_edges:
        merge_map = _find_merge_targets(edges, seed=len(merge_maps))
        merge_maps.append(merge_map)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", merge_map), "b", merge_map)
        )

    # At most ``max_local_edges`` edges remain regardless of input size, so one partition is safe.
    labels = materialize(
        edges.coalesce(1).mapInArrow(_run_union_find, "node BIGINT, component BIGINT")
    )
    for merge_map in reversed(merge_maps):
        labels = materialize(_relabel(merge_map, "component", labels))
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS component"
    )
    candidates_df = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    min_hash_candidate = F.expr(
        f"min_by(component, xxhash64(component, {seed})) AS component"
    )
    return materialize(candidates_df.groupBy("node").agg(min_hash_candidate))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    # Both sides are plain tables, so Spark can split join partitions skewed by high-degree nodes.
    mapping_df = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
