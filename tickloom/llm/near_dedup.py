"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets share one graph node. Nodes whose :class:`HyperMinHash` sketches match
in a band share an LSH bucket. Two passes connect all similar nodes within a bucket without
enumerating its pairs:

1. Each bucket's first node (the pivot) is compared with the others. This merges most duplicates in
   linear time.
2. If a bucket still has several components, nodes outside the largest are compared with the rest.
   Buckets with the same largest component form one group, so a node is shuffled once per group
   rather than once per bucket.

Comparisons run in tiles of two bounded-size blocks, regardless of bucket size. Each tile estimates
similarities from the sketches, verifies the candidates against the full sets, and returns only the
edges that merge separate components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tickloom.llm.arrays import RaggedArray, split_batches_by_size
from tickloom.llm.documents import (
    BATCH_BYTES,
    ROW_KEY_DDL,
    Batches,
    with_row_key,
    compress_texts,
    disable_broadcast,
    restore_columns,
    stored,
    decompress_batches,
)
from tickloom.llm.hyperminhash import HyperMinHash
from tickloom.operators.components import connected_components

# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 6
_MILLION = 10**6


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity criteria and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity. The default sketch misses 8 in a million pairs at exactly 0.8
    # and 2 in a billion at 0.85; a lower threshold needs shorter or more bands.
    threshold: float = 0.8
    sketcher: HyperMinHash = HyperMinHash()
    # Target mean block size within a tile, in documents or, for long documents, in shingles.
    block_documents: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.sketcher.miss_chance(self.threshold) > 1e-3
        ):
            raise ValueError(
                f"{self.sketcher} would miss pairs of similarity {self.threshold}."
            )

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        sets = []
        for text in texts:
            words = text.tobytes().lower().split()
            shingles = zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
            hashes = np.sort(
                np.fromiter(map(xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64)
            )
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return RaggedArray.of_arrays(sets, np.uint64)

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether the ratio meets the threshold, using integers to avoid rounding error."""
        return numerator * _MILLION >= denominator * round(self.threshold * _MILLION)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Find the connected components of the document similarity graph defined by ``likeness``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle forms one shingle; a text that is null or has no words has none and matches nothing.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id), ``kept`` and the join key ``row``. Exactly one row per component is kept, one with
    that id, even if ids or rows are duplicated. Null ids rank last. Other columns are ignored, and
    empty input produces empty output.
    """
    keyed_docs = with_row_key(docs).select("row", "text")
    raw_sketches = keyed_docs.mapInArrow(
        partial(_compute_sketches, likeness),
        f"{ROW_KEY_DDL}, n_shingles BIGINT, digest BINARY, registers BINARY",
    )
    sketches = stored(raw_sketches.withColumn("node", F.monotonically_increasing_id()))
    non_empty_sketches = sketches.filter("n_shingles > 0")
    distinct_nodes = stored(
        non_empty_sketches.groupBy("digest").agg(F.min("node").alias("node"))
    )
    labels = _find_connected_components(keyed_docs, sketches, distinct_nodes, likeness)

    labels_by_digest = stored(
        _with_component_labels(distinct_nodes, labels).drop("node")
    )
    members = sketches.select("row", "n_shingles", "digest", "node")
    members = stored(
        _with_component_labels(members, labels_by_digest, "digest").drop("digest")
    )
    first_member = F.min(
        F.struct(F.isnull("row.doc_id").alias("unnamed"), "row", "node")
    )
    representatives = stored(
        members.groupBy("component").agg(first_member.alias("keeper"))
    )
    return members.join(representatives, "component").selectExpr(
        "row.doc_id",
        "n_shingles",
        "keeper.row.doc_id AS component_id",
        "keeper.node = node AS kept",
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the kept row of each :func:`group_near_duplicates` component, with all its columns.

    Texts without words are all retained, except that rows with the same id and text are deduplicated.
    """
    kept_keys = stored(
        group_near_duplicates(docs, likeness).filter("kept").select("row")
    )
    kept_docs = with_row_key(docs).join(
        disable_broadcast(kept_keys), "row", "left_semi"
    )
    return restore_columns(kept_docs.dropDuplicates(["row"]), docs)


def _find_connected_components(
    keyed_docs: DataFrame,
    sketches: DataFrame,
    distinct_nodes: DataFrame,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    registers = sketches.join(distinct_nodes, "node", "left_semi").select(
        "node", "registers"
    )
    bands = stored(
        registers.mapInArrow(
            partial(_compute_band_keys, likeness), "node BIGINT, bucket BIGINT"
        )
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    buckets = stored(buckets.filter("pivot < last").drop("last"))
    members = stored(bands.join(buckets, "bucket").filter("node != pivot"))

    candidates = members.selectExpr("explode(array(node, pivot)) AS node").distinct()
    candidate_keys = stored(
        sketches.join(candidates, "node", "left_semi").select("row", "node")
    )
    texts = (
        compress_texts(keyed_docs)
        .join(disable_broadcast(candidate_keys), "row")
        .dropDuplicates(["node"])
    )
    shingle_sets = stored(
        texts.mapInArrow(
            partial(_compute_shingle_sets, likeness),
            "node BIGINT, weight DOUBLE, hashes BINARY",
        )
    )

    pivot_groups = members.selectExpr(
        "pivot AS crowd", "explode(array(node, pivot)) AS node"
    )
    pivot_groups = pivot_groups.selectExpr(
        "*", "node AS component", "node = crowd AS probing"
    )
    edges = _find_similarity_edges(pivot_groups, shingle_sets, likeness)
    labels = connected_components(edges)

    members = stored(_with_component_labels(members, labels))
    bucket_stats = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.expr("max(struct(count, component)).component crowd"), F.expr("count(*) n")
    )
    unresolved_buckets = stored(bucket_stats.filter("n > 1"))
    if unresolved_buckets.isEmpty():
        return labels
    groups = members.join(unresolved_buckets, "bucket")
    groups = groups.selectExpr(
        "crowd", "node", "component", "component != crowd AS probing"
    )
    return connected_components(
        edges.union(_find_similarity_edges(groups, shingle_sets, likeness))
    )


def _with_component_labels(
    nodes: DataFrame, labels: DataFrame, join_key: str = "node"
) -> DataFrame:
    return nodes.join(labels, join_key, "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_similarity_edges(
    groups: DataFrame, shingle_sets: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Compare each ``probing`` node with all nodes of other components in its group (``crowd``)."""
    members = stored(
        groups.distinct().join(shingle_sets.select("node", "weight"), "node")
    )
    block_counts = members.groupBy("crowd").agg(
        F.expr("ceil(sum(IF(probing, weight, 0))) AS probing_blocks"),
        F.expr("ceil(sum(IF(probing, 0, weight))) AS other_blocks"),
    )
    tiles = members.join(stored(block_counts), "crowd").selectExpr(
        "crowd",
        "node",
        "component",
        """IF(probing, pmod(xxhash64(node), probing_blocks),
              probing_blocks + pmod(xxhash64(node), other_blocks)) AS block""",
        "explode(sequence(0, probing_blocks + IF(probing, other_blocks, 0) - 1)) AS partner",
    )
    tiles = tiles.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    by_tile = tiles.join(shingle_sets.drop("weight"), "node").groupBy(
        "crowd", "low", "high"
    )
    return stored(
        by_tile.applyInArrow(
            lambda tile: _find_tile_edges(tile, likeness), "a BIGINT, b BIGINT"
        )
    )


def _compute_sketches(likeness: SimilaritySettings, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        shingle_sets = likeness.shingle_sets(RaggedArray.of_bytes(batch["text"]))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_shingles": shingle_sets.lengths,
                "digest": list(map(xxh3_128_digest, shingle_sets)),
                "registers": [
                    sketch.tobytes()
                    for sketch in likeness.sketcher.sketch(shingle_sets)
                ],
            }
        )


def _compute_band_keys(likeness: SimilaritySettings, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "registers", BATCH_BYTES // 4):
        registers = RaggedArray.of_bytes(batch["registers"]).values.view(np.uint16)
        band_keys = likeness.sketcher.band_keys(registers.reshape(len(batch), -1))
        nodes = np.repeat(batch["node"].to_numpy(), likeness.sketcher.bands)
        yield pa.record_batch({"node": nodes, "bucket": band_keys.ravel()})


def _compute_shingle_sets(likeness: SimilaritySettings, batches: Batches) -> Batches:
    for batch, texts in decompress_batches(batches):
        shingle_sets = likeness.shingle_sets(texts)
        weight = np.clip(
            shingle_sets.lengths / likeness.block_shingles,
            1 / likeness.block_documents,
            1,
        )
        serialized_sets = [hashes.tobytes() for hashes in shingle_sets]
        yield pa.record_batch(
            {"node": batch["node"], "weight": weight, "hashes": serialized_sets}
        )


def _find_tile_edges(tile: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    """Return enough edges between a tile's two blocks to connect all their similar nodes."""
    serialized_sets = RaggedArray.of_bytes(tile["hashes"])
    sets = RaggedArray(
        serialized_sets.values.view(np.uint64), serialized_sets.offsets // 8
    )
    sizes = sets.lengths
    registers = likeness.sketcher.sketch(sets)
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_pending = blocks == tile["high"][0].as_py()
    edges = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[probe] = False
        probe_size = sizes[probe]
        probe_set = sets.values[sets.offsets[probe] : sets.offsets[probe + 1]]
        has_similar_size = likeness.reached(
            np.minimum(sizes, probe_size), np.maximum(sizes, probe_size)
        )
        candidates = np.flatnonzero(
            is_pending & has_similar_size & (components != components[probe])
        )
        if not len(candidates):
            continue
        estimate, n_buckets = likeness.sketcher.jaccard(
            registers[probe], registers[candidates], probe_size, sizes[candidates]
        )
        std_error = np.sqrt(likeness.threshold * (1 - likeness.threshold) / n_buckets)
        candidates = candidates[
            estimate + _STANDARD_ERRORS * std_error + 2 / n_buckets
            >= likeness.threshold
        ]

        candidate_sets = sets.take(candidates)
        is_shared = (
            probe_set.take(
                np.searchsorted(probe_set, candidate_sets.values), mode="clip"
            )
            == candidate_sets.values
        )
        n_shared = np.bincount(
            candidate_sets.owners()[is_shared], minlength=len(candidates)
        )
        matches = candidates[
            likeness.reached(n_shared, probe_size + sizes[candidates] - n_shared)
        ]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        edges.append(
            np.stack(np.broadcast_arrays(nodes[probe], nodes[matches[first_idx]]))
        )
    return pa.table(list(np.concatenate(edges, axis=1)), ["a", "b"])
