"""Remove every substring of at least ``min_bytes`` bytes that occurs more than once in a corpus.

Building a suffix array over the whole corpus is impractical and unnecessary. Identical windows of
``min_bytes`` have the same minimizer at the same offset. Texts are therefore split into *segments*,
each covering the consecutive windows that share a minimizer, and segments are compared only within
the same minimizer key (the ``core`` column):

1. A segment with a unique minimizer contains no repeat, and a segment that occurs more than once is
   repeated in full. Both cases are detected by counting hashes, without shuffling text.
2. The remaining segments are deduplicated into *candidates*. For each bucket of minimizers, each
   corpus shard computes the Burrows-Wheeler transform of its candidates, aligned on the minimizer.
3. The transforms in a bucket are merged (:mod:`tickloom.llm.bwt`). This gives the suffix order and
   common prefixes across all shards, and from those the exact repeated byte intervals.

A minimizer with too many candidates, such as one at the edge of a passage quoted by a third of the
corpus, causes skew. Its segments are split into shorter runs of windows, which share a longer
substring to use as the key. A single window is its own key, so this always ends with small groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tickloom.llm import bwt
from tickloom.llm.arrays import (
    RaggedArray,
    split_batches_by_size,
    merge_intervals,
    lengths_to_offsets,
    build_struct_list_array,
)
from tickloom.llm.documents import (
    BATCH_BYTES,
    ROW_KEY_DDL,
    Batches,
    with_row_key,
    compress_texts,
    stored,
    decompress_batches,
)
from tickloom.llm.rolling import find_minimizer_segments
from tickloom.session import get_shuffle_parallelism

# A segment is `length` bytes of a text from `start`. `lead` is the column of its first byte in the
# grid that aligns segments on their minimizers.
_SEGMENT_LOCATION_SCHEMA = (
    f"core BIGINT, {ROW_KEY_DDL}, start BIGINT, length BIGINT, lead BIGINT"
)
_INTERVALS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
# Number of runs that a skewed segment's windows are split into per iteration.
_SPLIT_WINDOWS = 16
# Maximum number of windows segmented at a time, regardless of text length.
_SCAN_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class MergePartitioning:
    """Settings for partitioning candidates across tasks. They do not affect the result."""

    shards: int = 4
    # Mean number of segments per merge bucket, and the maximum number of candidates per minimizer.
    bucket_pieces: int = 8192
    max_rivals: int = 512


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    layout: MergePartitioning = MergePartitioning(),
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``min_bytes`` UTF-8 bytes.

    Occurrences may overlap and may be in any document, but never span two. All occurrences are
    removed. Returns, for each input row, ``doc_id``, ``n_bytes``, the maximal ``removed`` intervals
    (``start``, ``stop``) and the remaining bytes as ``kept``, which may contain partial characters.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    # Maximum windows per minimizer. Minimizers a third of a window long rarely match by chance.
    reach = max(1, min_bytes * 16 // 25)
    keyed_docs = with_row_key(docs).select("row", "text")
    texts = compress_texts(keyed_docs)

    extract = partial(_extract_segments, min_bytes, reach)
    segments = stored(
        keyed_docs.mapInArrow(
            extract, f"{_SEGMENT_LOCATION_SCHEMA}, stop BIGINT, digest BINARY"
        )
    )
    shared_minimizers = stored(
        segments.groupBy("core").agg(_min_occurrences()).filter("copies > 1")
    )
    duplicates, candidates = _find_duplicates_and_candidates(
        stored(segments.join(shared_minimizers, "core", "left_semi"))
    )
    candidates_by_row = candidates.groupBy("row").agg(
        F.collect_list(F.struct(*candidates.columns)).alias("pieces")
    )
    candidates = stored(
        texts.join(candidates_by_row, "row").mapInArrow(
            _fetch_segment_bytes,
            f"{_SEGMENT_LOCATION_SCHEMA}, rivals BIGINT, bytes BINARY",
        )
    )

    is_skewed = F.col("rivals") > layout.max_rivals
    repeat_dfs = [duplicates]
    mergeable_dfs = [candidates.filter(~is_skewed)]
    run_length = reach
    while not candidates.filter(is_skewed).isEmpty():
        run_length = -(-run_length // _SPLIT_WINDOWS)
        duplicates, candidates = _find_duplicates_and_candidates(
            stored(_split_segments(candidates.filter(is_skewed), run_length, min_bytes))
        )
        candidates = stored(candidates)
        repeat_dfs.append(duplicates)
        mergeable_dfs.append(candidates.filter(~is_skewed))
    repeat_dfs.append(
        _merge_shards(
            reduce(DataFrame.unionByName, mergeable_dfs), min_bytes, reach, layout
        )
    )

    repeats_by_row = reduce(DataFrame.unionByName, repeat_dfs).groupBy("row")
    repeats_by_row = stored(
        repeats_by_row.agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    )
    return texts.join(repeats_by_row, "row", "left").mapInArrow(
        _remove_intervals,
        f"doc_id BIGINT, n_bytes BIGINT, removed {_INTERVALS_TYPE}, kept BINARY",
    )


def _min_occurrences() -> Column:
    """Return an aggregate that gives a lower bound on the number of segment occurrences.

    A row with ``stop > start + length`` represents a run of identical segments and counts as two.
    """
    return F.expr("sum(IF(stop > start + length, 2, 1)) AS copies")


def _find_duplicates_and_candidates(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the intervals of duplicate segments and the candidates that still need comparing."""
    dedup_keys = ["core", "digest"]
    first_occurrence = F.min(
        F.struct(*segments.drop(*dedup_keys, "stop").columns)
    ).alias("first")
    distinct_segments = stored(
        segments.groupBy(dedup_keys)
        .agg(_min_occurrences(), first_occurrence)
        .select(*dedup_keys, "copies", "first.*")
    )
    duplicates = segments.join(
        distinct_segments.filter("copies > 1"), dedup_keys, "left_semi"
    )
    minimizer_stats = distinct_segments.groupBy("core").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    unresolved_minimizers = stored(
        minimizer_stats.filter("rivals > 1 AND fewest = 1").drop("fewest")
    )
    candidates = distinct_segments.drop("digest", "copies").join(
        unresolved_minimizers, "core"
    )
    return duplicates.select("row", "start", "stop"), candidates


def _split_segments(segments: DataFrame, run_length: int, window: int) -> DataFrame:
    """Split segments at each window whose grid column is a multiple of ``run_length``."""
    last_column = f"lead + length - {window}"
    splits = segments.selectExpr(
        "*",
        f"explode(sequence(lead DIV {run_length} * {run_length}, {last_column}, {run_length})) AS column",
    )
    splits = splits.selectExpr(
        "*",
        "greatest(column - lead, 0) AS skipped",
        f"least(column + {run_length - 1}, {last_column}) - greatest(column, lead) + {window} AS size",
    )
    shared_substring = (
        f"substring(bytes, column + {run_length} - lead, {window - run_length + 1})"
    )
    splits = splits.selectExpr(
        f"xxhash64(core, column, {shared_substring}) AS core",
        "row",
        "start + skipped AS start",
        "size AS length",
        "lead + skipped AS lead",
        "substring(bytes, skipped + 1, size) AS bytes",
    )
    return splits.selectExpr(
        "*", "start + length AS stop", "unhex(sha1(bytes)) AS digest"
    )


def _merge_shards(
    candidates: DataFrame, window: int, reach: int, layout: MergePartitioning
) -> DataFrame:
    """Find repeated intervals among the candidates by merging the shard BWTs of each bucket."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        leads = shard["lead"].to_numpy()
        bwt_rows = bwt.transform(
            RaggedArray.of_bytes(shard["bytes"]), leads, reach + window - 1
        )
        origins = shard["start"].to_numpy() - leads
        sources = {"row": shard["row"].combine_chunks(), "origin": origins}
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "sources": build_struct_list_array(
                    lengths_to_offsets([len(shard)]), **sources
                ),
                "transform": [bwt_rows.tobytes()],
            }
        )

    def merge_bucket(shards: pa.Table) -> pa.Table:
        buffers = RaggedArray.of_bytes(shards["transform"])
        transforms = [buffer.reshape(reach + window - 1, -1) for buffer in buffers]
        segment_indices, starts, stops = bwt.find_repeated_intervals(transforms, window)
        sources = shards["sources"].combine_chunks().flatten().take(segment_indices)
        origins = sources.field("origin").to_numpy()
        return pa.table(
            {
                "row": sources.field("row"),
                "start": origins + starts,
                "stop": origins + stops,
            }
        )

    n_buckets = max(
        get_shuffle_parallelism(candidates.sparkSession),
        candidates.count() // layout.bucket_pieces,
    )
    bucketed = candidates.selectExpr(
        "*",
        f"pmod(core, {n_buckets}) AS bucket",
        f"pmod(row.text_hash, {layout.shards}) AS shard",
    )
    transforms = bucketed.groupBy("bucket", "shard").applyInArrow(
        transform_shard,
        f"bucket BIGINT, sources ARRAY<STRUCT<{ROW_KEY_DDL}, origin BIGINT>>, transform BINARY",
    )
    by_bucket = transforms.groupBy("bucket")
    return by_bucket.applyInArrow(
        merge_bucket, f"{ROW_KEY_DDL}, start BIGINT, stop BIGINT"
    )


def _extract_segments(window: int, reach: int, batches: Batches) -> Batches:
    minimizer_bytes = window - reach + 1
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        texts = RaggedArray.of_bytes(batch["text"])
        data = memoryview(texts.values)
        for starts, stops, anchors in _iter_segments_by_block(
            texts, window, minimizer_bytes
        ):
            spans = zip(starts.tolist(), stops.tolist())
            digests = np.array(
                [xxh3_128_digest(data[start:stop]) for start, stop in spans], object
            )
            row_indices = texts.owners(starts)
            # Periodic text produces runs of identical segments; collapse each run into one row.
            differs = (digests[1:] != digests[:-1]) | (
                row_indices[1:] != row_indices[:-1]
            )
            is_first, is_last = np.append(True, differs), np.append(differs, True)
            minimizer_hashes = (
                xxh3_64_intdigest(data[anchor : anchor + minimizer_bytes])
                for anchor in anchors[is_first].tolist()
            )
            text_offsets = texts.offsets[row_indices[is_first]]
            yield pa.record_batch(
                {
                    "core": np.fromiter(minimizer_hashes, np.uint64).view(np.int64),
                    "row": batch["row"].take(row_indices[is_first]),
                    "start": starts[is_first] - text_offsets,
                    "length": (stops - starts)[is_first],
                    "lead": (reach - 1 + starts - anchors)[is_first],
                    "stop": stops[is_last] - text_offsets,
                    "digest": pa.array(digests[is_first], pa.binary()),
                }
            )


def _iter_segments_by_block(
    texts: RaggedArray, window: int, minimizer_bytes: int
) -> Iterator[list[np.ndarray]]:
    for block_start in range(0, len(texts.values), _SCAN_BLOCK_BYTES):
        values = texts.values[
            block_start : block_start + _SCAN_BLOCK_BYTES + window - 1
        ]
        block = RaggedArray(
            values, np.clip(texts.offsets - block_start, 0, len(values))
        )
        segment_offsets = [
            block_start + offsets
            for offsets in find_minimizer_segments(block, window, minimizer_bytes)
        ]
        if len(segment_offsets[0]):
            yield segment_offsets


def _fetch_segment_bytes(batches: Batches) -> Batches:
    for batch, texts in decompress_batches(batches):
        segments = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        text_offsets = np.repeat(
            texts.offsets[:-1], batch["pieces"].value_lengths().to_numpy()
        )
        spans = zip(
            (text_offsets + segments["start"].to_numpy()).tolist(),
            segments["length"].to_pylist(),
        )
        segment_bytes = [
            texts.values[start : start + length].tobytes() for start, length in spans
        ]
        yield segments.append_column("bytes", pa.array(segment_bytes, pa.binary()))


def _remove_intervals(batches: Batches) -> Batches:
    for batch, texts in decompress_batches(batches):
        row_indices = np.repeat(
            np.arange(len(batch)), batch["repeats"].value_lengths().fill_null(0)
        )
        # Pad each text by one position so that intervals from adjacent texts are not merged.
        padded_offsets = texts.offsets + np.arange(len(texts) + 1)
        bounds = (
            bound.to_numpy() + padded_offsets[row_indices]
            for bound in batch["repeats"].flatten().flatten()
        )
        starts, stops = merge_intervals(*bounds)
        row_indices = np.searchsorted(padded_offsets, starts, "right") - 1
        interval_offsets = np.searchsorted(starts, padded_offsets)

        edges = np.column_stack([starts - row_indices, stops - row_indices]).ravel()
        span_lengths = np.diff(edges, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        removed_before = lengths_to_offsets(stops - starts)[interval_offsets]
        kept_texts = RaggedArray(
            texts.values[keep_mask], texts.offsets - removed_before
        )
        removed_intervals = {
            "start": starts - padded_offsets[row_indices],
            "stop": stops - padded_offsets[row_indices],
        }
        yield pa.record_batch(
            {
                "doc_id": batch["row"].field("doc_id"),
                "n_bytes": batch["n_bytes"],
                "removed": build_struct_list_array(
                    interval_offsets, **removed_intervals
                ),
                "kept": kept_texts.to_binary(),
            }
        )
