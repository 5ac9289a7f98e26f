"""Content-defined chunking and minimizers, which find the same boundaries in identical passages."""

from collections.abc import Iterator

import numpy as np

from tickloom.llm.arrays import RaggedArray

# Base of the polynomial hash. Any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15
# Number of positions hashed per block, small enough to fit in the CPU cache.
_BLOCK_BYTES = 1 << 15

# Number of preceding bytes that determine a chunk boundary. Also the minimum chunk size.
BOUNDARY_CONTEXT_BYTES = 16


def find_chunk_offsets(texts: RaggedArray, mean_bytes: int) -> np.ndarray:
    """Return offsets into ``texts.values`` that split UTF-8 texts into chunks.

    Chunks average about ``mean_bytes``. No chunk is empty, spans two texts or splits a character.
    """
    threshold = np.uint64((2**64 - 1) // mean_bytes)
    candidates = [
        np.flatnonzero(hashes <= threshold) + block_start + BOUNDARY_CONTEXT_BYTES
        for block_start, hashes in _iter_rolling_hashes(
            texts.values[:-1], BOUNDARY_CONTEXT_BYTES
        )
    ]
    cuts = np.concatenate([np.empty(0, np.int64), *candidates])
    cuts = cuts[cuts - texts.offsets[texts.owners(cuts)] >= BOUNDARY_CONTEXT_BYTES]
    cuts = cuts[np.diff(cuts, prepend=0) >= BOUNDARY_CONTEXT_BYTES]
    return np.union1d(align_to_character_starts(texts.values, cuts), texts.offsets)


def align_to_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Move positions that lie inside a UTF-8 character back to its first byte."""
    for _ in range(3):
        is_continuation = (positions < len(data)) & (
            data.take(positions, mode="clip") >> 6 == 2
        )
        positions = positions - is_continuation
    return positions


def find_minimizer_segments(
    texts: RaggedArray, window: int, k: int
) -> tuple[np.ndarray, ...]:
    """Group all windows of ``window`` bytes by their minimizer (Roberts et al., 2004).

    A window's minimizer is its leftmost ``k``-byte substring with the lowest hash, and its anchor
    is the offset of that substring. A segment is the text covered by a maximal run of windows with
    the same anchor. Returns each segment's start, end and anchor as offsets into ``texts.values``.
    """
    kmers_per_window = window - k + 1
    index_mask = np.uint64(2**32 - 1)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start, hashes in _iter_rolling_hashes(
        texts.values, k, overlap=kmers_per_window - 1
    ):
        sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, kmers_per_window)
        changes = np.flatnonzero(
            np.concatenate([[True], min_keys[1:] != min_keys[:-1]])
        )
        run_starts.append(changes + block_start)
        anchors.append((min_keys[changes] & index_mask).astype(np.int64) + block_start)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_new_anchor = np.diff(anchors, prepend=-1) != 0
    run_starts = run_starts[is_new_anchor]
    anchors = anchors[is_new_anchor]

    # A run also ends where its windows would cross a text boundary.
    limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    bounds = np.unique(np.concatenate([run_starts, texts.offsets, limits]))
    in_bounds = bounds[:-1] < limits[texts.owners(bounds[:-1])]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds] + window - 1
    return starts, ends, anchors[np.searchsorted(run_starts, starts, "right") - 1]


def _iter_rolling_hashes(
    data: np.ndarray, width: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's offset and the Karp-Rabin hashes of its ``width``-byte substrings."""
    size = min(_BLOCK_BYTES + overlap + width - 1, len(data))
    powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(
        size, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod() * np.uint64(_HASH_BASE)
    for block_start in range(0, len(data) - overlap - width + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + size]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=sums[1:])
        yield block_start, (sums[width:] - sums[:-width]) * inverses[
            : len(sums) - width
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
