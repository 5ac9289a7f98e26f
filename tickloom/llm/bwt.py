"""Positional Burrows-Wheeler transforms (BWT) of aligned strings, merged by interleave refinement.

The strings are aligned on a common grid, and only suffixes that start in the same column are ranked
against each other (Durbin, 2014). Row ``c`` of a transform holds the bytes of column ``c``, sorted
by the suffixes that follow them.

Transforms are merged without the original strings (Holt and McMillan, 2014). The interleave vector
records the source shard of each suffix in the merged order, and each iteration refines it by one
more byte. Because the strings are aligned, an iteration reads one row, not the whole transform.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tickloom.llm.arrays import RaggedArray

# Pads the grid around each string and never counts as a match. Valid UTF-8 never uses this byte.
PADDING_BYTE = 0xFF


def transform(
    strings: RaggedArray, start_columns: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute the BWT of one shard, with one row per grid column and one entry per string."""
    grid = np.full((len(strings), n_columns), PADDING_BYTE, np.uint8)
    for grid_row, string, start in zip(grid, strings, start_columns.tolist()):
        grid_row[start : start + len(string)] = string
    bwt = np.ascontiguousarray(grid.T)
    order = np.arange(len(strings))
    for row in bwt[::-1]:
        row[:] = row[order]
        order = order[row.argsort(kind="stable")]
    return bwt


def merge(
    transforms: Sequence[np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each column index, last to first, with its merged suffix array and LCP array.

    Strings are numbered consecutively across shards. ``lcp[i]`` is the length in bytes of the
    longest common prefix of the suffixes ranked ``i - 1`` and ``i``. The LCP array has one more
    entry than there are strings.
    """
    stacked = np.concatenate(transforms, axis=1)
    shard_sizes = [shard.shape[1] for shard in transforms]
    interleave = np.repeat(np.arange(len(shard_sizes), dtype=np.uint16), shard_sizes)
    suffix_array = np.arange(len(interleave))
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(len(stacked)))
    for column in reversed(range(len(stacked))):
        # Scatter each shard's bytes to its positions in the interleave, preserving their order.
        merged_row = np.empty_like(stacked[column])
        merged_row[interleave.argsort(kind="stable")] = stacked[column]
        order = merged_row.argsort(kind="stable")
        interleave = interleave[order]
        suffix_array = suffix_array[order]
        first_bytes = merged_row[order]

        # For adjacent suffixes with the same first byte, the new LCP is one plus the minimum LCP
        # between their previous ranks.
        min_lcp = np.minimum.reduceat(lcp, order + 1)[:-1]
        is_match = (first_bytes[1:] == first_bytes[:-1]) & (
            first_bytes[1:] != PADDING_BYTE
        )
        lcp = np.zeros_like(lcp)
        lcp[1:-1] = (min_lcp + 1) * is_match
        yield column, suffix_array, lcp


def find_repeated_intervals(
    transforms: Sequence[np.ndarray], min_length: int
) -> tuple[np.ndarray, ...]:
    """Find the intervals where a string matches another for at least ``min_length`` bytes.

    Returns arrays of string indices, start columns and exclusive end columns.
    """
    n_starts = len(transforms[0]) - min_length + 1
    is_repeated = np.zeros(
        (n_starts + 2, sum(shard.shape[1] for shard in transforms)), bool
    )
    for column, suffix_array, lcp in merge(transforms):
        if column < n_starts:
            meets_min_length = lcp >= min_length
            is_repeated[column + 1, suffix_array] = (
                meets_min_length[:-1] | meets_min_length[1:]
            )
    string_ids, boundaries = np.nonzero(np.diff(is_repeated, axis=0).T)
    return string_ids[::2], boundaries[::2], boundaries[1::2] + min_length - 1
