"""Merge the tokens of separately encoded chunks into the tokenization of the whole text.

A window around each chunk boundary is re-encoded. It is spliced in if it matches the chunks' tokens
on both sides of the boundary; otherwise its width is doubled until it does. A match guarantees
correctness: a sequence is the BPE encoding of its text if and only if each adjacent pair is
(Berglund and van der Merwe, 2023), and after a splice at a common token every pair comes from an
encoding that included its context.
"""

import numpy as np

from tickloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged_ranges,
    gather_slices,
)
from tickloom.llm.rolling import align_to_character_starts
from tickloom.llm.tokenizer import Encoder, find_safe_boundaries


def repair_chunk_boundaries(
    texts: RaggedArray,
    token_ids: np.ndarray,
    chunk_boundaries: np.ndarray,
    encoder: Encoder,
) -> RaggedArray:
    """Return each text's token ids, given its chunks' token ids and sorted boundary offsets."""
    safe_boundaries = find_safe_boundaries(texts)
    chunk_boundaries = chunk_boundaries[
        safe_boundaries[np.searchsorted(safe_boundaries, chunk_boundaries)]
        != chunk_boundaries
    ]
    radius = 3 * encoder.context_bytes
    while len(chunk_boundaries):
        token_ids, chunk_boundaries = _repair_within_window(
            radius, texts.values, safe_boundaries, token_ids, chunk_boundaries, encoder
        )
        radius *= 2
    return RaggedArray(
        token_ids,
        np.searchsorted(
            lengths_to_offsets(encoder.token_bytes[token_ids]), texts.offsets
        ),
    )


def _repair_within_window(
    radius: int,
    data: np.ndarray,
    safe_boundaries: np.ndarray,
    token_ids: np.ndarray,
    chunk_boundaries: np.ndarray,
    encoder: Encoder,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one repair pass and return the token ids and the boundaries that need a wider window."""
    # Clip each window at the nearest safe boundaries, where any two encodings agree.
    next_safe_idx = np.searchsorted(safe_boundaries, chunk_boundaries)
    prev_safe = safe_boundaries[next_safe_idx - 1]
    next_safe = safe_boundaries[next_safe_idx]
    window_starts = align_to_character_starts(
        data, np.maximum(chunk_boundaries - radius, prev_safe)
    )
    window_ends = align_to_character_starts(
        data, np.minimum(chunk_boundaries + radius, next_safe)
    )
    is_disjoint = np.concatenate(
        [[True], window_starts[1:] >= window_ends[:-1], [True]]
    )
    first = np.flatnonzero(is_disjoint[:-1])
    last = np.flatnonzero(is_disjoint[1:])

    windows = gather_slices(data, window_starts[first], window_ends[last])
    new_tokens = encoder.encode(windows)
    window_idx = new_tokens.owners()
    token_lengths = encoder.token_bytes[new_tokens.values]
    new_starts = (
        lengths_to_offsets(token_lengths)[:-1]
        + (window_starts[first] - windows.offsets[:-1])[window_idx]
    )
    new_ends = new_starts + token_lengths
    old_starts = lengths_to_offsets(encoder.token_bytes[token_ids])
    old_idx = np.searchsorted(old_starts, new_starts, "right") - 1
    is_common = (old_starts[old_idx] == new_starts) & (
        token_ids[old_idx] == new_tokens.values
    )

    def is_anchor_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        margin = encoder.context_bytes
        return (
            is_common
            & (new_starts >= lower[window_idx] + margin)
            & (new_ends <= upper[window_idx] - margin)
        )

    is_left_anchor = (new_starts == prev_safe[first][window_idx]) | is_anchor_between(
        window_starts[first], chunk_boundaries[first]
    )
    is_right_anchor = (new_ends == next_safe[last][window_idx]) | is_anchor_between(
        chunk_boundaries[last], window_ends[last]
    )
    splice_starts = np.minimum.reduceat(
        np.where(is_left_anchor, new_starts, len(data)), new_tokens.offsets[:-1]
    )
    splice_ends = np.maximum.reduceat(
        np.where(is_right_anchor, new_ends, 0), new_tokens.offsets[:-1]
    )
    can_splice = splice_starts < splice_ends

    delete_idx = ragged_ranges(
        *np.searchsorted(
            old_starts, [splice_starts[can_splice], splice_ends[can_splice]]
        )
    ).values
    in_splice = (new_starts >= splice_starts[window_idx]) & (
        new_ends <= splice_ends[window_idx]
    )
    insert_idx = old_idx[in_splice] - np.searchsorted(delete_idx, old_idx[in_splice])
    repaired_ids = np.insert(
        np.delete(token_ids, delete_idx), insert_idx, new_tokens.values[in_splice]
    )
    return repaired_ids, chunk_boundaries[np.repeat(~can_splice, last - first + 1)]
