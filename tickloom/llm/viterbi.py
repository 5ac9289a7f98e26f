"""Batched Viterbi decoding with a constant penalty for every label transition."""

from itertools import pairwise

import numpy as np

from tickloom.llm.arrays import RaggedArray, ragged_ranges


def viterbi_decode(scores: RaggedArray, penalty: int) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``penalty`` per switch.

    ``scores.values`` has one row per step and one column per label. All sequences are decoded
    together, sorted longest first, so the active ones form a contiguous slice at each step. Ties
    prefer keeping the current label, then the lowest label.
    """
    length_order = np.argsort(-scores.lengths, kind="stable")
    n_active = len(scores) - np.bincount(scores.lengths).cumsum()[:-1]
    active_sequences = ragged_ranges(np.zeros_like(n_active), n_active)
    source_indices = (
        scores.offsets[length_order[active_sequences.values]]
        + active_sequences.owners()
    )
    step_bounds = list(pairwise(active_sequences.offsets.tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    trellis = np.ascontiguousarray(scores.values.take(source_indices, axis=0).T)
    previous = np.zeros((len(trellis), len(scores)), trellis.dtype)
    for start, end in step_bounds:
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    labels = trellis.argmax(axis=0)
    positions = np.arange(len(source_indices))
    next_labels = labels[:0]
    for start, end in reversed(step_bounds):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=trellis[next_labels, positions[continuing]] >= -penalty,
        )
        next_labels = labels[start:end]

    ordered_labels = np.empty_like(labels)
    ordered_labels[source_indices] = labels
    return ordered_labels
