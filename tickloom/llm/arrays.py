"""Sequences of unequal length as flat NumPy arrays, for the work inside one task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the offsets begin at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, cells: pa.Array | pa.ChunkedArray) -> Self:
        """The bytes of an Arrow string or binary column; a null has none."""
        cells = cells.cast(pa.large_binary()).fill_null(b"")
        if isinstance(cells, pa.ChunkedArray):
            cells = cells.combine_chunks()
        _, bounds, data = cells.buffers()
        offsets = np.frombuffer(bounds, np.int64)[
            cells.offset : cells.offset + len(cells) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_arrays(cls, arrays: list[np.ndarray], dtype: type) -> Self:
        """The given arrays, end to end."""
        values = np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
        return cls(values, lengths_to_offsets([len(array) for array in arrays]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """The sequence that holds each of the positions, by default each value."""
        if positions is None:
            return np.repeat(np.arange(len(self)), self.lengths)
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, chosen: np.ndarray) -> Self:
        """The chosen sequences, in that order."""
        return gather_slices(
            self.values, self.offsets[chosen], self.offsets[chosen + 1]
        )

    def to_binary(self) -> pa.Array:
        """Sequences of bytes as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """The sequences as an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where sequences of these lengths begin when laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """The integers from each start up to, but without, its end."""
    offsets = lengths_to_offsets(ends - starts)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1]),
        offsets,
    )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """``values[start:end]`` for each start and end."""
    positions = ragged_ranges(starts, ends)
    return RaggedArray(values[positions.values], positions.offsets)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal stretches that half-open intervals cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """An Arrow column of lists of structs, from one flat array per field."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), [*fields])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds under ``size`` bytes of ``column``, plus its last cell.

    An integer column is taken to state the number of bytes.
    """
    for batch in batches:
        cells = batch[column]
        sizes = cells if pa.types.is_integer(cells.type) else pc.binary_length(cells)
        part = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // size
        firsts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, end - start)
    # The worker process outlives its task, and should not sit on memory while it is idle.
    pa.default_memory_pool().release_unused()
