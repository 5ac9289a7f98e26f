"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value. Its bitmap flags the values that continue on the next
level, where a value's position is the number of set bits before it. A rank directory returns that
count in constant time, so any value can be read without decoding its neighbours.

A buffer is a sequence of little-endian 64-bit words::

    "TLDAC001", number of levels, then the chunk width and value count of each level
    for each level:   chunks      64 // width per word, the first in the lowest bits
    except the last:  bitmap      one bit per value, in count // 512 + 1 blocks of 8 words
                      directory   the number of set bits before each block
"""

from typing import NamedTuple

import numpy as np

MAGIC = b"TLDAC001"

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Per-value overhead of a continuation flag: one bitmap bit plus its share of the rank directory.
_CONTINUATION_FLAG_BITS = 1 + 1 / _BLOCK_WORDS


def encode(values: np.ndarray) -> bytes:
    """Encode values using the chunk widths that minimize the encoded size."""
    values = values.astype(np.uint32)
    widths = compute_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        shifts = _chunk_bit_offsets(width)
        chunks = np.zeros((-(-len(values) // len(shifts)), len(shifts)), _WORD_DTYPE)
        chunks.ravel()[: len(values)] = values & (1 << width) - 1
        sections.append(chunks @ (np.uint64(1) << shifts))
        if level < len(widths):
            high_bits = values >> width
            continuation_flags = np.zeros(
                (len(values) // _BLOCK_BITS + 1) * _BLOCK_BITS, bool
            )
            continuation_flags[: len(values)] = high_bits
            bitmap = np.packbits(continuation_flags, bitorder="little").view(
                _WORD_DTYPE
            )
            block_popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=_WORD_DTYPE)
            )
            sections += [bitmap, block_popcounts.cumsum() - block_popcounts]
            values = high_bits[np.flatnonzero(continuation_flags)]
    return (
        MAGIC
        + np.concatenate(
            [np.array(header, _WORD_DTYPE), *sections], dtype=_WORD_DTYPE
        ).tobytes()
    )


def compute_optimal_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the values' bit lengths."""
    length_counts = np.bincount(np.frexp(values | 1)[1], minlength=2)
    max_length = len(length_counts) - 1
    n_longer_than = len(values) - length_counts.cumsum()
    best: dict[int, tuple[float, list[int]]] = {max_length: (0.0, [])}
    for low in reversed(range(max_length)):
        candidates = []
        for high in range(low + 1, max_length + 1):
            bits_per_value = 64 / (64 // (high - low)) + _CONTINUATION_FLAG_BITS * (
                high < max_length
            )
            candidates.append(
                (
                    n_longer_than[low] * bits_per_value + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


class _Level(NamedTuple):
    width: int
    # Number of low-order bits stored in the preceding levels.
    shift: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation flags set before each position."""
        block, bit = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(bit[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        prefix_bits = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] << (
            64 - prefix_lengths
        ).astype(_WORD_DTYPE)
        return (
            self.directory[block] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(np.int64)


class DirectCodes:
    """Zero-copy reader for an encoded buffer, such as a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview | np.ndarray):
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("The buffer does not hold directly addressable codes.")
        words = np.frombuffer(buffer, _WORD_DTYPE)
        offset = 2 + 2 * int(words[1])
        layout = words[2:offset].reshape(-1, 2).tolist()
        self._length = layout[0][1]
        self._levels: list[_Level] = []
        for level, (width, count) in enumerate(layout, 1):
            n_blocks = count // _BLOCK_BITS + 1 if level < len(layout) else 0
            sections = []
            for size in (-(-count // (64 // width)), n_blocks * _BLOCK_WORDS, n_blocks):
                sections.append(words[offset : offset + size])
                offset += size
            shift = sum(prev_level.width for prev_level in self._levels)
            self._levels.append(_Level(width, shift, *sections))
        if offset != len(words):
            raise ValueError(
                f"The buffer has {len(words)} words, but its header states {offset}."
            )

    def __len__(self) -> int:
        return self._length

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at arbitrary positions, reading a few words per value and level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}.")
        values = np.zeros(len(positions), np.uint32)
        active_indices = np.arange(len(positions))
        for level in self._levels:
            word, slot = np.divmod(positions, 64 // level.width)
            chunks = (
                level.chunks[word] >> _chunk_bit_offsets(level.width)[slot]
                & (1 << level.width) - 1
            )
            values[active_indices] |= chunks.astype(np.uint32) << level.shift
            if len(level.bitmap):
                continuation_flags = (
                    level.bitmap[positions >> 6] >> (positions & 63).astype(_WORD_DTYPE)
                    & 1
                    == 1
                )
                active_indices = active_indices[continuation_flags]
                positions = level.rank(positions[continuation_flags])
        return values

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, using two rank lookups per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"The range must lie between 0 and {len(self)}.")
        return self._read(0, start, stop)

    def _read(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        shifts = _chunk_bit_offsets(level.width)
        word, slot = divmod(start, len(shifts))
        unpacked = level.chunks[word : stop // len(shifts) + 1, None] >> shifts
        values = unpacked.ravel()[slot : slot + stop - start].astype(np.uint32)
        values &= (1 << level.width) - 1
        if len(level.bitmap):
            bitmap_bytes = level.bitmap[start // 64 : stop // 64 + 1].view(np.uint8)
            continuation_flags = np.unpackbits(bitmap_bytes, bitorder="little").view(
                bool
            )[start % 64 :]
            high_bits = self._read(depth + 1, *level.rank(np.array([start, stop])))
            values[np.flatnonzero(continuation_flags[: stop - start])] |= (
                high_bits << level.width
            )
        return values


def _chunk_bit_offsets(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=_WORD_DTYPE) * width
