"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with 16 bits per bucket.

Each hash is assigned to one bucket, which stores only its minimum in a floating-point encoding: six
bits for the leading-zero count and ten for the mantissa. A register of 0 denotes an empty bucket.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.arrays import RaggedArray

MANTISSA_BITS = 10
# Number of hash bits compared within a bucket; a double represents them exactly.
_VALUE_BITS = 48


@dataclass(frozen=True)
class HyperMinHash:
    """Builds and compares sketches with ``bands * band_registers`` buckets."""

    bands: int = 64
    band_registers: int = 8

    @property
    def buckets(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in no LSH band."""
        return (1 - similarity**self.band_registers) ** self.bands

    def sketch(self, hash_sets: RaggedArray) -> np.ndarray:
        """Compute one row of registers for each set of 64-bit hashes."""
        bucket = (
            (hash_sets.values >> _VALUE_BITS) * self.buckets >> 64 - _VALUE_BITS
        ).astype(np.int64)
        fraction, exponent = np.frexp(
            (hash_sets.values & 2**_VALUE_BITS - 1 | 1).astype(np.float64)
        )
        leading_zeros = _VALUE_BITS - exponent
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        # Invert the mantissa so that the minimum hash has the maximum register value.
        packed = (leading_zeros + 1) << MANTISSA_BITS | 2**MANTISSA_BITS - 1 - mantissa
        registers = np.zeros(len(hash_sets) * self.buckets, np.uint16)
        np.maximum.at(
            registers,
            hash_sets.owners() * self.buckets + bucket,
            packed.astype(np.uint16),
        )
        return registers.reshape(len(hash_sets), self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute a 64-bit LSH key per sketch and band; keys match when all band registers match.

        Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first
        non-empty bucket in its own probe sequence, so that the bands of short texts match as often
        as those of long ones.
        """
        source_buckets = np.tile(np.arange(self.buckets), (len(registers), 1))
        sketch_idx, bucket_idx = np.nonzero(
            (registers == 0) & registers.any(axis=1, keepdims=True)
        )
        for probe_targets in self._donor_orders:
            if not len(sketch_idx):
                break
            source_buckets[sketch_idx, bucket_idx] = source_idx = probe_targets[
                bucket_idx
            ]
            is_empty = registers[sketch_idx, source_idx] == 0
            sketch_idx = sketch_idx[is_empty]
            bucket_idx = bucket_idx[is_empty]
        densified = np.take_along_axis(registers, source_buckets, axis=1)
        tagged = (
            np.arange(self.buckets) * self.buckets + source_buckets
        ) << 16 | densified
        shape = len(registers), self.bands, self.band_registers
        return _splitmix64_finalize(tagged).reshape(shape).sum(axis=2).view(np.int64)

    def jaccard(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sketch pair's estimated Jaccard similarity and the number of buckets used."""
        n_used = np.maximum(np.count_nonzero(left | right, axis=-1), 1)
        n_matching = np.count_nonzero((left == right) & (right != 0), axis=-1)
        n_collisions = self.expected_collisions(left_sizes, right_sizes)
        return np.maximum(n_matching - n_collisions, 0) / n_used, n_used

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of matching registers for two disjoint sets of these sizes.

        A bucket's minimum hash is exponentially distributed, and a register with ``z`` leading
        zeros represents an interval of width ``2**-(z + 1 + MANTISSA_BITS)``.
        """
        total_size = np.maximum(left_sizes + right_sizes, 1).astype(np.float64)
        lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
        prob_both_above = np.exp(
            -np.multiply.outer(total_size / self.buckets, lower_bounds)
        )
        density = (prob_both_above - prob_both_above**2) @ lower_bounds
        return left_sizes / total_size * right_sizes * density / 2**MANTISSA_BITS

    @cached_property
    def _donor_orders(self) -> np.ndarray:
        grid = np.arange(1, self.buckets**2 + 1).reshape(self.buckets, self.buckets)
        return np.argsort(_splitmix64_finalize(grid), axis=0)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
