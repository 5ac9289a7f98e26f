"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

Each term's posting list is split into blocks of vectors, and each block stores its maximum weight.
These maxima give an upper bound on a query's score within a block. A query visits blocks in
descending order of upper bound and terminates early once the bound falls below its k-th best score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tickloom.llm.arrays import RaggedArray, ragged_ranges

# A sparse vector is a sequence of these entries, sorted by term. Weights are positive.
ENTRY_DTYPE = np.dtype([("term", np.int64), ("weight", np.float64)])

# Bounds and scores are summed in different orders and may differ by floating-point rounding.
_SCORE_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BlockMaxIndex:
    """A block-max inverted index with postings sorted by term, then by vector."""

    block_size: int
    # The maximum weight of each (term, block) cell, and the start offset of that cell's postings.
    maxima: np.ndarray
    cell_offsets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, vectors: RaggedArray, n_terms: int, block_size: int = 64) -> Self:
        """Build the index. Block pruning is more effective when adjacent vectors are similar."""
        n_blocks = -(-len(vectors) // block_size)
        block_ids, slots = np.divmod(vectors.owners(), block_size)
        cell_ids = vectors.values["term"] * n_blocks + block_ids
        maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(maxima.reshape(-1), cell_ids, vectors.values["weight"])
        order = np.argsort(cell_ids, kind="stable")
        offsets = np.searchsorted(cell_ids[order], np.arange(maxima.size + 1))
        return cls(
            block_size, maxima, offsets, slots[order], vectors.values["weight"][order]
        )

    def search(
        self, queries: RaggedArray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Find the top k vectors by dot product for each query.

        Returns the vector indices, their scores and the total number of blocks visited. Ties are
        broken by lowest index. If fewer than k vectors share a term with a query, its results are
        padded with index -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        n_visited = 0
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            batch = queries.take(np.arange(len(queries))[batch_slice])
            n_visited += self._fill(
                batch, top_ids[batch_slice], top_scores[batch_slice]
            )
        return top_ids, top_scores, n_visited

    def _fill(
        self, queries: RaggedArray, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> int:
        dense_queries = np.zeros((len(queries), len(self.maxima)))
        dense_queries[queries.owners(), queries.values["term"]] = queries.values[
            "weight"
        ]
        upper_bounds = dense_queries @ self.maxima
        active, n_visited = np.arange(len(queries)), 0
        for next_block in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, next_block[active]]
            active = active[
                (bound > 0) & (bound + _SCORE_TOLERANCE >= top_scores[active, -1])
            ]
            if not len(active):
                break
            n_visited += len(active)
            block_ids = next_block[active]
            vector_ids = block_ids[:, None] * self.block_size + np.arange(
                self.block_size
            )
            candidate_ids = np.hstack([top_ids[active], vector_ids])
            scores = np.hstack(
                [top_scores[active], self._score(queries.take(active), block_ids)]
            )
            top_k = np.lexsort((candidate_ids, -scores))[:, : top_ids.shape[1]]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            top_scores[active] = np.take_along_axis(scores, top_k, axis=1)
        return n_visited

    def _score(self, queries: RaggedArray, block_ids: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every vector in its given block."""
        query_idx = queries.owners()
        cell_ids = queries.values["term"] * self.maxima.shape[1] + block_ids[query_idx]
        postings = ragged_ranges(
            self.cell_offsets[cell_ids], self.cell_offsets[cell_ids + 1]
        )
        entry_idx = postings.owners()
        output_idx = (
            query_idx[entry_idx] * self.block_size + self.slots[postings.values]
        )
        products = queries.values["weight"][entry_idx] * self.weights[postings.values]
        scores = np.bincount(output_idx, products, len(queries) * self.block_size)
        return scores.reshape(len(queries), self.block_size)
