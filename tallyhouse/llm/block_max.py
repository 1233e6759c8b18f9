"""Exact nearest-neighbour search by cosine similarity using a block-max inverted index (Ding and Suel, 2011).

All posting lists are split into blocks at the same example boundaries, and the index stores each term's maximum weight
per block. These maxima give an upper bound on a query's similarity to any example in the block. A query scans the block
with the highest bound first, then prunes blocks whose bound is below its current k-th best similarity.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, expand_ranges

# Each match is packed into a unique integer: fixed-point cosine in the high bits, example tie-breaker in the low bits.
COSINE_SCALE = 2**36
MAX_EXAMPLES = 2**24


class TermVectors(NamedTuple):
    """Sparse CSR vectors with positive weights; vector ``i`` is slice ``offsets[i]:offsets[i + 1]`` of both arrays."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def normalized(self) -> "TermVectors":
        row_ids = self.owners()
        return self._replace(
            weights=self.weights
            / np.sqrt(np.bincount(row_ids, self.weights**2))[row_ids]
        )

    def take(self, row_ids: np.ndarray) -> "TermVectors":
        lengths = self.offsets[row_ids + 1] - self.offsets[row_ids]
        indices = expand_ranges(self.offsets[row_ids], lengths)
        return TermVectors(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )

    def inverted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and a dense weight matrix with one row per term and one column per vector."""
        terms, term_indices = np.unique(self.terms, return_inverse=True)
        postings = np.zeros((len(terms), self.size))
        postings[term_indices, self.owners()] = self.weights
        return terms, postings


class Neighbours(NamedTuple):
    """Nearest examples for each query, in descending order of similarity. Entries with cosine 0 are padding."""

    examples: np.ndarray
    cosines: np.ndarray
    blocks_read: int


class _Block(NamedTuple):
    """Postings for a block of examples, stored in term order as a sparse ``terms`` by ``examples`` matrix."""

    examples: np.ndarray
    terms: np.ndarray
    cells: np.ndarray
    weights: np.ndarray

    def postings(self) -> np.ndarray:
        dense = np.zeros(len(self.terms) * len(self.examples))
        dense[self.cells] = self.weights
        return dense.reshape(len(self.terms), -1)


class BlockMaxIndex:
    """An index of unit vectors, grouped into blocks by their highest-weighted term to keep the upper bounds tight."""

    def __init__(self, examples: TermVectors, term_count: int, block_rows: int = 256):
        nonempty_ids = np.flatnonzero(np.diff(examples.offsets))
        max_weight_indices = np.lexsort([-examples.weights, examples.owners()])[
            examples.offsets[nonempty_ids]
        ]
        order = nonempty_ids[
            np.lexsort(
                [
                    examples.weights[max_weight_indices],
                    examples.terms[max_weight_indices],
                ]
            )
        ]
        starts = range(0, len(order), block_rows)
        self.blocks = []
        self.maxima = np.zeros((term_count, len(starts)))
        for block_id, start in enumerate(starts):
            example_ids = order[start : start + block_rows]
            terms, postings = examples.take(example_ids).inverted()
            self.maxima[terms, block_id] = postings.max(axis=1)
            self.blocks.append(
                _Block(
                    example_ids, terms, np.flatnonzero(postings), postings[postings > 0]
                )
            )

    def search(self, queries: TermVectors, k: int) -> Neighbours:
        """Return the top ``k`` examples with positive cosine per unit query vector. Ties go to the lower index."""
        weights = np.zeros((queries.size, len(self.maxima)))
        weights[queries.owners(), queries.terms] = queries.weights
        bounds = weights @ self.maxima * COSINE_SCALE
        is_top_block = np.arange(len(self.blocks)) == (
            bounds.argmax(axis=1)[:, None] if self.blocks else bounds
        )

        top_k = np.zeros((queries.size, k), np.int64)
        blocks_read = 0
        for pass_mask in (is_top_block, ~is_top_block):
            for block, bound, query_mask in zip(self.blocks, bounds.T, pass_mask.T):
                # Column 0 always holds the lowest-scoring of the top k matches.
                query_ids = np.flatnonzero(
                    query_mask
                    & (bound > 0)
                    & (bound + 1 >= top_k[:, 0] // MAX_EXAMPLES)
                )
                if len(query_ids):
                    blocks_read += len(query_ids)
                    cosines = weights[np.ix_(query_ids, block.terms)] @ (
                        block.postings() * COSINE_SCALE
                    )
                    can_improve = (
                        cosines.max(axis=1) + 1 >= top_k[query_ids, 0] // MAX_EXAMPLES
                    )
                    query_ids = query_ids[can_improve]
                    cosines = np.rint(cosines[can_improve]).astype(np.int64)
                    matches = cosines * MAX_EXAMPLES + (
                        MAX_EXAMPLES - 1 - block.examples
                    )
                    top_k[query_ids] = np.partition(
                        np.hstack([top_k[query_ids], matches]), -k, axis=1
                    )[:, -k:]

        cosines, tie_breaker = np.divmod(np.sort(top_k, axis=1)[:, ::-1], MAX_EXAMPLES)
        return Neighbours(
            np.where(cosines > 0, MAX_EXAMPLES - 1 - tie_breaker, -1),
            cosines / COSINE_SCALE,
            blocks_read,
        )
