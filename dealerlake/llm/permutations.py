"""Pivot permutations of vectors, and an inverted index that ranks them by footrule distance.

Similar vectors rank the pivots in a similar order. Each vector is represented by its nearest pivots
and added to each one's posting list along with that pivot's rank (Amato and Savino, "Approximate
similarity search in metric spaces using inverted files", 2008).
"""

from typing import NamedTuple

import numpy as np

from dealerlake.llm.ragged import lengths_to_offsets, concat_ranges

_BATCH_ROWS = 1024


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to prevent overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def select_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select unit-length pivots by farthest-first traversal, so duplicate vectors yield one pivot."""
    unit_vectors = (sample / l2_norms(sample)[:, None]).astype(np.float32)
    max_similarity = np.full(len(unit_vectors), -np.inf)
    pivot_indices = []
    for _ in range(count):
        pivot_indices.append(int(np.argmin(max_similarity)))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
        )
    return unit_vectors[pivot_indices]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    permutations = np.empty(
        (len(vectors), depth), dtype=np.min_scalar_type(len(pivots))
    )
    for start in range(0, len(vectors), _BATCH_ROWS):
        distances = -(
            vectors[start : start + _BATCH_ROWS].astype(np.float32) @ pivots.T
        )
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations[start : start + _BATCH_ROWS] = np.take_along_axis(
            nearest, order, axis=1
        )
    return permutations


class InvertedIndex(NamedTuple):
    """One posting list per pivot. Each posting is encoded as the integer ``row * depth + position``."""

    postings: np.ndarray
    offsets: np.ndarray

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from ``permutation`` to every row.

        Only its pivots' postings are read. A pivot missing from a permutation gets rank ``depth``.
        """
        depth = len(permutation)
        starts = self.offsets[:-1][permutation]
        lengths = self.offsets[1:][permutation] - starts
        rows, positions = np.divmod(
            self.postings[concat_ranges(starts, lengths)], depth
        )
        overlap_weights = depth - np.maximum(
            positions, np.repeat(np.arange(depth), lengths)
        )
        return depth * (depth + 1) - 2 * np.bincount(
            rows, overlap_weights, len(self.postings) // depth
        )


def build_inverted_index(permutations: np.ndarray, pivot_count: int) -> InvertedIndex:
    pivot_indices = permutations.ravel()
    postings = np.argsort(pivot_indices, kind="stable").astype(np.int32)
    return InvertedIndex(
        postings, lengths_to_offsets(np.bincount(pivot_indices, minlength=pivot_count))
    )
