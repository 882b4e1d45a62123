"""Signature tree for a set-similarity self-join within a single task.

Each leaf is a set. Each node stores the bitwise OR of its sets' token bitmaps and their size range,
which give an upper bound on the overlap between sets in any two subtrees. The join traverses node
pairs from the root and prunes those whose bound cannot meet the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealerlake.llm.ragged import element_row_indices

_BITS_PER_TOKEN = 4

# Approximate bitmap size, in bytes, of each batch of node pairs.
_BATCH_BYTES = 1 << 20


class Level(NamedTuple):
    """The nodes at one tree height. ``slack`` is a set's token count minus its bitmap popcount."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    slack: np.ndarray

    def parents(self) -> "Level":
        left_children = np.arange(0, len(self.slack), 2)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, left_children)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            shared_bits + np.minimum(self.slack[left], self.slack[right]),
            np.minimum(self.largest[left], self.largest[right]),
        )
        size_sum = np.maximum(self.smallest[left], max_overlap) + np.maximum(
            self.smallest[right], max_overlap
        )
        return is_similar(max_overlap, size_sum - max_overlap, threshold)


def is_similar(overlap, union, threshold: Fraction):
    """Test Jaccard similarity >= ``threshold`` with integer math on scalars, arrays or Columns."""
    return overlap * threshold.denominator >= union * threshold.numerator


class SignatureTree:
    """Bitmap index for finding similar sets.

    Set ``i`` has ``sizes[i]`` members; ``tokens`` lists only those that may occur in other sets.
    Each set must list at least one token. Similar sets should be adjacent in the input.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self._sets = np.split(tokens, offsets[1:-1])
        self._sizes = sizes.astype(np.int64)
        token_counts = np.diff(offsets)
        bitmap_width = 64 * -(
            -_BITS_PER_TOKEN * len(tokens) // (64 * len(token_counts))
        )

        # Encoding tokens by first occurrence keeps bit collisions rare among adjacent sets.
        bits = np.zeros((len(token_counts), bitmap_width), dtype=bool)
        token_codes = np.asarray(pa.array(tokens).dictionary_encode().indices)
        bits[element_row_indices(token_counts), token_codes % bitmap_width] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._levels = [
            Level(bitmaps, self._sizes, token_counts, token_counts - bits.sum(axis=1))
        ]
        while len(self._levels[-1].slack) > 1:
            self._levels.append(self._levels[-1].parents())
        self._batch = max(1, 8 * _BATCH_BYTES // bitmap_width)

    def links(
        self,
        threshold: Fraction,
        groups: np.ndarray,
        sides: np.ndarray,
        labels: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield similar pairs in the same group with different sides and labels, and their overlap.

        ``groups`` must be sorted ascending. With ``spanning``, the labels of linked sets are
        merged, so only edges between separate components are emitted and a cluster of
        near-duplicates takes linear time.
        """
        labels = labels.copy()
        stack = [(len(self._levels) - 1, np.zeros((2, 1), dtype=np.int64))]
        while stack:
            height, pairs = stack.pop()
            first_leaves = np.arange(0, len(labels), 1 << height)
            last_leaves = np.append(first_leaves[1:], len(labels)) - 1
            is_candidate = (
                groups[last_leaves[pairs[0]]] >= groups[first_leaves[pairs[1]]]
            )
            is_candidate &= _has_distinct_leaf_values(
                sides, first_leaves, pairs
            ) & _has_distinct_leaf_values(labels, first_leaves, pairs)
            pairs = pairs[:, is_candidate]
            pairs = pairs[:, self._levels[height].may_link(*pairs, threshold)]
            if height:
                child_pairs = _expand_child_pairs(
                    pairs, len(self._levels[height - 1].slack)
                )
                batch_starts = range(0, child_pairs.shape[1], self._batch)
                stack += [
                    (height - 1, child_pairs[:, start : start + self._batch])
                    for start in batch_starts
                ]
                continue
            for left, right in pairs.T.tolist():
                if labels[left] == labels[right]:
                    continue
                overlap = len(np.intersect1d(self._sets[left], self._sets[right], True))
                if is_similar(
                    overlap, self._sizes[left] + self._sizes[right] - overlap, threshold
                ):
                    if spanning:
                        labels[labels == labels[right]] = labels[left]
                    yield left, right, overlap


def _has_distinct_leaf_values(
    values: np.ndarray, first_leaves: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return whether the leaves under each node pair have more than one distinct value."""
    node_min = np.minimum.reduceat(values, first_leaves)
    node_max = np.maximum.reduceat(values, first_leaves)
    return node_min[pairs].min(axis=0) < node_max[pairs].max(axis=0)


def _expand_child_pairs(pairs: np.ndarray, node_count: int) -> np.ndarray:
    children = (
        2 * pairs[:, :, None] + np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
    ).reshape(2, -1)
    return children[:, (children[0] <= children[1]) & (children[1] < node_count)]
