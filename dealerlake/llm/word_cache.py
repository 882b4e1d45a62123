"""Cache token ids per word to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealerlake.llm.ragged import from_binaries
from dealerlake.llm.words import hash_spans

# Memory limit for cached words and ids. When exceeded, the least frequently used half is evicted.
CACHE_BYTES = 32 << 20


class WordCache:
    """LFU cache of token ids. Words are compared in full, so hash collisions are harmless."""

    def __init__(self, capacity: int = CACHE_BYTES):
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, dtype=np.int64)
        self._sorted_hashes = np.zeros(0, dtype=np.uint64)
        self._entry_by_hash = np.zeros(0, dtype=np.int64)

    def lookup(
        self, words: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return each word's token ids, calling ``encode`` on the distinct cache misses."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        hashes = _hash_words(dict_encoded.dictionary)
        entries = self._find(distinct_words, hashes)
        if len(misses := np.flatnonzero(entries < 0)):
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._add(
                distinct_words.take(misses),
                encode(distinct_words.take(misses)),
                hashes[misses],
            )
        token_ids = self._ids.take(entries).take(dict_encoded.indices)
        self._uses[entries] += np.bincount(dict_encoded.indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            self._forget_half()
        return token_ids

    def _find(self, words: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache entry index, or -1 on a miss."""
        entries = np.full(len(words), -1)
        if len(self._words):
            order = np.argsort(hashes)
            positions = np.searchsorted(self._sorted_hashes, hashes[order])
            entries[order] = self._entry_by_hash.take(positions, mode="clip")
            entries[np.asarray(pc.not_equal(self._words.take(entries), words))] = -1
        return entries

    def _add(
        self, words: pa.BinaryArray, ids: pa.ListArray, hashes: np.ndarray
    ) -> None:
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(self._sorted_hashes, positions, hashes[order])
        self._entry_by_hash = np.insert(
            self._entry_by_hash, positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_half(self) -> None:
        keep_mask = np.zeros(len(self._words), dtype=bool)
        keep_mask[np.argsort(-self._uses, kind="stable")[: len(keep_mask) // 2]] = True
        hash_keep_mask = keep_mask[self._entry_by_hash]
        self._sorted_hashes = self._sorted_hashes[hash_keep_mask]
        self._entry_by_hash = (np.cumsum(keep_mask) - 1)[
            self._entry_by_hash[hash_keep_mask]
        ]
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask]


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = from_binaries(words)
    return hash_spans(data, offsets[:-1], offsets[1:])
