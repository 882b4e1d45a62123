"""Vectorized word splitting and 64-bit hashing of words and word n-grams.

A word is a maximal run of bytes other than ASCII whitespace (space and tab to carriage return).
The hashes are well distributed but not resistant to adversarial collisions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealerlake.llm.ragged import (
    from_binaries,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span as the sum of its mixed 8-byte chunks, each salted by position."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    salted_chunks = (
        chunk_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    ) + remaining_bytes.view("u8") * GOLDEN_GAMMA
    return np.diff(
        lengths_to_offsets(mix64(salted_chunks).view(np.int64))[
            lengths_to_offsets(chunk_counts)
        ]
    ).view(np.uint64)


class WordSpans(NamedTuple):
    """Words as byte spans of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and in-text position of every n-gram of ``length`` words."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return element_row_indices(ngram_counts), concat_ranges(0, ngram_counts)


def split_words(texts: pa.Array) -> WordSpans:
    """Split each text into word spans. A null text has no words."""
    data, text_offsets = from_binaries(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Return signed 64-bit hashes of the ``length``-word n-grams beginning at ``starts``."""
    state = np.full(len(starts), seed, dtype=np.uint64) * GOLDEN_GAMMA
    for offset in range(length):
        state += word_hashes[offset:][starts]
        state *= _MULTIPLIERS[0]
        state ^= state >> 29
    return state.view(np.int64)
