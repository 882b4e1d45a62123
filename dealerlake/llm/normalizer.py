"""Vectorised SentencePiece normalisation that tracks the source offset of each output byte."""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealerlake.llm.ragged import from_binaries, lengths_to_offsets, concat_ranges

SPACE = 32

# The symbol that represents a space in SentencePiece vocabulary pieces.
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Texts stored as one byte array delimited by ``offsets``, aligned to the source bytes.

    ``origins`` holds, per byte, the start offset of the source character or rule match that produced
    it. ``ends`` holds, per text, the end offset of the source bytes that were used.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Drop the bytes at ``positions``, which must be in ascending order."""
        if not len(positions):
            return self
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        data = np.delete(self.data, positions)
        origins = np.delete(self.origins, positions)
        return Aligned(data, offsets, origins, self.ends)


class PrecompiledCharsMap:
    """A model's compiled rules: a double-array trie of patterns and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self.replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find the longest prefix match at all ``starts`` at once, each bounded by its limit.

        The result has three rows: the match length (0 if no rule matches), the replacement offset
        and the replacement length.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), dtype=np.int64)
        active, depth = np.arange(len(starts)), 0
        nodes = np.full(len(starts), _child_offsets(self._units[0]))
        while len(active):
            labels = data[starts[active] + depth]
            units = self._units[nodes ^ labels]
            is_match = units & 0x800000FF == labels
            active = active[is_match]
            units = units[is_match]
            depth = depth + 1
            nodes = (nodes ^ labels)[is_match] ^ _child_offsets(units)
            has_leaf = units & 0x100 != 0
            match_lengths[active[has_leaf]] = depth
            replacement_offsets[active[has_leaf]] = (
                self._units[nodes[has_leaf]] & 0x7FFFFFFF
            )
            in_bounds = starts[active] + depth < limits[active]
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        return np.stack([match_lengths, replacement_offsets, replacement_lengths])


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. ``protected`` symbols pass through unchanged."""

    rules: PrecompiledCharsMap | None
    protected: tuple[bytes, ...]
    squeeze_spaces: bool
    leading_space: bool

    def normalize(self, texts: pa.Array) -> Aligned:
        """Normalise texts as SentencePiece does, but write ``SPACE_MARK`` as a plain space."""
        data, offsets = from_binaries(texts)
        is_char_start = data & 0xC0 != 0x80
        origins = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        text = Aligned(data, offsets, origins, offsets[1:])
        maps_to_space = data == SPACE
        if self.rules:
            text, maps_to_space = self._replaced(text, np.flatnonzero(is_char_start))
        if self.squeeze_spaces:
            text = _trim_trailing_spaces(_replace_space_marks(_collapse_spaces(text)))
            is_nonempty = np.diff(text.offsets) > 0
            nonspace_positions = np.flatnonzero(~maps_to_space)
            prefix_origins = nonspace_positions[
                np.searchsorted(nonspace_positions, offsets[:-1][is_nonempty])
            ]
        else:
            text = _replace_space_marks(text)
            is_nonempty = np.diff(offsets) > 0
            prefix_origins = offsets[:-1][is_nonempty]
        if not self.leading_space:
            return text
        prefix_positions = text.offsets[:-1][is_nonempty]
        return Aligned(
            np.insert(text.data, prefix_positions, SPACE),
            text.offsets + lengths_to_offsets(is_nonempty),
            np.insert(text.origins, prefix_positions, prefix_origins),
            text.ends,
        )

    def _replaced(
        self, text: Aligned, starts: np.ndarray
    ) -> tuple[Aligned, np.ndarray]:
        """Apply the longest matching rule at each character not consumed by an earlier match.

        Also return a mask of the source bytes whose character or rule maps to a single space.
        """
        limits = text.offsets[np.searchsorted(text.offsets, starts, side="right")]
        matches = self.rules.longest_matches(text.data, starts, limits)
        matches[1] += len(text.data)
        for start, length in self._protected_spans(text):
            matches[:, np.searchsorted(starts, start)] = length, start, length

        selected = np.flatnonzero(matches[0])
        selected = selected[
            _select_non_overlapping(starts[selected], matches[0, selected])
        ]
        starts, (match_lengths, replacement_offsets, replacement_lengths) = (
            starts[selected],
            matches[:, selected],
        )
        read_offsets = np.arange(len(text.data))
        output_lengths = np.ones(len(text.data), dtype=np.int64)
        output_lengths[concat_ranges(starts, match_lengths)] = 0
        read_offsets[starts], output_lengths[starts] = (
            replacement_offsets,
            replacement_lengths,
        )
        data = np.concatenate([text.data, self.rules.replacements])[
            concat_ranges(read_offsets, output_lengths)
        ]
        output_offsets = lengths_to_offsets(output_lengths)
        maps_to_space = (output_lengths == 1) & (
            np.append(data, 0)[output_offsets[:-1]] == SPACE
        )
        maps_to_space[concat_ranges(starts, match_lengths)] = np.repeat(
            maps_to_space[starts], match_lengths
        )
        origins = np.repeat(text.origins, output_lengths)
        return (
            Aligned(data, output_offsets[text.offsets], origins, text.ends),
            maps_to_space,
        )

    def _protected_spans(self, text: Aligned) -> list[tuple[int, int]]:
        if not self.protected:
            return []
        longest_first = sorted(self.protected, key=len, reverse=True)
        pattern = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))
        return [
            (match.start(), len(match[1]))
            for start, end in pairwise(text.offsets.tolist())
            for match in pattern.finditer(text.data.data, start, end)
        ]


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _select_non_overlapping(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Greedily select matches from left to right. Only those overlapping the next need checking."""
    is_selected = np.ones(len(starts), dtype=bool)
    ends = starts + lengths
    for match in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
        if is_selected[match]:
            is_selected[match + 1 : np.searchsorted(starts, ends[match])] = False
    return is_selected


def _collapse_spaces(text: Aligned) -> Aligned:
    """Drop leading and repeated spaces, unless they are inside a single rule's replacement."""
    is_space = text.data == SPACE
    after_space = np.append(True, is_space)
    after_space[text.offsets] = True
    last_nonspace_origin = np.maximum.accumulate(np.where(is_space, -1, text.origins))
    return text.without(
        np.flatnonzero(
            is_space & after_space[:-1] & (last_nonspace_origin != text.origins)
        )
    )


def _replace_space_marks(text: Aligned) -> Aligned:
    first, second, third = SPACE_MARK.encode()
    positions = np.flatnonzero(text.data[:-2] == first)
    positions = positions[
        (text.data[positions + 1] == second) & (text.data[positions + 2] == third)
    ]
    data = text.data.copy()
    data[positions] = SPACE
    return text._replace(data=data).without((positions[:, None] + [1, 2]).ravel())


def _trim_trailing_spaces(text: Aligned) -> Aligned:
    nonspace_ends = np.append(0, np.flatnonzero(text.data != SPACE) + 1)
    last_nonspace_ends = nonspace_ends[
        np.searchsorted(nonspace_ends, text.offsets[1:], side="right") - 1
    ]
    trim_starts = np.maximum(last_nonspace_ends, text.offsets[:-1])
    trim_lengths = text.offsets[1:] - trim_starts
    ends = np.where(
        trim_lengths > 0, np.append(text.origins, 0)[trim_starts], text.ends
    )
    return text._replace(ends=ends).without(concat_ranges(trim_starts, trim_lengths))
