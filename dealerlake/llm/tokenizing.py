"""Batch tokenization with the ``tokenizers`` library."""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dealerlake.llm.ragged import from_lists, to_lists
from dealerlake.llm.word_cache import WordCache

# Binary columns of token ids hold little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Text is encoded in slices of this size. Larger slices have a lower share of distinct words.
ENCODING_SLICE_BYTES = 2 << 20

# Normalizer and pre-tokenizer config of lowercase BPE tokenizers with an end-of-word suffix.
# No step depends on context across whitespace or past the end of a run of letters.
_WORD_END = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORDS_PER_CALL = 200


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens, and appends ``end_id`` to each.

    The tokenizer definition is held in memory, so the file only needs to exist on the driver.
    Broadcast the encoder so that each Python worker reuses one copy, and its cache, across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._wordwise = _supports_word_level_encoding(json.loads(self._definition))
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self._ends_word = np.zeros(self.id_count, dtype=bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True
        self._cache = WordCache()
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        ids, offsets = (
            self._by_word(texts) if self._wordwise else from_lists(self._whole(texts))
        )
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            TOKEN_ID_DTYPE
        )

        # Arrow's memory pool would otherwise retain the buffers freed as the cache grows.
        pa.default_memory_pool().release_unused()
        return terminated_ids, offsets + np.arange(len(offsets))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode stems and suffixes separately, so ``Word,`` and ``word.`` share a cached stem."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        trimmed = pc.ascii_rtrim(words, string.punctuation)
        is_latin = _is_latin_word(trimmed)
        stems = pc.if_else(is_latin, pc.ascii_lower(trimmed), words)
        suffixes = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), "")

        interleave_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        parts = (
            pa.concat_arrays([stems, suffixes])
            .take(interleave_indices)
            .cast(pa.binary())
        )
        part_ids, part_offsets = from_lists(self._cache.lookup(parts, self._new_words))
        ids, word_offsets = from_lists(
            to_lists(part_ids, part_offsets[::2]).take(dict_encoded.indices)
        )
        return ids, word_offsets[np.asarray(word_lists.offsets)]

    def _new_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode cache misses, batching Latin words as each has exactly one end-of-word token."""
        words = words.cast(pa.string())
        is_latin = np.asarray(_is_latin_word(words))
        latin_words = words.filter(is_latin).to_pylist()
        batch_starts = range(0, len(latin_words), _WORDS_PER_CALL)
        batch_texts = [
            " ".join(latin_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), np.int32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        encoded_words = pa.concat_arrays(
            [self._whole(words.filter(~is_latin)), to_lists(ids, offsets)]
        )
        return encoded_words.take(np.argsort(np.argsort(is_latin, kind="stable")))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_latin_word(words: pa.Array) -> pa.BooleanArray:
    return pc.and_(
        pc.not_equal(words, ""), pc.equal(pc.utf8_ltrim(words, _LATIN_LETTERS), "")
    )


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether encoding by word, stem and suffix always matches encoding the full text."""

    def is_standalone_special_token(token: dict) -> bool:
        content = token["content"]
        is_bracketed = content[:2] + content[-2:] == "<||>" and content[2:-2].isalpha()
        return is_bracketed and not token["single_word"] and not token["normalized"]

    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and definition["model"].get("end_of_word_suffix") == _WORD_END
        and not definition["model"].get("dropout")
        and all(map(is_standalone_special_token, definition["added_tokens"]))
    )
