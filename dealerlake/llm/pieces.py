"""SentencePiece encoding and decoding, with byte offsets into the original text for each piece.

Normalisation runs in this module so that it can track an alignment to the original text. The
library only tokenises the normalised text. Piece lengths give offsets into the normalised text,
and the alignment maps those back to the original.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from dealerlake.llm.corpus import broadcast_model, valid_utf8_text
from dealerlake.llm.normalizer import (
    SPACE,
    SPACE_MARK,
    Aligned,
    PrecompiledCharsMap,
    Normalizer,
)
from dealerlake.llm.ragged import (
    SLICE_BYTES,
    slice_by_size,
    from_lists,
    lengths_to_offsets,
    text_slices,
    to_binaries,
    to_lists,
)
from dealerlake.llm.word_cache import WordCache

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6

# Append to a serialised model to disable normalisation rules, dummy prefix and space collapsing.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece model that holds the model file's bytes so it can be broadcast."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(self._content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_texts = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        escapes_spaces = normalizer_spec.get(_ESCAPE_SPACES, 1) and b" " in piece_texts
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not escapes_spaces:
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )

        piece_types = np.array([piece.get(_PIECE_TYPE, 1) for piece in pieces])
        self.normalizer = Normalizer(
            (
                PrecompiledCharsMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            tuple(
                pieces[i][_PIECE_TEXT]
                for i in np.flatnonzero(piece_types == _USER_DEFINED)
            ),
            squeeze_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, 1)),
            leading_space=bool(normalizer_spec.get(_DUMMY_PREFIX, 1)),
        )
        self._unknown = piece_types == _UNKNOWN
        self._lengths = np.where(
            piece_types == _BYTE, 1, list(map(len, piece_texts))
        ).astype(np.int32)

        # If no piece crosses a word boundary, no BPE merge does either, so words can be cached.
        spans_words = any(b" " in text.lstrip(b" ") for text in piece_texts)
        self._wordwise = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE and not spans_words
        )
        self._cache = WordCache()
        self._processors: dict[bytes, SentencePieceProcessor] = {}

    def encode(self, texts: pa.Array, add_end: bool) -> dict[str, pa.ListArray]:
        """Return each text's token ``ids`` and their ``begins`` and ``ends`` byte offsets."""
        normalized = self.normalizer.normalize(texts)
        word_offsets = self._word_offsets(normalized)
        words = to_binaries(normalized.data, word_offsets)
        pairs, pair_offsets = from_lists(self._cache.lookup(words, self._cut))
        ids, offsets = (
            pairs[0::2],
            pair_offsets[np.searchsorted(word_offsets, normalized.offsets)] // 2,
        )

        text_lengths = np.asarray(pc.binary_length(texts))
        token_counts = np.diff(offsets)
        text_starts = lengths_to_offsets(text_lengths)[:-1].astype(np.int32)
        begins = normalized.origins[lengths_to_offsets(pairs[1::2])[:-1]] - np.repeat(
            text_starts, token_counts
        )
        ends = np.roll(begins, -1)
        ends[offsets[1:][token_counts > 0] - 1] = (normalized.ends - text_starts)[
            token_counts > 0
        ]

        columns = {"ids": ids, "begins": begins, "ends": ends}
        if add_end:
            eos_values = {
                "ids": self._processor().eos_id(),
                "begins": text_lengths,
                "ends": text_lengths,
            }
            for name, eos_value in eos_values.items():
                columns[name] = np.insert(columns[name], offsets[1:], eos_value)
            offsets = offsets + np.arange(len(offsets))
        return {name: to_lists(values, offsets) for name, values in columns.items()}

    def decode(self, ids: pa.Array) -> pa.StringArray:
        values, offsets = from_lists(ids)
        decode = self._processor().decode
        texts = [
            decode(values[start:end].tolist()) or "" for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _processor(self, override: bytes = b"") -> SentencePieceProcessor:
        if override not in self._processors:
            model_proto = self._content + override
            self._processors[override] = SentencePieceProcessor(model_proto=model_proto)
        return self._processors[override]

    def _word_offsets(self, text: Aligned) -> np.ndarray:
        """Return word boundary offsets, treating all leading spaces as part of the word."""
        is_boundary = np.zeros(len(text.data) + 1, dtype=bool)
        if self._wordwise:
            is_boundary[1:-1] = (text.data[1:] == SPACE) & (text.data[:-1] != SPACE)
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _cut(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenise normalised words into lists of interleaved piece ids and byte lengths."""
        processor = self._processor(_NO_NORMALIZATION)
        words = words.cast(pa.string()).to_pylist()
        ids_per_word = processor.encode(words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
        lengths = self._lengths[ids]
        offsets = lengths_to_offsets(np.array(list(map(len, ids_per_word))))
        for word_idx in set(
            np.searchsorted(offsets, np.flatnonzero(self._unknown[ids]), "right") - 1
        ):
            surfaces = processor.encode(words[word_idx], out_type=str)
            surface_lengths = [
                len(surface.replace(SPACE_MARK, " ").encode()) for surface in surfaces
            ]
            lengths[offsets[word_idx] : offsets[word_idx + 1]] = surface_lengths
        return to_lists(np.column_stack([ids, lengths]).ravel(), 2 * offsets)


def encode_pieces(
    documents: DataFrame, model: PieceModel, add_end: bool = True, decode: bool = False
) -> DataFrame:
    """Encode each full text to the same ids as SentencePiece, without sampling or a shuffle.

    Returns one row per input row with ``doc_id``, ``ids``, ``begins`` and ``ends``. Piece ``i``
    covers bytes ``begins[i]`` to ``ends[i]`` (exclusive) of the UTF-8 text. A character split into
    several pieces is assigned to the last one. The EOS token has an empty span at the end of the
    text. ``decode`` adds the same column as ``decode_pieces`` without a second Python worker per
    task.

    Null text is treated as empty and produces no tokens other than EOS. Null and duplicate document
    ids pass through unchanged. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>"

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = model_broadcast.value.encode(batch["text"], add_end)
            if decode:
                columns["decoded"] = model_broadcast.value.decode(columns["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = documents.select(col("doc_id").cast("long"), valid_utf8_text())
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` with SentencePiece into a ``decoded`` column, replacing any existing one.

    A null list decodes to an empty string. An out-of-vocabulary id fails the job.
    """
    model_broadcast = broadcast_model(encoded.sparkSession, model)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                np.diff(from_lists(batch["ids"])[1]), SLICE_BYTES
            ):
                yield batch[rows].append_column(
                    "decoded", model_broadcast.value.decode(batch["ids"][rows])
                )

    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])
    return encoded.mapInArrow(decode_batches, schema)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
