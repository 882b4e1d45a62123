"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of windows (bins) open. A piece goes into the window with the tightest
fit; if it fits in none, the fullest window is emitted and a new one is opened. Windows that are
still open at the end are merged within each task, then one leftover per task is merged across tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    floor,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dealerlake.llm.corpus import broadcast_model, valid_utf8_text
from dealerlake.llm.ragged import text_slices
from dealerlake.llm.tokenizing import ENCODING_SLICE_BYTES, TOKEN_ID_DTYPE, TextEncoder
from dealerlake.storage.scratch import materialize

# Number of tasks whose leftovers are merged together, leaving at most one underfilled window.
_TASKS_PER_MERGE = 4096

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
        "leftover": pa.bool_(),
    }
)

_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    sequence_id: int | None = None

    def add(self, piece: Piece) -> None:
        """Append a piece, copying its ids so an open window does not keep the whole batch in memory."""
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)


class Packer:
    """Best-fit packer for one task. Open windows are sorted from fullest to emptiest."""

    def __init__(self, length: int, open_windows: int, max_padding: int):
        self._length = length
        self._open_windows = open_windows
        self._max_padding = max_padding
        self.open: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece, splitting it if needed, and yield any windows closed as a result."""
        while len(piece.ids) >= self._length:
            head, piece = piece.cut(self._length)
            yield Window(0, [head])
        while len(piece.ids):
            best_fit = bisect_left(
                self.open, len(piece.ids), key=_get_remaining_capacity
            )
            if best_fit < len(self.open):
                window = self.open.pop(best_fit)
                window.add(piece)
                if window.room:
                    insort(self.open, window, key=_get_remaining_capacity)
                else:
                    yield window
                return
            if len(self.open) == self._open_windows:
                fullest = self.open.pop(0)
                if fullest.room > self._max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest
            else:
                self.open.append(Window(self._length))


def merge_leftovers(windows: Iterable[Window], max_padding: int) -> list[Window]:
    """Redistribute pieces from the emptiest windows until at most one exceeds ``max_padding``."""
    pending = sorted(windows, key=_get_remaining_capacity)
    merged = []
    while len(pending) > 1:
        if pending[0].room <= max_padding:
            merged.append(pending.pop(0))
            continue
        emptiest = pending.pop()
        piece = emptiest.pieces.pop()
        emptiest.room += len(piece.ids)
        best_fit = bisect_left(pending, len(piece.ids), key=_get_remaining_capacity)
        target = pending.pop(best_fit if best_fit < len(pending) else 0)
        if target.room < len(piece.ids):
            head, piece = piece.cut(len(piece.ids) - target.room)
            emptiest.add(head)
        target.add(piece)
        insort(pending, target, key=_get_remaining_capacity)
        if emptiest.pieces:
            pending.append(emptiest)
    return merged + pending


def pack_documents(
    documents_df: DataFrame,
    encoder: TextEncoder,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 4,
) -> DataFrame:
    """Encode the documents and pack all their token ids into sequences of at most ``length``.

    A document is split only if it is longer than a sequence, or to fill a window that would
    otherwise close with more than ``max_padding`` unused slots. The result has one row per sequence:
    a unique ``sequence_id``, ``n_tokens``, ``padding`` (0 if ``n_tokens`` is a power of two, else
    ``length - n_tokens``), the unpadded ``ids`` as little-endian 32-bit integers, and ``pieces``.
    Each piece has ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens`` and
    ``offset`` within the sequence.

    Null or empty text encodes to just the EOS token. Every row is packed, including rows with a null
    or duplicate id. Ties go to the window that reached that fill level first. Other columns are
    ignored. Empty input produces no sequences.
    """
    if length < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding not negative"
        )
    broadcast_encoder = broadcast_model(documents_df.sparkSession, encoder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows, max_padding)
        for batch in text_slices(batches, ENCODING_SLICE_BYTES):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            closed_windows = []
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                closed_windows += packer.place(
                    Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)
                )
            yield _windows_to_batch(closed_windows, leftover=False)
        merged_windows = merge_leftovers(packer.open, max_padding)
        yield _windows_to_batch(merged_windows[:-1], leftover=False)
        yield _windows_to_batch(merged_windows[-1:], leftover=True)

    def merge_group(leftovers: pa.Table) -> pa.Table:
        windows = [
            _row_to_window(row, length)
            for row in leftovers.sort_by("sequence_id").to_pylist()
        ]
        return pa.table(
            _windows_to_batch(merge_leftovers(windows, max_padding), leftover=False)
        )

    schema = from_arrow_schema(_WINDOW_SCHEMA)
    packed_df = documents_df.select(
        col("doc_id").cast("long"), valid_utf8_text()
    ).mapInArrow(pack_partition, schema)
    packed_df = packed_df.withColumn("sequence_id", monotonically_increasing_id())
    packed_df = materialize(packed_df, "packed")
    group_key = floor(shiftright("sequence_id", _ROW_BITS) / _TASKS_PER_MERGE)
    merged_df = (
        packed_df.where("leftover").groupBy(group_key).applyInArrow(merge_group, schema)
    )
    sequences_df = packed_df.where(~col("leftover")).unionByName(
        materialize(merged_df, "merged")
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    return sequences_df.select(
        "sequence_id", "n_tokens", padding.alias("padding"), "ids", "pieces"
    )


def _windows_to_batch(windows: list[Window], leftover: bool) -> pa.RecordBatch:
    def to_row(window: Window) -> dict:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        return {
            "sequence_id": window.sequence_id,
            "n_tokens": offset,
            "ids": b"".join(piece.ids for piece in window.pieces),
            "pieces": pieces,
            "leftover": leftover,
        }

    return pa.RecordBatch.from_pylist(
        [to_row(window) for window in windows], _WINDOW_SCHEMA
    )


def _row_to_window(row: dict, length: int) -> Window:
    token_ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
    window = Window(length, sequence_id=row["sequence_id"])
    for piece in row["pieces"]:
        piece_token_ids = token_ids[piece["offset"] :][: piece["length"]]
        window.add(
            Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], piece_token_ids)
        )
    return window
