"""A self-join on hashed keys, for jobs that generate a key for nearly every word of a corpus.

A mark is one occurrence of a key, with its location. Marks are stored in an integer matrix with one
column per mark: the leading rows hold the join key and the remaining rows are the sort order within
that key. As Spark rows, marks would be several times the size of the corpus, so they are hashed
into buckets that fit in memory and shuffled as one compressed block per chunk and bucket.

Each mark is linked to one earlier mark with the same key, never to all of them. Chunks are
deduplicated before every shuffle, so even a hot key sends only one mark per chunk to its bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dealerlake.llm.corpus import compute_task_count
from dealerlake.llm.ragged import run_offsets, text_slices, to_lists
from dealerlake.llm.words import mix64

# Approximate number of marks held in memory at a time, on either side of a shuffle.
CHUNK_MARKS = 1_000_000
_CHUNKS_PER_TASK = 16

# Maximum number of buckets per chunk; beyond this, shuffle blocks are too small to compress.
# Larger bucket counts use additional shuffles, each subdividing the previous shuffle's buckets.
MAX_FAN_OUT = 16_384

Batches = Iterator[pa.RecordBatch]
MarkFunction = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

# Maps marks and the (later, earlier) indices of linked pairs to a matrix of owners and values.
ReportFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SHUFFLE_BLOCK_SCHEMA = "bucket int, settled boolean, content binary"
_SHUFFLE_KEYS = ("bucket", "settled")


def report_all(marks: np.ndarray, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Return the last two rows of every mark whose key occurs more than once."""
    is_linked = np.zeros(marks.shape[1], dtype=bool)
    is_linked[later] = is_linked[earlier] = True
    return marks[-2:, is_linked]


def report_later(
    marks: np.ndarray, later: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    """Return the last two rows of every mark except the first occurrence of each key."""
    return marks[-2:, later]


def join_equal_keys(
    df: DataFrame,
    mark_fn: MarkFunction,
    report: ReportFunction,
    expected_marks: float,
    key_rows: int = 1,
) -> DataFrame:
    """Link marks with equal keys and aggregate the output of ``report`` by owner.

    ``mark_fn`` receives batches of ``df``, split into small slices if there is a ``text`` column.
    The result has one row per reported ``owner``, with its distinct ``values`` in ascending order.
    An owner is a document or part of one, so its length bounds the number of values.
    """
    task_count = compute_task_count(
        df.sparkSession, expected_marks, _CHUNKS_PER_TASK * CHUNK_MARKS
    )
    bucket_counts = _plan_bucket_counts(
        task_count * max(1, math.ceil(expected_marks / CHUNK_MARKS / task_count))
    )
    slice_batches = text_slices if "text" in df.columns else iter

    def deduplicate_chunks(matrices: Iterable[np.ndarray], buckets: int) -> Batches:
        for marks in _iter_chunks(matrices):
            later, earlier = _link_equal_keys(marks, key_rows)
            yield _to_shuffle_blocks(
                report(marks, later, earlier), buckets, settled=True
            )
            yield _to_shuffle_blocks(
                np.delete(marks, later, axis=1), buckets, settled=False
            )

    def emit_marks(batches: Batches) -> Batches:
        return deduplicate_chunks(
            (marks for batch in slice_batches(batches) for marks in mark_fn(batch)),
            bucket_counts[0],
        )

    def rebucket(batches: Batches, buckets: int) -> Batches:
        for settled, matrices in _group_by_bucket(batches):
            if settled:
                yield from (
                    _to_shuffle_blocks(reports, buckets, settled)
                    for reports in _iter_chunks(matrices)
                )
            else:
                yield from deduplicate_chunks(matrices, buckets)

    def link_within_buckets(batches: Batches) -> Batches:
        def iter_reports() -> Iterator[np.ndarray]:
            for settled, matrices in _group_by_bucket(batches):
                marks = np.hstack(list(matrices))
                yield (
                    marks
                    if settled
                    else report(marks, *_link_equal_keys(marks, key_rows))
                )

        return (
            _to_shuffle_blocks(chunk, bucket_counts[0], settled=True)
            for chunk in _iter_chunks(iter_reports())
        )

    def shuffle_to_buckets(blocks_df: DataFrame) -> DataFrame:
        for current_buckets, next_buckets in pairwise(bucket_counts):
            salt = pmod(xxhash64("content"), lit(bucket_counts[-1] // current_buckets))
            salted_df = blocks_df.repartition(
                task_count, "bucket", salt
            ).sortWithinPartitions(*_SHUFFLE_KEYS)
            blocks_df = salted_df.mapInArrow(
                partial(rebucket, buckets=next_buckets), _SHUFFLE_BLOCK_SCHEMA
            )
        return blocks_df.repartitionById(task_count, "bucket").sortWithinPartitions(
            *_SHUFFLE_KEYS
        )

    linked_df = shuffle_to_buckets(
        df.mapInArrow(emit_marks, _SHUFFLE_BLOCK_SCHEMA)
    ).mapInArrow(link_within_buckets, _SHUFFLE_BLOCK_SCHEMA)
    return shuffle_to_buckets(linked_df).mapInArrow(
        _aggregate_reports, "owner long, values array<long>"
    )


def _plan_bucket_counts(buckets: int) -> list[int]:
    """Return the bucket count per shuffle. Each divides the next; the last is at least ``buckets``."""
    shuffle_count = max(1, math.ceil(math.log(buckets, MAX_FAN_OUT)))
    return [
        math.ceil(buckets ** (1 / shuffle_count)) ** (stage + 1)
        for stage in range(shuffle_count)
    ]


def _aggregate_reports(batches: Batches) -> Batches:
    for _, matrices in _group_by_bucket(batches):
        reports = np.hstack(list(matrices))
        reports = reports[:, np.lexsort(reports[::-1])]
        owners, values = reports[:, np.append(True, np.diff(reports).any(axis=0))]
        offsets = run_offsets(owners)
        yield pa.record_batch(
            {"owner": owners[offsets[:-1]], "values": to_lists(values, offsets)}
        )


def _iter_chunks(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        count += matrix.shape[1]
        if count >= CHUNK_MARKS:
            chunk, buffer, count = np.hstack(buffer), [], 0
            yield chunk
    if count:
        yield np.hstack(buffer)


def _link_equal_keys(marks: np.ndarray, key_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (later, earlier) indices of each pair of consecutive marks with the same key."""
    order = np.argsort(marks[0])
    equals_next = np.diff(marks[0, order]) == 0
    candidates = order[np.append(equals_next, False) | np.append(False, equals_next)]
    candidates = candidates[np.lexsort(marks[::-1, candidates])]
    same_key = ~np.diff(marks[:key_rows, candidates]).any(axis=0)
    return candidates[1:][same_key], candidates[:-1][same_key]


def _to_shuffle_blocks(
    matrix: np.ndarray, buckets: int, settled: bool
) -> pa.RecordBatch:
    """Hash-partition marks, or reports if ``settled``, by their first row into compressed blocks."""
    if settled:
        matrix = matrix[:, np.lexsort(matrix[::-1])]
    bucket_ids = (mix64(matrix[0].astype(np.uint64)) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    payloads = [
        _compress_matrix(block)
        for block in np.split(matrix.take(order, 1), offsets, 1)[1:-1]
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "settled": np.full(len(payloads), settled),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _group_by_bucket(batches: Batches) -> Iterator[tuple[bool, Iterator[np.ndarray]]]:
    """Group consecutive blocks by shuffle key, yielding ``settled`` and the decompressed matrices."""
    blocks = (
        block
        for batch in batches
        for block in zip(
            *(batch[name].to_pylist() for name in _SHUFFLE_KEYS), batch["content"]
        )
    )
    for (_, settled), group in groupby(blocks, key=lambda block: block[:2]):
        yield settled, (
            _decompress_matrix(content.as_buffer()) for *_, content in group
        )


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Delta-encode each row, split it into byte planes and compress it with zstd.

    Ids and positions are mostly ascending, so they compress to a few bits each.
    """
    deltas = np.ascontiguousarray(np.diff(matrix, prepend=0), "<i8")
    byte_planes = (
        deltas.view(np.uint8).reshape(*deltas.shape, 8).transpose(0, 2, 1).copy()
    )
    compressed_rows = [pa.compress(row, "zstd", asbytes=True) for row in byte_planes]
    return b"".join([np.array(matrix.shape, "<i4"), *compressed_rows])


def _decompress_matrix(content: pa.Buffer) -> np.ndarray:
    height, width = np.frombuffer(content, "<i4", 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(content[8:], 8 * height * width, "zstd"), np.uint8
    )
    deltas = np.ascontiguousarray(
        byte_planes.reshape(height, 8, width).transpose(0, 2, 1)
    )
    return np.cumsum(deltas.view("<i8")[:, :, 0], axis=1)
