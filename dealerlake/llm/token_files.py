"""Read and write binary token files that store the most frequent tokens in one byte.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, and the ranks are
encoded with ``varbyte``. The output directory contains:

``ranks``   Parquet: ``rank``, ``id`` and ``occurrences`` of every id in the corpus.
``blocks``  Parquet: each block's ``file``, ``position``, ``size``, ``first_doc_id``,
            ``last_doc_id``, ``n_tokens`` and global token offset ``start``. Written last.
``data``    The token files, named in document order. Each is a sequence of blocks.

A block contains whole documents, and all integers are little-endian. Its layout is: the magic bytes
``TOK1``, a CRC-32 of the remaining bytes, the document count (32 bits), the document ids (64 bits
each), their token counts (32 bits each), the control bytes, and the data bytes.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from dealerlake.llm import varbyte
from dealerlake.llm.corpus import (
    select_texts_with_id,
    broadcast_model,
    compute_task_count,
    sum_column,
    valid_utf8_text,
)
from dealerlake.llm.ragged import (
    slice_by_size,
    from_binaries,
    lengths_to_offsets,
    run_offsets,
    text_slices,
    to_binaries,
)
from dealerlake.llm.tokenizing import ENCODING_SLICE_BYTES, TOKEN_ID_DTYPE, TextEncoder
from dealerlake.operators.groups import with_running_sums
from dealerlake.storage.files import StoragePath
from dealerlake.storage.scratch import workspace

# Approximate bytes of input text per output file.
FILE_TEXT_BYTES = 256 << 20

# Target tokens per block. A block ends after the document that reaches this count.
BLOCK_TOKENS = 1 << 18

# Hadoop connector URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_MAGIC_BYTES = b"TOK1"
_HEADER_BYTES = 8
_BLOCK_INDEX_SCHEMA = "file string, position long, size long, first_doc_id long, last_doc_id long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize the documents and write them in ``doc_id`` order to a new directory at ``path``.

    Executors write through Arrow filesystems, so ``path`` must be on a shared mount, HDFS or an
    object store. A file is renamed into place only when complete and is visible to readers only
    once listed in ``blocks``, so failed or duplicate task attempts are safe.

    A null or empty text encodes to just the end token. Rows with a null id are dropped; rows with
    duplicate ids are all written, ordered by text. Frequency ties are broken by token id. Other
    columns are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = documents.sparkSession
    with workspace(spark, "tokens") as materialize_temp:
        tokens = materialize_temp(
            _tokenize_in_order(select_texts_with_id(documents), encoder)
        )
        ranks = _rank_ids_by_frequency(tokens, encoder.id_count)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
        id_to_rank = np.zeros(encoder.id_count, dtype=TOKEN_ID_DTYPE)
        id_to_rank[np.asarray(ranks["id"])] = ranks["rank"]

        data_dir = StoragePath(spark, f"{path}/data")
        data_dir.make_folder()
        blocks = materialize_temp(
            _write_blocks(
                tokens, to_arrow_uri(data_dir.uri()), id_to_rank, block_tokens
            )
        )
        cumulative_df = with_running_sums(
            blocks, [], ["file", "position"], end="n_tokens"
        )
        start_offset = (col("end") - col("n_tokens")).alias("start")
        cumulative_df.select(*blocks.columns, start_offset).write.parquet(
            f"{path}/blocks"
        )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read all documents, or only the inclusive id range ``between``, skipping blocks outside it.

    Returns one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    and ``ids`` as little-endian 32-bit integers. A corrupt block fails the read.
    """
    data_uri = to_arrow_uri(StoragePath(spark, f"{path}/data").uri())
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = np.asarray(ranks["id"]).astype(TOKEN_ID_DTYPE)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(data_uri)
        for block in (block for batch in batches for block in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{block['file']}") as source:
                block_bytes = source.read_at(block["size"], block["position"])
            doc_ids, offsets, block_ranks = decode_block(block_bytes)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binaries(rank_to_id.take(block_ranks), offsets),
                }
            )

    min_id, max_id = between or (-(2**63), 2**63 - 1)
    blocks = spark.read.parquet(f"{path}/blocks")
    blocks = blocks.where(
        (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
    )
    num_partitions = compute_task_count(
        spark, sum_column(blocks, "size"), FILE_TEXT_BYTES
    )
    decoded_df = blocks.repartition(num_partitions, "file", "position").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
    return decoded_df.where(col("doc_id").between(min_id, max_id))


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to the equivalent Arrow filesystem URI."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def encode_block(doc_ids: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> bytes:
    index = [
        np.array([len(doc_ids)], "<u4"),
        doc_ids.astype("<i8"),
        np.diff(offsets).astype("<u4"),
    ]
    body = b"".join([*index, *varbyte.encode(ranks)])
    return _build_header(body) + body


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate a block from ``encode_block`` and return its document ids, offsets and ranks."""
    body = np.frombuffer(block, np.uint8)[_HEADER_BYTES:]
    if block[:_HEADER_BYTES] != _build_header(body):
        raise ValueError("a block of a token file is damaged")
    doc_count = int(body[:4].view("<u4")[0])
    doc_ids, lengths, encoded_ranks = np.split(
        body[4:], [8 * doc_count, 12 * doc_count]
    )
    offsets = lengths_to_offsets(lengths.view("<u4"))
    control, data = np.split(encoded_ranks, [varbyte.control_size(offsets[-1])])
    return (
        doc_ids.view("<i8").copy(),
        offsets,
        varbyte.decode(control, data, offsets[-1]),
    )


def _build_header(body: bytes | np.ndarray) -> bytes:
    return _MAGIC_BYTES + zlib.crc32(body).to_bytes(4, "little")


def _tokenize_in_order(texts: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Tokenize in id order and add an increasing ``serial``, consecutive within each partition."""
    spark = texts.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ENCODING_SLICE_BYTES):
            ids = to_binaries(*broadcast_encoder.value.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    num_partitions = compute_task_count(
        spark, sum_column(texts, octet_length("text")), FILE_TEXT_BYTES
    )
    sorted_df = texts.repartitionByRange(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokenized_df = sorted_df.select("doc_id", valid_utf8_text()).mapInArrow(
        tokenize_partition, "doc_id long, ids binary"
    )
    return tokenized_df.withColumn("serial", monotonically_increasing_id())


def _rank_ids_by_frequency(tokens: DataFrame, id_count: int) -> pa.Table:
    """Rank token ids by frequency. Each task's output and the result have at most a row per id."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, dtype=np.int64)
        for batch in batches:
            ids, _ = from_binaries(batch["ids"], TOKEN_ID_DTYPE)
            for start in range(0, len(ids), BLOCK_TOKENS):
                counts += np.bincount(
                    ids[start : start + BLOCK_TOKENS], minlength=id_count
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "id long, occurrences long"
    )
    counts = (
        partial_counts.groupBy("id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    sorted_counts = counts.sort_by([("occurrences", "descending"), ("id", "ascending")])
    return sorted_counts.add_column(0, "rank", pa.array(np.arange(len(sorted_counts))))


def _write_blocks(
    tokens: DataFrame, data_uri: str, id_to_rank: np.ndarray, block_tokens: int
) -> DataFrame:
    """Write one file per run of consecutive serials in a partition and return the block index."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(data_uri)
        for first_serial, file_blocks in groupby(
            _split_into_blocks(batches, block_tokens), key=lambda block: block[0]
        ):
            file_name = f"tokens-{first_serial:019d}.bin"
            index_rows = []
            temp_path = f"{base_path}/.{file_name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as sink:
                for _, rows in file_blocks:
                    ids, offsets = from_binaries(rows["ids"], TOKEN_ID_DTYPE)
                    doc_ids, position = np.asarray(rows["doc_id"]), sink.tell()
                    size = sink.write(
                        encode_block(doc_ids, offsets, id_to_rank.take(ids))
                    )
                    index_rows.append(
                        (file_name, position, size, doc_ids[0], doc_ids[-1], len(ids))
                    )
            fs.move(temp_path, f"{base_path}/{file_name}")
            column_names = [
                column.split()[0] for column in _BLOCK_INDEX_SCHEMA.split(", ")
            ]
            yield pa.record_batch(dict(zip(column_names, zip(*index_rows))))

    return tokens.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split runs of consecutive serials into blocks, yielding each with its run's first serial."""
    first_serial = next_serial = None
    for batch in batches:
        serials = np.asarray(batch["serial"])
        for start, end in pairwise(
            run_offsets(serials - np.arange(len(serials))).tolist()
        ):
            first_serial = (
                first_serial if serials[start] == next_serial else int(serials[start])
            )
            next_serial = serials[end - 1] + 1
            run = batch[start:end]
            for block_slice in slice_by_size(
                np.diff(from_binaries(run["ids"], TOKEN_ID_DTYPE)[1]), block_tokens
            ):
                yield first_serial, run[block_slice]
