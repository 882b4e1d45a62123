"""Queries that run each operator on the full tables of a data directory with production settings.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``NAME.parquet``. Texts and
token ids are reported as digests to keep results small and easy to compare across runs.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from dealerlake.llm.corpus import text_or_empty
from dealerlake.llm.exact_dedup import find_exact_duplicates
from dealerlake.llm.jaccard import find_near_duplicate_groups
from dealerlake.llm.line_dedup import remove_repeated_lines
from dealerlake.llm.neighbours import build_index, find_nearest_neighbours
from dealerlake.llm.packing import pack_documents
from dealerlake.llm.pieces import PieceModel, encode_pieces
from dealerlake.llm.quality import QualityModel, fit_quality_model, score_quality
from dealerlake.llm.ragged import from_binaries, lengths_to_offsets, to_binaries
from dealerlake.llm.sharding import (
    assign_shards,
    read_manifest,
    read_shards,
    write_shards,
)
from dealerlake.llm.substring_dedup import remove_repeated_passages
from dealerlake.llm.token_files import read_token_files, write_token_files
from dealerlake.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, tokenizer_file
from dealerlake.sources.inputs import input_path
from dealerlake.storage.scratch import create_scratch_dir

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag whether its label was held out from training."""
    texts = _read_texts(spark, data_dir)
    scored = score_quality(texts, train_quality_classifier(spark, texts, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = spark.read.parquet(input_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % 50 == 0)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    return find_exact_duplicates(
        _read_texts(spark, data_dir), fold_case=True, keep_largest=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""

    def explode_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            ids = to_binaries(
                from_binaries(batch["ids"], TOKEN_ID_DTYPE)[0],
                lengths_to_offsets(rows["length"]),
            )
            sequence_ids = batch["sequence_id"].take(
                batch["pieces"].value_parent_indices()
            )
            rows = rows.append_column("ids_crc32", _crc32(ids))
            yield rows.append_column("sequence_id", sequence_ids)

    sequences = pack_documents(_read_texts(spark, data_dir), load_word_encoder())
    columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "offset",
        "ids_crc32",
        "sequence_id",
    ]
    return sequences.mapInArrow(
        explode_pieces, ", ".join(f"{name} long" for name in columns)
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text into SentencePiece ids and decode them back to text."""
    model = PieceModel(tokenizer_file(PIECE_VOCABULARY))
    return encode_pieces(_read_texts(spark, data_dir), model, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 over four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word spans and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read them back and summarise each document."""
    path = create_scratch_dir(spark, "token-files")
    write_token_files(_read_texts(spark, data_dir), path, load_word_encoder())
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards, then read them back and list each with its shard metadata."""
    path = create_scratch_dir(spark, "shards")
    write_shards(assign_shards(read_documents(spark, data_dir)), path)
    stored = read_shards(spark, path).select("doc_id", "n_bytes", "shard")
    return stored.join(read_manifest(spark, path), "shard").select(
        "doc_id", "n_bytes", "shard", "depth", "prefix", "shard_rows", "shard_bytes"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the classifier on ``documents`` using the labels in ``data_dir`` that are not held out."""
    labels = spark.read.parquet(input_path(data_dir, "labels")).where(~is_held_out())
    return fit_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def load_word_encoder() -> TextEncoder:
    return TextEncoder(tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT_ID)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _crc32(values: pa.BinaryArray) -> pa.Array:
    return pa.array((zlib.crc32(value.as_buffer()) for value in values), pa.int64())
