"""Fit word vectors by random indexing and pool them into one feature vector per document.

Each word has a fixed sparse index vector with a few +1 or -1 entries. Its word vector is the sum of
its neighbours' index vectors over the whole corpus, so words that appear in similar contexts get
similar vectors (Kanerva, Kristoferson and Holst, 2000). Words are hashed into a fixed number of
buckets, which bounds the table size for any vocabulary; a frequent word dominates its bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dealerlake.llm.corpus import text_or_empty
from dealerlake.llm.ragged import text_slices
from dealerlake.llm.words import WordSpans, mix64, split_words

HASH_BUCKETS = 1 << 16
EMBEDDING_DIM = 48
FEATURE_DIM = 3 * EMBEDDING_DIM + 2

_INDEX_ENTRIES = 3
_WORDS_PER_BATCH = 4096

# Partial sums are shuffled as blocks of hash buckets and tree-aggregated with a bounded fan-in.
_MATRIX_BLOCKS = 1024
_FAN_IN = 1024


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Fit an L2-normalised vector for each hash bucket from all pairs of adjacent words."""
    schema = "strip int, sums binary"
    texts = documents.select(text_or_empty())
    sums = texts.mapInArrow(_compute_context_sums, schema)
    num_partials = texts.rdd.getNumPartitions()
    while num_partials > 1:
        num_partials = -(-num_partials // _FAN_IN)
        salt = pmod(xxhash64("sums"), lit(num_partials))
        sums = sums.repartition("strip", salt).mapInArrow(_merge_context_sums, schema)
    vectors = _sum_matrix_blocks(sums.toArrow().to_batches()).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector. Texts with no words get all zeros.

    The features are the mean, the standard deviation, the mean absolute difference between
    consecutive vectors (small when words repeat back to back), the ratio of distinct hash buckets
    to words, and ``log1p`` of the word count.
    """
    words = split_words(texts)
    buckets = _to_hash_buckets(words.hashes())
    features = np.zeros((len(texts), FEATURE_DIM))
    for row in np.flatnonzero(words.counts):
        doc_buckets = buckets[words.offsets[row] : words.offsets[row + 1]]
        sums = np.zeros((3, EMBEDDING_DIM))
        for start in range(0, len(doc_buckets), _WORDS_PER_BATCH):
            with_lookahead = vectors.take(
                doc_buckets[start : start + _WORDS_PER_BATCH + 1], axis=0
            )
            batch, diffs = with_lookahead[:_WORDS_PER_BATCH], np.abs(
                np.diff(with_lookahead, axis=0)
            )
            sums += [
                np.ones(len(terms), np.float32) @ terms
                for terms in (batch, batch * batch, diffs)
            ]
        mean, mean_square, mean_diff = sums / len(doc_buckets)
        std = np.sqrt(np.maximum(mean_square - mean * mean, 0))
        distinct_ratio = (np.count_nonzero(np.diff(np.sort(doc_buckets))) + 1) / len(
            doc_buckets
        )
        features[row] = np.concatenate(
            [mean, std, mean_diff, [distinct_ratio, np.log1p(len(doc_buckets))]]
        )
    return features


def _to_hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % HASH_BUCKETS).astype(np.int64)


def _add_contexts(sums: np.ndarray, words: WordSpans) -> None:
    hashes = words.hashes()
    rows, positions = words.runs(2)
    left = words.offsets[rows] + positions
    bucket_offsets = _to_hash_buckets(hashes) * EMBEDDING_DIM
    random_bits = mix64(hashes).view(np.uint16).reshape(-1, 4)
    for bits in random_bits.T[:_INDEX_ENTRIES]:
        dimensions = (bits >> 1) % EMBEDDING_DIM
        signs = 2 * (bits & 1).astype(np.int64) - 1
        for word, neighbour in ((left, left + 1), (left + 1, left)):
            np.add.at(
                sums, bucket_offsets[word] + dimensions[neighbour], signs[neighbour]
            )


def _compute_context_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(HASH_BUCKETS * EMBEDDING_DIM, dtype=np.int64)
    for batch in text_slices(batches):
        _add_contexts(sums, split_words(batch["text"]))
    yield _serialize_matrix_blocks(sums)


def _merge_context_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _serialize_matrix_blocks(_sum_matrix_blocks(batches))


def _serialize_matrix_blocks(sums: np.ndarray) -> pa.RecordBatch:
    blocks = sums.reshape(_MATRIX_BLOCKS, -1)
    nonzero_ids = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    compressed = [
        pa.compress(blocks[block_id], "zstd", asbytes=True) for block_id in nonzero_ids
    ]
    return pa.record_batch(
        {"strip": nonzero_ids, "sums": pa.array(compressed, pa.binary())}
    )


def _sum_matrix_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    blocks = np.zeros(
        (_MATRIX_BLOCKS, HASH_BUCKETS * EMBEDDING_DIM // _MATRIX_BLOCKS), dtype=np.int64
    )
    for batch in batches:
        for block_id, compressed in zip(*batch.to_pydict().values()):
            decompressed = pa.decompress(compressed, blocks[block_id].nbytes, "zstd")
            blocks[block_id] += np.frombuffer(decompressed, np.int64)
    return blocks.reshape(HASH_BUCKETS, EMBEDDING_DIM)
