"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each document is represented as the set of 64-bit hashes of its ``shingle_words``-word n-grams,
after ASCII lower-casing. A shorter text produces a single shingle of all its words. Text that is
null or has no words produces an empty set and matches nothing. The threshold is inclusive. Null
and duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored. Empty input
produces empty results.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, when

from dealerlake.llm.corpus import select_texts_with_id, deduplicate_by_id, sum_column
from dealerlake.llm.marks import join_equal_keys, report_all
from dealerlake.llm.ragged import lengths_to_offsets, element_row_indices, text_slices
from dealerlake.llm.set_join import TILE_TOKENS, SetJoin
from dealerlake.llm.signature_tree import is_similar
from dealerlake.llm.words import mix64, hash_ngrams, split_words
from dealerlake.operators.components import connected_components
from dealerlake.operators.groups import with_group_totals
from dealerlake.storage.scratch import materialize, workspace


class SimilarPairs(NamedTuple):
    """Groups of documents with identical shingle sets, and the similarity links between groups.

    ``members`` has ``doc_id``, ``n_shingles`` and the group's smallest id as ``representative``.
    ``links`` has pairs of representatives, with ``doc_id`` < ``other_id``, and their ``overlap``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    spanning_only: bool = False,
    tile_tokens: int = TILE_TOKENS,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    With ``spanning_only``, return only enough pairs to preserve the connected components.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts_df = select_texts_with_id(deduplicate_by_id(documents))
    min_similarity = _as_fraction(threshold)

    def emit_shingle_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        keys, offsets = build_shingle_sets(batch["text"], shingle_words)
        yield np.stack([keys, np.repeat(batch["doc_id"], np.diff(offsets))])

    def get_doc_shingle_pairs(
        postings: np.ndarray, later: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        return report_all(postings, later, earlier)[::-1]

    with workspace(documents.sparkSession, "shingles") as checkpoint:
        members_df = materialize(
            _group_identical_sets(
                checkpoint(_fingerprint_shingle_sets(texts_df, shingle_words))
            ),
            "classes",
        )
        is_duplicate = col("doc_id") != col("representative")
        duplicates_df = checkpoint(members_df.where(is_duplicate).select("doc_id"))
        sizes_df = members_df.where(~is_duplicate).select(
            "doc_id", col("n_shingles").alias("size")
        )
        distinct_df = texts_df.join(duplicates_df, "doc_id", "anti")
        shared_shingles_df = checkpoint(
            join_equal_keys(
                distinct_df,
                emit_shingle_keys,
                get_doc_shingle_pairs,
                sum_column(sizes_df, "size"),
            )
        )

        # Shingles unique to one set cannot overlap, so they only count towards that set's size.
        sets_df = shared_shingles_df.toDF("doc_id", "tokens").join(sizes_df, "doc_id")
        sets_df = checkpoint(
            sets_df.where(
                is_similar(size("tokens").cast("long"), col("size"), min_similarity)
            )
        )
        links_df = SetJoin(
            min_similarity, spanning_only, checkpoint, tile_tokens
        ).links(sets_df)
        return SimilarPairs(members_df, materialize(links_df.distinct(), "links"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component (which may be its own).
    """
    members_df, links_df = find_similar_pairs(
        documents, shingle_words, threshold, True, tile_tokens
    )
    components_df = connected_components(links_df.select("doc_id", "other_id"))
    labels_df = with_group_totals(
        components_df, ["component"], "node", smallest=(F.min, "node")
    )
    labels_df = materialize(
        labels_df.select(col("node").alias("representative"), "smallest"), "groups"
    )
    return members_df.join(labels_df, "representative", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("smallest", "representative").alias("component_id"),
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    offsets = lengths_to_offsets(shingle_counts)
    row_indices = element_row_indices(shingle_counts)
    shingle_starts = np.arange(offsets[-1]) + (words.offsets - offsets)[row_indices]

    padded_hashes = np.append(word_hashes, np.zeros(shingle_words, np.uint64))
    keys = hash_ngrams(padded_hashes, shingle_starts, shingle_words)
    for length in range(1, shingle_words):
        short_indices = offsets[:-1][shingle_lengths == length]
        keys[short_indices] = hash_ngrams(
            word_hashes, shingle_starts[short_indices], length
        )

    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    duplicate_indices = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (row_indices[1:] == row_indices[:-1])
    )
    return np.delete(keys, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _fingerprint_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle set's size and a 128-bit fingerprint for detecting identical sets."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, offsets = build_shingle_sets(batch["text"], shingle_words)
            hash_terms = (keys, mix64(keys.view(np.uint64)).view(np.int64))
            high, low = (
                np.diff(lengths_to_offsets(values)[offsets]) for values in hash_terms
            )
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "high": high,
                    "low": low,
                }
            )

    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, high long, low long"
    )


def _group_identical_sets(fingerprints_df: DataFrame) -> DataFrame:
    groups_df = with_group_totals(
        fingerprints_df, ["high", "low"], "doc_id", first=(F.min, "doc_id")
    )
    representative = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    return groups_df.select(
        "doc_id", "n_shingles", representative.alias("representative")
    )
