"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Each shard has its own inverted index and is searched with blocks of queries. Within a shard, rows
are ranked by footrule distance, and only the top candidates are reranked by exact cosine similarity.

Input DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id
are dropped, as are vectors that are null, zero or contain a null or non-finite component. Shorter
vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from dealerlake.llm.corpus import broadcast_model, compute_task_count
from dealerlake.llm.permutations import (
    InvertedIndex,
    build_inverted_index,
    find_nearest_pivots,
    l2_norms,
    rescale_vectors,
    select_pivots,
)
from dealerlake.llm.ragged import (
    from_lists,
    concat_ranges,
    element_row_indices,
    to_lists,
)
from dealerlake.operators.ranking import keep_first, top_per_group
from dealerlake.storage.scratch import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096

# Sample size for pivot selection, as a multiple of the pivot count.
_SAMPLE_FACTOR = 2

_PARTS_PER_BAND = 4
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index. ``shards`` is materialized, with one row per non-empty ``part``."""

    pivots: np.ndarray
    depth: int
    shards: DataFrame
    shard_count: int


def build_index(
    vectors_df: DataFrame,
    pivot_count: int = 4096,
    depth: int = 128,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index every valid vector by its ``depth`` nearest pivots.

    Only pivot selection uses a sample: twice ``pivot_count`` rows, chosen by a hash of the id.
    """
    valid_df = materialize(_filter_valid_vectors(vectors_df), "vectors")
    row_count, dim = valid_df.agg(F.count("*"), F.max(size("embedding"))).first()
    sample = (
        valid_df.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLE_FACTOR * pivot_count)
        .toArrow()
    )
    pivots = select_pivots(
        _to_matrix(sample["embedding"], dim or 0),
        math.ceil(len(sample) / _SAMPLE_FACTOR),
    )
    depth = min(depth, len(pivots))
    shard_count = max(1, math.ceil(row_count / shard_rows))

    def build_posting_lists(permutations: np.ndarray) -> pa.ListArray:
        return to_lists(*build_inverted_index(permutations, len(pivots)))

    shards_df = _partition_vectors(
        valid_df, shard_count, pivots, depth, build_posting_lists
    )
    return PermutationIndex(pivots, depth, materialize(shards_df, "index"), shard_count)


def find_nearest_neighbours(
    index: PermutationIndex,
    queries_df: DataFrame,
    count: int = 5,
    rerank: int | None = 384,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query, excluding its own id.

    Each shard reranks its top ``rerank`` rows by footrule distance; None scores all (brute force).
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity
    of the input vectors in double precision. Ties go to the smaller id. The result is empty if
    there are no queries or no indexed rows.
    """

    def to_permutation_lists(permutations: np.ndarray) -> pa.ListArray:
        return pa.array(list(permutations), pa.list_(pa.int32()))

    queries_df = materialize(_filter_valid_vectors(queries_df), "queries")
    block_count = max(1, math.ceil(queries_df.count() / block_rows))
    blocks_df = _partition_vectors(
        queries_df, block_count, index.pivots, index.depth, to_permutation_lists
    )
    pairs_df = _cross_join_shards_and_blocks(
        index, blocks_df.where(lit(index.depth > 0)), block_count
    )
    search = partial(_search_batches, count=count, rerank=rerank and max(rerank, count))
    candidates_df = pairs_df.mapInArrow(search, _NEIGHBOUR_SCHEMA)
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def compute_recall(
    index: PermutationIndex,
    queries_df: DataFrame,
    results_df: DataFrame,
    count: int = 5,
) -> float:
    """Return the fraction of the exact (brute-force) neighbours present in ``results_df``."""
    exact_df = find_nearest_neighbours(index, queries_df, count, rerank=None)
    hits_df = results_df.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    hit_count, total_count = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hit_count / total_count if total_count else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Float32 input stays float32 to shrink shuffles."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    embedding_type = "array<float>" if is_float32 else "array<double>"
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    valid_df = valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type)
    )
    return keep_first(valid_df, ["vec_id"], ["embedding"])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, min_dim: int = 0) -> np.ndarray:
    """Convert embeddings to rescaled matrix rows, zero-padded to at least ``min_dim`` columns."""
    values, offsets = from_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[element_row_indices(lengths), concat_ranges(0, lengths)] = values
    return rescale_vectors(matrix)


def _partition_vectors(
    df: DataFrame,
    partition_count: int,
    pivots: np.ndarray,
    depth: int,
    build_lists: Callable[[np.ndarray], pa.ListArray],
) -> DataFrame:
    """Hash-partition vectors into one row per partition; ``lists`` is ``build_lists(permutations)``."""
    broadcast_pivots = broadcast_model(df.sparkSession, pivots)

    def aggregate_partition(partition: pa.Table) -> pa.Table:
        partition, dim = partition.sort_by("vec_id"), broadcast_pivots.value.shape[1]
        permutations = find_nearest_pivots(
            _to_matrix(partition["embedding"], dim)[:, :dim],
            broadcast_pivots.value,
            depth,
        )
        columns = {
            name: partition[name].combine_chunks() for name in ("vec_id", "embedding")
        }
        columns["lists"] = build_lists(permutations)
        list_columns = {
            name: to_lists(values, [0, len(values)]) for name, values in columns.items()
        }
        return pa.table({"part": partition["part"][:1], **list_columns})

    partitioned_df = df.withColumn(
        "part", pmod(xxhash64("vec_id"), lit(partition_count)).cast("int")
    )
    embedding_type = df.schema["embedding"].dataType.simpleString()
    return partitioned_df.groupBy("part").applyInArrow(
        aggregate_partition,
        f"part int, vec_id array<long>, embedding array<{embedding_type}>, lists array<array<int>>",
    )


def _cross_join_shards_and_blocks(
    index: PermutationIndex, blocks_df: DataFrame, block_count: int
) -> DataFrame:
    """Pair every query block with every shard, as ``block_rows`` and ``shard_rows``.

    Both sides are replicated in bands of up to four, so a task with 16 pairs reads 8 rows, not 32.
    """
    pair_count = index.shard_count * block_count
    task_count = compute_task_count(
        blocks_df.sparkSession, pair_count, _PARTS_PER_BAND**2
    )
    band_size = max(1, round(math.sqrt(pair_count / task_count)))

    def replicate(
        df: DataFrame, side: str, other_side: str, other_count: int
    ) -> DataFrame:
        band = floor(col("part") / band_size).cast("int").alias(side)
        other_bands = explode(
            sequence(lit(0), lit((other_count - 1) // band_size))
        ).alias(other_side)
        replicated_df = df.select(band, other_bands, struct("*").alias(f"{side}_rows"))
        return replicated_df.repartition(task_count, "shard", "block")

    shards_df = replicate(index.shards, "shard", "block", block_count)
    blocks_df = replicate(blocks_df, "block", "shard", index.shard_count)
    return shards_df.join(blocks_df.hint("merge"), ["shard", "block"])


def _search_batches(
    batches: Iterable[pa.RecordBatch], count: int, rerank: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["shard_rows"], batch["block_rows"]):
            result_columns = zip(*_search_shard(shard, block, count, rerank))
            yield pa.record_batch(
                list(map(np.concatenate, result_columns)),
                ["query_id", "vec_id", "score"],
            )


def _search_shard(
    shard: pa.StructScalar, block: pa.StructScalar, count: int, rerank: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a shard's top matches for each query in a block. Shard rows are sorted by id."""
    queries = _to_matrix(block["embedding"].values)
    ids = np.asarray(shard["vec_id"].values)
    vectors = _to_matrix(shard["embedding"].values, queries.shape[1])
    norms = l2_norms(vectors)
    vectors = vectors[:, : queries.shape[1]]
    inverted_index = InvertedIndex(*from_lists(shard["lists"].values))
    permutations = from_lists(block["lists"].values)[0].reshape(len(queries), -1)

    for query_id, query, permutation in zip(
        block["vec_id"].as_py(), queries, permutations
    ):
        candidates = np.flatnonzero(ids != query_id)
        if rerank and len(candidates) > rerank:
            sort_keys = (
                inverted_index.footrule(permutation)[candidates] * len(ids) + candidates
            )
            candidates = np.sort(
                candidates[np.argpartition(sort_keys, rerank)[:rerank]]
            )
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * l2_norms(query)
        )
        top_k = np.argsort(-scores, kind="stable")[:count]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]
