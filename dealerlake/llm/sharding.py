"""Split a table into size-bounded shards by extendible hashing, using only Spark built-ins.

A bucket holds the rows that share a hash prefix. A bucket over the size limit splits on the next
bit while the others are unchanged, so as the corpus grows only rows in oversized shards move.
A bucket id is its prefix with a leading 1 bit, so the children of ``n`` are ``2n`` and ``2n + 1``.
A row's ``path`` is its full hash in the same encoding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from dealerlake.columns import quoted
from dealerlake.operators.groups import with_running_sums
from dealerlake.operators.stacking import union_by_name
from dealerlake.storage.scratch import Materializer, materialize, workspace

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 62

# Hash bits examined in each additional pass over buckets that are still oversized.
_BITS_PER_PASS = 8

_RESULT_COLUMNS = ("n_bytes", "depth", "prefix", "shard")


def assign_shards(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row to a shard holding at most ``max_bytes`` of text.

    Adds the row's ``n_bytes``, its bucket's ``depth`` and ``prefix``, and the ``shard`` name (e.g.
    ``h0110``), replacing any input columns with those names. A bucket exactly at the limit is not
    split. Rows with equal ``keys``, including null keys, cannot be separated by hash; if they
    exceed the limit, they go to overflow shards such as ``h0110-2``. A shard exceeds the limit
    only when a single text does. Null text counts as zero bytes. Empty input returns an empty
    DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark = documents.sparkSession
    key_hash = shiftrightunsigned(xxhash64(*map(quoted, keys)), 64 - _HASH_BITS)
    passthrough_cols = [
        quoted(name)
        for name in documents.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    hashed_df = documents.select(
        struct(*passthrough_cols).alias("row"),
        key_hash.bitwiseOR(1 << _HASH_BITS).alias("path"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )
    with workspace(spark, "buckets") as materialize_temp:
        size_aggs = F.sum("n_bytes").alias("bytes"), F.max("n_bytes").alias("largest")
        path_stats = materialize_temp(
            hashed_df.groupBy("path").agg(*size_aggs).withColumn("paths", lit(1))
        )
        total_bytes, path_count = path_stats.agg(F.sum("bytes"), count("*")).first()
        index_bits = min((total_bytes or 0) // max_bytes, path_count).bit_length() + 2
        buckets = _find_leaf_buckets(
            path_stats, max_bytes, index_bits, materialize_temp
        )
        directory = materialize(
            _build_bucket_directory(buckets, max_bytes, index_bits), "directory"
        )

    in_slot = _ancestor_bucket("path", _HASH_BITS - index_bits) == col("slot")
    in_bucket = _ancestor_bucket("path", _HASH_BITS - col("depth")) == col("bucket")
    assigned_df = hashed_df.join(directory, in_slot & in_bucket)
    assigned_df = assigned_df.withColumn("page", lit(None).cast("long"))
    is_overflow = col("page_bytes").isNotNull()
    if not directory.where(is_overflow).isEmpty():
        assigned_df = assigned_df.where(~is_overflow).unionByName(
            _assign_overflow_shards(assigned_df.where(is_overflow))
        )

    bucket_name = overlay(F.bin("bucket"), lit("h"), 1)
    return assigned_df.select(
        "row.*",
        "n_bytes",
        "depth",
        expr("bucket - shiftleft(1L, depth)").alias("prefix"),
        concat_ws("-", bucket_name, "page").alias("shard"),
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory at ``path``.

    ``data`` is Parquet partitioned by shard. ``manifest`` is written last and has one row per
    stored shard. ``schema`` stores the schema so that an empty table can also be read back.
    """
    assigned_df.limit(0).write.parquet(f"{path}/schema")
    rebalanced_df = assigned_df.hint("rebalance", "shard")
    rebalanced_df.write.partitionBy("shard").parquet(f"{path}/data", compression="zstd")
    manifest = (
        read_shards(assigned_df.sparkSession, path)
        .groupBy("shard", "depth", "prefix")
        .agg(count("*").alias("shard_rows"), F.sum("n_bytes").alias("shard_bytes"))
    )
    manifest.write.parquet(f"{path}/manifest")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the sharded rows. Filters on ``shard`` use partition pruning."""
    return spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/data"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest")


def _ancestor_bucket(bucket_col: str, levels_up: Column | int) -> Column:
    return call_function("shiftright", col(bucket_col), lit(levels_up))


def _aggregate_bucket_stats(stats_df: DataFrame, *keys: Column | str) -> DataFrame:
    return stats_df.groupBy(*keys).agg(
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.sum("paths").alias("paths"),
    )


def _find_leaf_buckets(
    path_stats: DataFrame,
    max_bytes: int,
    max_depth: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return the non-empty leaf buckets with their depth and size statistics.

    Each pass aggregates several depths at once. Only rows whose bucket still needs splitting at
    the pass's maximum depth continue to the next pass.
    """
    needs_split = (col("bytes") > max_bytes) & (col("paths") > 1)
    leaf_dfs, min_depth = [], 0
    while True:
        prefix_stats = _aggregate_bucket_stats(
            path_stats, _ancestor_bucket("path", _HASH_BITS - max_depth).alias("cell")
        )
        prefix_stats = prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        bucket = _ancestor_bucket("cell", max_depth - col("depth")).alias("bucket")
        buckets = materialize_temp(
            _aggregate_bucket_stats(prefix_stats, bucket, "depth")
        )

        unsplit_parents = buckets.where(~needs_split).select(
            col("bucket").alias("whole")
        )
        has_unsplit_parent = _ancestor_bucket("bucket", 1) == col("whole")
        leaf_dfs.append(
            buckets.where(~needs_split).join(
                unsplit_parents, has_unsplit_parent, "anti"
            )
        )
        oversized_buckets = buckets.where(
            needs_split & (col("depth") == max_depth)
        ).select("bucket")
        if oversized_buckets.isEmpty():
            return union_by_name(leaf_dfs)
        in_bucket = _ancestor_bucket("path", _HASH_BITS - max_depth) == col("bucket")
        path_stats = materialize_temp(
            path_stats.join(oversized_buckets, in_bucket, "semi")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _build_bucket_directory(
    buckets: DataFrame, max_bytes: int, index_bits: int
) -> DataFrame:
    """Map each ``slot``, a hash prefix of ``index_bits`` bits, to the buckets that overlap it."""
    first_path = expr(f"shiftleft(bucket, {_HASH_BITS} - depth)")
    first_slot = shiftright(first_path, _HASH_BITS - index_bits)
    last_slot = (
        first_slot + expr(f"shiftleft(1L, greatest({index_bits} - depth, 0))") - 1
    )

    # Rows are paged by start offset, so leave room for the largest row at the end of a shard.
    page_bytes = greatest(max_bytes - col("largest") + 1, lit(1))
    is_overflow = col("bytes") > greatest(lit(max_bytes), "largest")
    return buckets.select(
        explode(sequence(first_slot, last_slot)).alias("slot"),
        "bucket",
        "depth",
        when(is_overflow, page_bytes).alias("page_bytes"),
    )


def _assign_overflow_shards(df: DataFrame) -> DataFrame:
    """Number the overflow shards of single-key buckets without shuffling a hot key to one task."""
    numbered_df = materialize(
        df.withColumn("serial", monotonically_increasing_id()), "overflow"
    )
    cumulative_df = with_running_sums(
        numbered_df, ["bucket"], ["serial"], reached="n_bytes"
    )
    page = expr("(reached - n_bytes) div page_bytes")
    return cumulative_df.withColumn("page", page).select(*df.columns)
