"""Compact the small files created by appends to the history table, without changing its rows."""

import heapq
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, map_entries, xxhash64

from dealerlake.columns import INGESTED_AT, PERIOD, RECORD_HASH, quoted
from dealerlake.operators.stacking import union_by_name
from dealerlake.periods import list_periods
from dealerlake.session import session_settings
from dealerlake.storage.files import StoragePath
from dealerlake.storage.scratch import freeze_summary
from dealerlake.storage.tables import PeriodTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Spark would otherwise run a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

_FILE_LISTING_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {PERIOD} string"


class CompactionError(RuntimeError):
    """Raised when compaction would corrupt the table. The table is left unchanged."""


def get_file_stats(table: PeriodTable) -> DataFrame:
    """Return the data file count and total size per period, using only the file listing."""
    listing = table.spark.read.load(table.path, "binaryFile", _FILE_LISTING_SCHEMA)
    by_period = listing.dropna(subset=PERIOD).groupBy(PERIOD)
    return freeze_summary(
        by_period.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(table: PeriodTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each period with multiple small files and return the file counts before and after.

    A file is small if it is under half the target size. Other files are neither read nor moved. The
    new files are validated against the originals before replacing them.
    """
    if StoragePath(table.spark, f"{table.path}/_spark_metadata").exists():
        raise CompactionError(
            f"{table.path} belongs to a stream, whose log names every file"
        )
    table.recover()
    stats_before = get_file_stats(table)
    file_groups = []
    for period in table.periods():
        sizes = table.files([period])
        small_files = {
            name: size for name, size in sizes.items() if 2 * size < target_bytes
        }
        if len(small_files) > 1:
            file_groups += _bin_pack_files(
                small_files, math.ceil(sum(small_files.values()) / target_bytes)
            )
    if file_groups:
        input_files = [name for group in file_groups for name in group]
        typed_table = table.declaring(table.read_files(input_files).schema)
        scans = [typed_table.read_files(group) for group in file_groups]
        with session_settings(table.spark, _DISABLE_UNION_PARTITIONING_CONF):
            typed_table.rewrite_files(
                partial(_gathered, scans), input_files, _verify_same_rows
            )
    return stats_before.select(PERIOD, col("files").alias("files_before")).join(
        get_file_stats(table).select(PERIOD, col("files").alias("files_after")), PERIOD
    )


def _bin_pack_files(sizes: dict[str, int], count: int) -> list[list[str]]:
    """Pack files into ``count`` bins, largest first, adding each to the currently smallest bin."""
    bins = [(0, []) for _ in range(count)]
    for name in sorted(sizes, key=sizes.get, reverse=True):
        total_bytes, file_names = bins[0]
        file_names.append(name)
        heapq.heapreplace(bins, (total_bytes + sizes[name], file_names))
    return [file_names for _, file_names in bins]


def _gathered(scans: list[DataFrame], rows: DataFrame) -> DataFrame:
    """Union ``scans`` with the columns of ``rows``, one task per output file, without a shuffle."""
    return union_by_name(scan.coalesce(1) for scan in scans).select(
        *map(quoted, rows.columns)
    )


def _verify_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Verify that each period's row count and order-independent checksum are unchanged."""
    hashable_cols = (
        map_entries(quoted(name)) if dtype.startswith("map") else quoted(name)
        for name, dtype in old.dtypes
    )
    row_hash = xxhash64(*hashable_cols).cast("decimal(20,0)")
    signed_hashes = old.select(
        PERIOD, lit(1).alias("sign"), row_hash.alias("hash")
    ).union(new.select(PERIOD, lit(-1), -row_hash))
    diffs = signed_hashes.groupBy(PERIOD).agg(
        F.sum("sign").alias("rows"), F.sum("hash").alias("hash")
    )
    mismatched_periods = list_periods(
        diffs.where((col("rows") != 0) | (col("hash") != 0))
    )
    if mismatched_periods:
        raise CompactionError(
            f"compaction would alter the rows of {', '.join(mismatched_periods)}"
        )


def audit_figures(history: DataFrame) -> DataFrame:
    """Return the row, distinct record and ingestion counts and the hash range for each period."""
    record_stats = (
        history.groupBy(RECORD_HASH, PERIOD)
        .count()
        .groupBy(PERIOD)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_records"),
            F.min(RECORD_HASH).alias("min_hash"),
            F.max(RECORD_HASH).alias("max_hash"),
        )
    )
    ingestion_counts = history.groupBy(PERIOD).agg(
        count_distinct(INGESTED_AT).alias("ingestions")
    )
    return record_stats.join(ingestion_counts, PERIOD).select(
        PERIOD, "row_count", "distinct_records", "ingestions", "min_hash", "max_hash"
    )
