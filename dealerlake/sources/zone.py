"""The landing zone: raw files stored as received, under ``SOURCE/YYYY/MM/SOURCE.tsv``."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, timestamp_millis, xxhash64

from dealerlake.periods import validate_period, is_period
from dealerlake.storage.files import StoragePath
from dealerlake.storage.scratch import materialize

REPORT_SOURCE = "line_report"

_ROOT = "raw"

# Target number of bytes per task when reading landed files.
_TASK_BYTES = 64 * 1024 * 1024


def landing_path(raw_base: str, period: str, source: str = REPORT_SOURCE) -> str:
    """Return the path of a source's landing file for the given period."""
    year, month = validate_period(period).split("-")
    return f"{raw_base}/{source}/{year}/{month}/{source}.tsv"


def list_landed_periods(
    spark: SparkSession, raw_base: str, source: str = REPORT_SOURCE
) -> list[str]:
    """Return the sorted periods that have a landed file for ``source``."""
    candidate_periods = (
        f"{year}-{month}"
        for year in StoragePath(spark, f"{raw_base}/{source}").children()
        for month in StoragePath(spark, f"{raw_base}/{source}/{year}").children()
    )
    return [
        period
        for period in filter(is_period, candidate_periods)
        if StoragePath(spark, landing_path(raw_base, period, source)).exists()
    ]


def list_landed_files(spark: SparkSession, raw_base: str) -> DataFrame:
    """List landed files in the ``landing_files`` schema, with ``size`` instead of ``file_bytes``.

    Paths start with ``raw``, and a redelivered file gets a new ID. Spark's readers skip empty
    files and names starting with ``_`` or ``.``, so executors use Arrow's file system API.
    """
    root = StoragePath(spark, raw_base)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing zone at {raw_base}")
    uri = root.uri()

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entry = fs.get_file_info(f"{base}/{name}")
            selector = FileSelector(entry.path, allow_not_found=True, recursive=True)
            rows = [
                {
                    "path": _ROOT + file.path[len(base) :],
                    "nanos": file.mtime_ns,
                    "size": file.size,
                }
                for file in ([entry] if entry.is_file else fs.get_file_info(selector))
                if file.is_file
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    sources_df = spark.createDataFrame(
        pa.table({"name": pa.array(root.children(), pa.string())})
    )
    files_df = sources_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        list_files, "path string, nanos bigint, size bigint"
    )
    received_at = timestamp_millis(expr("nanos div 1000000"))
    return materialize(files_df, "zone").select(
        xxhash64("path", received_at).alias("file_id"),
        col("path").alias("file_path"),
        received_at.alias("received_at"),
        "size",
    )


def with_bytes(listed: DataFrame, raw_base: str) -> DataFrame:
    """Add each file's contents as ``file_bytes`` to rows from ``list_landed_files``."""
    uri = StoragePath(listed.sparkSession, raw_base).uri()

    @arrow_udf("binary")
    def read_bytes(paths: pa.Array) -> pa.Array:
        fs, base = FileSystem.from_uri(uri)
        contents = []
        for path in paths.to_pylist():
            with fs.open_input_file(base + path.removeprefix(_ROOT)) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    num_tasks = (listed.agg(F.sum("size")).first()[0] or 0) // _TASK_BYTES + 1
    return listed.repartition(num_tasks, "file_id").withColumn(
        "file_bytes", read_bytes("file_path")
    )
