"""Durable checkpoints that let an interrupted job resume in a new Spark application."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from dealerlake.storage.files import StoragePath


def hash_file_metadata(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of files under ``paths`` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    combined_hash = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(combined_hash or 0) % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result from ``checkpoint_dir``, computing it first if no earlier run completed it.

    Each attempt writes Parquet to its own subdirectory, then records its name in a marker file.
    Nothing is renamed or deleted: output from interrupted attempts remains but is never read.
    """
    marker = StoragePath(spark, f"{checkpoint_dir}/finished")
    attempt = marker.read_note()
    if not attempt:
        attempt = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{checkpoint_dir}/{attempt}", compression="zstd")
        marker.write_note(attempt)
    return spark.read.parquet(f"{checkpoint_dir}/{attempt}")
