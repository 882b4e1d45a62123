"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealerlake.session import session_settings
from dealerlake.storage.files import create_application_dir, staging_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly,
    since executors do not share a local disk.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealerlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a checkpoint subdirectory that is deleted when the application exits."""
    return create_application_dir(spark, get_checkpoint_dir(spark), prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    Use this to reuse a result across branches or to truncate lineage in a loop. It also gives
    Spark accurate size statistics: a join broadcasts the table if it is small and otherwise
    reshuffles both sides, the only plan shape in which AQE can split a skewed key.
    """
    return _write_and_read_back(
        df, f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession, prefix: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the block succeeds."""
    with staging_folder(spark, get_checkpoint_dir(spark), prefix) as temp_dir:
        yield lambda df: _write_and_read_back(df, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, prefix: str) -> Iterator[Materializer]:
    """Provide temporary tables for a job whose intermediate results are as large as its input.

    Within the block, each step's shuffle files are deleted as soon as it finishes. Spark would
    otherwise keep them until the driver JVM runs garbage collection.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), temporary_tables(
        spark, prefix
    ) as materializer:
        yield materializer


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze_summary(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a summary (one row per period or table) so later writes cannot change it."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)
