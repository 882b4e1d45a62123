"""Run streaming jobs from file sources or by replaying stored tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealerlake.session import session_settings, unsorted_writes
from dealerlake.sources.inputs import SCHEMAS, input_path, read_input
from dealerlake.storage.files import StoragePath, count_input_files
from dealerlake.storage.scratch import create_scratch_dir

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"

# Keep state on disk in RocksDB unless the session configures its own state store provider.
STATE_SETTINGS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"

# Number of file batches per replay. The stream is restarted after the first batch.
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A job's input tables, writer factory (taking one stream per table) and output reader."""

    tables: tuple[str, ...]
    writer: Callable[..., DataStreamWriter]
    result: Callable[[], DataFrame]


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the directory ``input_dir/TABLE.parquet`` as a file stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path(input_dir, table))


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across restarts. Call only from within a sink."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if not query_id:
        raise RuntimeError("a batch can only be named while its stream runs it")
    return f"{query_id}-{batch_id}"


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    with session_settings(
        spark, {} if spark.conf.get(_PROVIDER, None) else STATE_SETTINGS
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def drain(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    start(spark, writer.trigger(availableNow=True), checkpoint).awaitTermination()


def replay(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    """Replay stored raw tables through a streaming job in batches, with one restart.

    The state is not reused after the replay, so it defaults to one partition per core unless the
    session sets the number of shuffle partitions.
    """
    scratch_dir = create_scratch_dir(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    files_per_batch = {
        table: _split_into_replay_batches(spark, data_dir, table, staging_dir)
        for table in job.tables
    }
    num_partitions = spark.conf.get(
        _PARTITIONS, str(spark.sparkContext.defaultParallelism)
    )
    for batch_ids in (range(1), range(1, REPLAY_BATCHES)):
        for table in job.tables:
            _deliver_replay_batches(
                spark,
                input_path(staging_dir, table),
                input_path(input_dir, table),
                batch_ids,
            )
        writer = job.writer(
            *(
                read_file_stream(spark, input_dir, table, files_per_batch[table])
                for table in job.tables
            )
        )
        with session_settings(spark, {_PARTITIONS: num_partitions}):
            drain(spark, writer, f"{scratch_dir}/checkpoint")
    return job.result()


def _split_into_replay_batches(
    spark: SparkSession, data_dir: str, table: str, staging_dir: str
) -> int:
    """Split a table round-robin into staged batches and return the number of files per batch."""
    batch_id = pmod(monotonically_increasing_id(), lit(REPLAY_BATCHES))
    df = read_input(spark, data_dir, table).withColumn("wave", batch_id)
    with unsorted_writes(spark):
        df.write.partitionBy("wave").parquet(
            input_path(staging_dir, table), compression="zstd"
        )
    return math.ceil(
        count_input_files(read_input(spark, staging_dir, table)) / REPLAY_BATCHES
    )


def _deliver_replay_batches(
    spark: SparkSession, staging_dir: str, input_dir: str, batch_ids: range
) -> None:
    StoragePath(spark, input_dir).make_folder()
    for batch_id in batch_ids:
        batch_dir = StoragePath(spark, f"{staging_dir}/wave={batch_id}")
        if batch_dir.exists():
            batch_dir.move_to(f"{input_dir}/{batch_id}")
