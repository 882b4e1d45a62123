"""Monitor the landing zone and track the latest accepted file per office and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.columns import PERIOD
from dealerlake.landing import catalog, parsing
from dealerlake.periods import list_periods
from dealerlake.storage.tables import PeriodTable

UNRECOGNIZED_FILE = "stray"

_LOG_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp, source_name string, "
    f"verdict string, data_lines bigint, {PERIOD} string"
)
_STATUS_SCHEMA = (
    f"source_name string, {PERIOD} string, files bigint, rejected bigint, "
    "good_file_id bigint, data_lines bigint"
)


def _verdict_log(spark: SparkSession, base: str) -> PeriodTable:
    return PeriodTable(spark, f"{base}/verdicts", _LOG_SCHEMA)


def status_table(spark: SparkSession, base: str) -> PeriodTable:
    """Return the landing status table, with one row per source and period."""
    return PeriodTable(spark, f"{base}/status", _STATUS_SCHEMA)


def read_rejected_files(spark: SparkSession, base: str) -> DataFrame:
    """Read the unrecognized and rejected files logged so far, with the reason in ``verdict``."""
    return (
        _verdict_log(spark, base)
        .read()
        .where(col("verdict") != parsing.ACCEPTED)
        .distinct()
    )


def summarize_landing_status(validation_df: DataFrame) -> DataFrame:
    """Return file counts and the latest accepted file for each source and period."""
    is_accepted = col("verdict") == parsing.ACCEPTED
    latest_accepted = F.max(
        when(is_accepted, struct(*catalog.ARRIVAL_ORDER, "data_lines"))
    )
    return validation_df.groupBy(*catalog.SLOT).agg(
        count("*").alias("files"),
        count_if(~is_accepted).alias("rejected"),
        latest_accepted["file_id"].alias("good_file_id"),
        latest_accepted["data_lines"].alias("data_lines"),
    )


def track_files(files: DataFrame, base: str) -> DataStreamWriter:
    """Validate incoming files, log the results, and update the status of the affected periods.

    Each file's contents are read once. The status is derived from the deduplicated log, so a
    micro-batch that is logged again after a restart is not double-counted.
    """
    log = _verdict_log(files.sparkSession, base)
    status = status_table(files.sparkSession, base)
    verdict = when(col("source_name").isNull(), UNRECOGNIZED_FILE).otherwise(
        col("verdict")
    )
    validation_df = parsing.inspect(catalog.with_slot(files)).select(
        "file_id",
        "file_path",
        "received_at",
        *catalog.SLOT,
        verdict.alias("verdict"),
        "data_lines",
    )

    def update_status(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            log.append(batch_df)
            periods = list_periods(batch_df.dropna(subset=PERIOD))
        finally:
            batch_df.unpersist()
        status.replace(summarize_landing_status(log.read(periods).distinct()), periods)

    return validation_df.writeStream.foreachBatch(update_status)
