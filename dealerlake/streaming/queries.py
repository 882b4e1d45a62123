"""Queries that replay the raw tables in a data directory through the streaming jobs.

Each query streams its input tables in several micro-batches, with one stop and restart along the
way, and reads its result from the job's output table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dealerlake.columns import (
    DEALER,
    EVENT_DATE,
    EVENT_TIME,
    INGESTED_AT,
    LOAD_ID,
    PERIOD,
    PHONE,
    RECORD_HASH,
)
from dealerlake.history.lineage import summarize_load_lineage
from dealerlake.history.queries import AUDIT_TIMESTAMP
from dealerlake.plans.lake import create_scratch_lake
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.streaming import jobs
from dealerlake.streaming.runner import replay

STREAM_CUTOVER = datetime(2025, 4, 3, tzinfo=UTC)


def stream_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report rows into the Bronze history and count each record's occurrences per load."""
    history = replay(
        spark, data_dir, jobs.report_history(data_dir, create_scratch_lake(spark))
    )
    group_keys = (
        col(LOAD_ID).alias("load_id"),
        RECORD_HASH,
        PERIOD,
        "_fecha_evt",
        "_hora_evt",
    )
    return history.groupBy(*group_keys).agg(count("*").alias("copies"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report rows and return the final data quality counts for each load."""
    return replay(
        spark, data_dir, jobs.report_quality(data_dir, create_scratch_lake(spark))
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream load events and return the final KPIs for each period."""
    return replay(
        spark, data_dir, jobs.star_refresh(data_dir, create_scratch_lake(spark))
    )


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream office files and return the latest accepted file per source and period."""
    return replay(
        spark, data_dir, jobs.office_files(data_dir, create_scratch_lake(spark))
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and return the curated table after all upserts."""
    curated = replay(
        spark, data_dir, jobs.curated_claims(data_dir, create_scratch_lake(spark))
    )
    return curated.select(
        PERIOD,
        PHONE,
        EVENT_DATE,
        EVENT_TIME,
        DEALER,
        "total",
        "dq_score",
        RECORD_HASH,
        INGESTED_AT,
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and return the final totals per day and dealer."""
    totals = replay(
        spark, data_dir, jobs.claim_totals(data_dir, create_scratch_lake(spark))
    )
    return totals.drop("event_month")


def stream_claim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and report rows and return the matched pairs."""
    matches = replay(
        spark, data_dir, jobs.claim_matches(data_dir, create_scratch_lake(spark))
    )
    return matches.drop("event_month")
