"""Queries that run the layer jobs on the raw tables in a data directory.

Each query builds the tables it needs in a new scratch lake and reads its result from them.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dealerlake.columns import (
    DEALER,
    EVENT_DATE,
    EVENT_TIME,
    INGESTED_AT,
    PERIOD,
    PHONE,
    RECORD_HASH,
    SOURCE_FILE,
)
from dealerlake.functions.measures import money_sum
from dealerlake.layers import gold, silver, views
from dealerlake.periods import DEFAULT_PERIOD
from dealerlake.plans import gate, jobs, warehouse
from dealerlake.plans.lake import (
    CURATED,
    CURRENT,
    HISTORY,
    SNAPSHOT,
    Lake,
    create_scratch_lake,
)
from dealerlake.sources import tsv, zone
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.sources.inputs import REPORT_FIELDS
from dealerlake.storage.scratch import freeze_summary

# ``resume_after_stop`` interrupts the run for loads received at or after this timestamp.
INTERRUPTION_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

_BRONZE_COLUMNS = (
    *REPORT_FIELDS,
    INGESTED_AT,
    SOURCE_FILE,
    PERIOD,
    "_fecha_evt",
    "_hora_evt",
    RECORD_HASH,
)
_REQUEST_KEY = (PERIOD, PHONE, EVENT_DATE, EVENT_TIME)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every load as TSV, ingest into the three Bronze tables, and return the history."""
    lake = create_scratch_lake(spark)
    landed = tsv.land_deliveries(read_deliveries(spark, data_dir), f"{lake.base}/raw")
    jobs.ingest_deliveries(landed, lake.bronze)
    return lake.read(HISTORY).select(*_BRONZE_COLUMNS)


def _build_bronze_lake(spark: SparkSession, data_dir: str, name: str) -> Lake:
    """Create a scratch lake with one Bronze table built from each period's latest load."""
    lake = create_scratch_lake(spark)
    active_loads = read_deliveries(spark, data_dir).in_force()
    read_view = views.placed_snapshot if name == CURRENT else views.history
    jobs.activate_loads(read_view(spark, data_dir), active_loads, lake.bronze, [name])
    return lake


def bronze_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full snapshot of each period's latest load."""
    return (
        _build_bronze_lake(spark, data_dir, SNAPSHOT)
        .read(SNAPSHOT)
        .select(*_BRONZE_COLUMNS)
    )


def bronze_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per phone and day from each period's latest load."""
    return (
        _build_bronze_lake(spark, data_dir, CURRENT)
        .read(CURRENT)
        .select(*_BRONZE_COLUMNS)
    )


def silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the Bronze current table for all periods."""
    lake = _build_bronze_lake(spark, data_dir, CURRENT)
    curated = jobs.build_silver(spark, lake.bronze, lake.silver, periods=None)
    return curated.select(
        *_BRONZE_COLUMNS, EVENT_DATE, EVENT_TIME, PHONE, *silver.QUALITY_COLUMNS
    )


def silver_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the history table, deduplicating across all loads in each period."""
    lake = create_scratch_lake(spark)
    lake.table(HISTORY).append(views.history(spark, data_dir))
    curated = jobs.build_silver(
        spark, lake.bronze, lake.silver, periods=None, bronze_table=HISTORY
    )
    return curated.select(
        *_REQUEST_KEY,
        "monto_total",
        DEALER,
        "canal",
        "estado",
        "dq_score",
        RECORD_HASH,
        INGESTED_AT,
    )


def claims_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dealer claims to Silver, curated with the same rules as the monthly report."""
    claims = jobs.store(
        views.read_curated_claims(spark, data_dir),
        create_scratch_lake(spark).silver,
        CURATED,
    )
    details = (DEALER, "entidad", "cliente", "total")
    return claims.select(
        *_REQUEST_KEY, *details, *silver.QUALITY_COLUMNS, RECORD_HASH, INGESTED_AT
    )


def _build_star_lake(curated: DataFrame, gather: bool = True) -> Lake:
    """Write ``curated`` to a new scratch lake and build the star schema from the stored table."""
    lake = create_scratch_lake(curated.sparkSession)
    jobs.store_with_star(curated, lake, gather=gather)
    return lake


def _build_report_star_lake(spark: SparkSession, data_dir: str) -> Lake:
    return _build_star_lake(
        silver.curate(views.placed_snapshot(spark, data_dir)), gather=False
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema for the monthly report, and return its fact table."""
    return _build_report_star_lake(spark, data_dir).read(gold.FACT_TABLE_NAME)


def claims_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claims star schema and return its facts. Claims lack channel and four amounts."""
    return (
        _build_star_lake(views.read_curated_claims(spark, data_dir))
        .read(gold.FACT_TABLE_NAME)
        .drop(SOURCE_FILE)
    )


def _store_dimension(name: str, dimension: DataFrame) -> DataFrame:
    return jobs.store(dimension, create_scratch_lake(dimension.sparkSession).gold, name)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension for each period."""
    return _store_dimension(
        "dim_fecha", gold.build_date_dimension(views.read_curated_keys(spark, data_dir))
    )


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension for each period."""
    keys = views.read_curated_keys(spark, data_dir)
    return _store_dimension("dim_cliente", gold.build_customer_dimension(keys))


def gold_dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dealer dimension for each period."""
    return _store_dimension(
        "dim_entidad", gold.build_dealer_dimension(views.read_curated(spark, data_dir))
    )


def gold_dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel dimension for each period."""
    return _store_dimension(
        "dim_canal", gold.build_channel_dimension(views.read_curated(spark, data_dir))
    )


def monthly_run(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Run a period's latest file through all layers twice, and return each run's row counts."""
    base = create_scratch_lake(spark).base
    raw_path = zone.landing_path(f"{base}/raw", period)
    tsv.land_report(
        read_deliveries(spark, data_dir).of_period(period).newest().rows(), raw_path
    )
    first_run = jobs.run_month(spark, raw_path, base, period, tsv.LANDING_DIALECT)
    second_run = jobs.run_month(spark, raw_path, base, period, tsv.LANDING_DIALECT)
    return first_run.select("table_name", col("row_count").alias("rows_first")).join(
        second_run.select(
            "table_name", col("row_count").alias("rows_second"), "monto_total"
        ),
        "table_name",
    )


def _aggregate_facts(lake: Lake, suffix: str) -> DataFrame:
    facts_by_period = lake.read(gold.FACT_TABLE_NAME).groupBy(PERIOD)
    return facts_by_period.agg(
        count("*").alias(f"facts_{suffix}"),
        money_sum("monto_total").alias(f"amount_{suffix}"),
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver and Gold tables to a new database, and read its denormalized view."""
    database = f"dealerlake_{uuid.uuid4().hex}"
    warehouse.publish(_build_report_star_lake(spark, data_dir), database)
    return warehouse.read_flat_requests(spark, database)


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every load, publish each period's latest valid one, and return the check results."""
    return gate.publish_good_loads(
        read_deliveries(spark, data_dir), create_scratch_lake(spark)
    )
