"""Upsert deliveries into a single curated table, soft-deleting withdrawn requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dealerlake.columns import (
    EVENT_DATE,
    EVENT_TIME,
    INGESTED_AT,
    LOAD_ID,
    MONEY,
    PERIOD,
    PHONE,
    RECORD_HASH,
    REQUEST_KEY,
)
from dealerlake.layers import bronze, silver
from dealerlake.periods import list_periods
from dealerlake.plans.ledger import Ledger
from dealerlake.sources.deliveries import ARRIVAL_ORDER, Deliveries
from dealerlake.storage.tables import PeriodTable, gathered

_MERGE_STEP = "merged"
_VALUE_COLUMNS = (EVENT_TIME, "monto_total", "estado", RECORD_HASH)
_LOAD_VERSION_TYPE = f"struct<{INGESTED_AT}: timestamp, {LOAD_ID}: bigint>"
_SCHEMA = (
    f"{PHONE} string, {EVENT_DATE} date, {EVENT_TIME} timestamp, monto_total {MONEY}, "
    f"estado string, {RECORD_HASH} string, first_load {_LOAD_VERSION_TYPE}, last_load {_LOAD_VERSION_TYPE}, "
    f"is_deleted boolean, {PERIOD} string"
)


def merge_deliveries(deliveries: Deliveries, base: str) -> DataFrame:
    """Upsert pending loads into the table under ``base`` and return the full table.

    A request takes its values from the latest load containing it, and is soft-deleted if that is
    not its period's latest load. Rows store the arrival times of their first and last loads, so
    merges are idempotent and independent of load order and batching. Only periods with pending
    loads are rewritten.
    """
    spark = deliveries.loads.sparkSession
    table = PeriodTable(spark, f"{base}/requests", _SCHEMA)
    ledger = Ledger(spark, f"{base}/ledger")
    pending = replace(
        deliveries, loads=ledger.unfinished(deliveries.loads, _MERGE_STEP)
    )
    periods = list_periods(pending.loads)
    if periods:
        incoming = _curate_requests_by_load(pending)
        active_load_ids = [
            load[LOAD_ID] for load in ledger.in_force(pending.loads).collect()
        ]
        table.rewrite(
            lambda df: gathered(
                _upsert_requests(df, incoming, active_load_ids), periods
            ),
            periods,
        )
        ledger.record(pending.loads, _MERGE_STEP)
    return table.read().select(
        PERIOD,
        PHONE,
        EVENT_DATE,
        *_VALUE_COLUMNS,
        col("first_load")[LOAD_ID].alias("first_load_id"),
        col("last_load")[LOAD_ID].alias("last_load_id"),
        "is_deleted",
    )


def _curate_requests_by_load(deliveries: Deliveries) -> DataFrame:
    load_version = struct(*ARRIVAL_ORDER)
    return silver.curate(
        bronze.add_derived_columns(deliveries.rows()), within=[LOAD_ID]
    ).select(
        *REQUEST_KEY,
        *_VALUE_COLUMNS,
        load_version.alias("first_load"),
        load_version.alias("last_load"),
    )


def _upsert_requests(
    existing: DataFrame, incoming: DataFrame, active_load_ids: list[int]
) -> DataFrame:
    return (
        existing.drop("is_deleted")
        .unionByName(incoming)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min("first_load").alias("first_load"),
            F.max(struct("last_load", *_VALUE_COLUMNS)).alias("last"),
        )
        .select(*REQUEST_KEY, "first_load", "last.*")
        .withColumn("is_deleted", ~col("last_load")[LOAD_ID].isin(active_load_ids))
    )
