"""Streaming writers for the monthly report's rows and load events.

Rows are joined to a static load log, so a load must be logged before its rows arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.columns import LOAD_ID, MONEY_TOTAL, PERIOD
from dealerlake.functions.measures import money_sum, percentage, safe_divide, sum_counts
from dealerlake.layers import bronze, gold, silver
from dealerlake.operators.stacking import union_by_name
from dealerlake.plans.jobs import store_with_star
from dealerlake.plans.lake import HISTORY, Lake
from dealerlake.plans.ledger import Ledger, awaiting
from dealerlake.plans.sync import INGESTED, STREAMED, ledger_of
from dealerlake.sources.deliveries import Deliveries
from dealerlake.sources.inputs import with_audit_names
from dealerlake.storage.tables import PeriodTable, empty_dataframe
from dealerlake.streaming.runner import batch_label

_FLAG_COUNTS = {
    "with_phone": "dq_tel_no_nulo",
    "nine_digits": "dq_tel_len_9",
    "with_date": "dq_fecha_valida",
    "key_ok": "dq_key_ok",
}
_REFRESHED = "refreshed"


def bronze_stream(report_rows: DataFrame, report_loads: DataFrame) -> DataFrame:
    """Transform incoming report rows into Bronze rows, dropping those from unknown loads."""
    rows_df = with_audit_names(report_rows)
    loads_df = with_audit_names(report_loads)
    return bronze.add_derived_columns(rows_df.join(loads_df, LOAD_ID))


def append_history(
    report_rows: DataFrame, report_loads: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Append each micro-batch of report rows to the Bronze history, in full and exactly once.

    The stream processes loads that no batch run has ingested and records them in the ledger, making
    them visible to Silver, lineage and rewinds. A later ``sync`` may take over a load: it overwrites
    the rows already streamed for that load, and the stream skips the rest.
    """
    ledger = ledger_of(lake)
    history = lake.table(HISTORY)
    pending_loads = ledger.unfinished(with_audit_names(report_loads), INGESTED)
    ledger.record(ledger.unfinished(pending_loads, STREAMED), STREAMED)
    bronze_df = bronze_stream(report_rows, report_loads)
    history.append_whole(empty_dataframe(lake.spark, bronze_df.schema))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append_whole(
            ledger.unfinished(batch_df, INGESTED), batch_label(batch_df, batch_id)
        )

    return bronze_df.writeStream.foreachBatch(append_batch)


def quality_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the table of data quality counts, with one row per load."""
    count_fields = "".join(
        f"{name} bigint, " for name in ("row_count", *_FLAG_COUNTS, "with_amount")
    )
    return PeriodTable(
        spark, path, f"load_id bigint, {PERIOD} string, {count_fields}pct_key_ok double"
    )


def monitor_quality(bronze_df: DataFrame, table: PeriodTable) -> DataStreamWriter:
    """Publish running data quality counts for each load after every micro-batch."""
    counts = (
        silver.clean(bronze_df)
        .groupBy(col(LOAD_ID).alias("load_id"), PERIOD)
        .agg(
            count("*").alias("row_count"),
            *(count_if(flag).alias(name) for name, flag in _FLAG_COUNTS.items()),
            count("monto_total").alias("with_amount"),
        )
        .withColumn("pct_key_ok", percentage("key_ok", "row_count"))
    )
    writer = counts.writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))


def kpi_table(lake: Lake) -> PeriodTable:
    """Return the KPI table, with one row per period that has received a load event."""
    schema = (
        f"{PERIOD} string, load_id bigint, bajas bigint, customers bigint, "
        f"monto_total {MONEY_TOTAL}, ticket_promedio double"
    )
    return PeriodTable(lake.spark, f"{lake.gold}/headlines", schema)


def refresh_star(
    load_events: DataFrame, report_rows: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Rebuild a period's Silver rows, star schema and KPIs when a newer load arrives.

    The active load is recorded in the ledger last, so an interrupted micro-batch is reprocessed in
    full, and stale or duplicate load events have no effect.
    """
    rows_df = with_audit_names(report_rows)
    ledger = Ledger(lake.spark, f"{lake.base}/refresh_ledger")

    def refresh_periods(batch_df: DataFrame, _: int) -> None:
        pending_loads = awaiting(ledger.in_force(batch_df), _REFRESHED)
        periods = [load[PERIOD] for load in pending_loads.collect()]
        if not periods:
            return
        curated = silver.curate(
            bronze.add_derived_columns(
                Deliveries(pending_loads, rows_df).with_places().rows()
            )
        )
        store_with_star(curated, lake, periods, gather=False)
        kpi_table(lake).replace(_compute_kpis(lake, pending_loads, periods), periods)
        ledger.record(pending_loads, _REFRESHED)

    return with_audit_names(load_events).writeStream.foreachBatch(refresh_periods)


def _compute_kpis(lake: Lake, loads: DataFrame, periods: list[str]) -> DataFrame:
    """Aggregate KPIs from the star schema, unioning in ``loads`` so empty loads still get a row."""
    facts = lake.read(gold.FACT_TABLE_NAME, periods).select(
        PERIOD, "conteo_evento", "monto_total"
    )
    customers = lake.read("dim_cliente", periods).select(
        PERIOD, lit(1).alias("customer")
    )
    return (
        union_by_name([loads.select(PERIOD, LOAD_ID), facts, customers])
        .groupBy(PERIOD)
        .agg(
            F.max(LOAD_ID).alias("load_id"),
            sum_counts("conteo_evento").alias("bajas"),
            sum_counts("customer").alias("customers"),
            money_sum("monto_total").alias("monto_total"),
        )
        .withColumn("ticket_promedio", safe_divide("monto_total", "bajas"))
    )
