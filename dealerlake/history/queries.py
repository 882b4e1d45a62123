"""Entry points that run the delivery history jobs on the raw tables in a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealerlake.columns import (
    DEALER,
    EVENT_DATE,
    EVENT_TIME,
    LOAD_ID,
    PERIOD,
    PHONE,
    RECORD_HASH,
)
from dealerlake.history import compaction, dimensions, lineage, revisions, upsert
from dealerlake.layers import bronze, silver, views
from dealerlake.periods import DEFAULT_PERIOD
from dealerlake.plans.lake import HISTORY, create_scratch_lake
from dealerlake.sources.deliveries import NEXT_LOAD, PREVIOUS_LOAD, read_deliveries
from dealerlake.storage.scratch import create_scratch_dir

AUDIT_TIMESTAMP = datetime(2025, 4, 10, tzinfo=UTC)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the previous one: count added and removed rows, flag repeats."""
    return revisions.audit_loads(read_deliveries(spark, data_dir))


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Reconstruct Silver as of a timestamp, including each row's source load id."""
    curated = revisions.curated_as_of(read_deliveries(spark, data_dir), as_of)
    value_cols = (EVENT_TIME, "monto_total", DEALER, "estado", RECORD_HASH)
    return curated.select(
        PERIOD, PHONE, EVENT_DATE, *value_cols, col(LOAD_ID).alias("load_id")
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append first, intermediate and final loads in separate batches, then compact and audit."""
    deliveries = read_deliveries(spark, data_dir).with_neighbours()
    history = create_scratch_lake(spark).table(HISTORY)
    is_first = col(PREVIOUS_LOAD).isNull()
    is_last = col(NEXT_LOAD).isNull()
    for batch_filter in (is_first, ~is_first & ~is_last, ~is_first & is_last):
        batch = deliveries.where(batch_filter).rows().drop(PREVIOUS_LOAD, NEXT_LOAD)
        history.append(bronze.add_derived_columns(batch))
    file_counts = compaction.compact(history)
    return compaction.audit_figures(history.read()).join(file_counts, PERIOD)


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fact to its raw values and to the first delivery that contained its record."""
    traced_facts = lineage.trace_facts(
        views.facts(spark, data_dir), views.history(spark, data_dir)
    )
    return traced_facts.drop("first_load_id")


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each period's first load, then upsert the later loads by key."""
    deliveries = read_deliveries(spark, data_dir)
    base = create_scratch_dir(spark, "upsert")
    upsert.merge_deliveries(deliveries.oldest(), base)
    return upsert.merge_deliveries(deliveries, base)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts, updates and deletes that each re-delivery causes in the fact table."""
    return revisions.compute_fact_changes(read_deliveries(spark, data_dir))


def entity_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how re-deliveries changed each dealer's commission."""
    return revisions.compute_dealer_restatements(read_deliveries(spark, data_dir))


def customer_dimension_merge(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Build the customer dimension from all other periods, then merge ``period`` into it."""
    customer_table = dimensions.get_customer_table(
        spark, f"{create_scratch_dir(spark, 'dimension')}/customers"
    )
    other_deliveries = (
        read_deliveries(spark, data_dir).where(col(PERIOD) != period).newest()
    )
    dimensions.build_customers(
        customer_table,
        silver.curate(bronze.add_derived_columns(other_deliveries.rows())),
    )
    dimensions.merge_customers(
        customer_table, views.read_curated(spark, data_dir, period), [period]
    )
    activity_cols = ("first_periodo", "last_periodo", "events")
    return customer_table.read().select(
        "telefono", "sk_cliente", *activity_cols, "cliente", "nombre_cliente"
    )


def entity_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tax id's names with their validity periods."""
    return dimensions.dealer_name_versions(views.read_curated(spark, data_dir))
