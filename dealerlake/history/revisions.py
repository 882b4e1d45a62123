"""Track how re-deliveries change records, facts and dealer commissions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    unhex,
    when,
)

from dealerlake.columns import DEALER, LOAD_ID, MONEY_TOTAL, PERIOD, RECORD_HASH
from dealerlake.functions.measures import money_sum
from dealerlake.functions.text import blank_to_null
from dealerlake.layers import bronze, gold, silver
from dealerlake.operators.succession import carry_forward
from dealerlake.sources.deliveries import NEXT_LOAD, PREVIOUS_LOAD, Deliveries


def curated_as_of(deliveries: Deliveries, as_of: datetime) -> DataFrame:
    """Reconstruct Silver at ``as_of``, reading only the loads that were active at that time."""
    return silver.curate(
        bronze.add_derived_columns(deliveries.received_by(as_of).newest().rows())
    )


def audit_loads(deliveries: Deliveries) -> DataFrame:
    """Count each load's rows, and the rows added and removed since the previous load.

    Records are compared by hash, counting duplicates. A load with no changes is flagged as a repeat.
    """
    linked_deliveries = deliveries.with_neighbours()
    records = bronze.add_derived_columns(linked_deliveries.rows())
    hashes = records.select(LOAD_ID, NEXT_LOAD, unhex(RECORD_HASH).alias("record"))
    is_previous = col("carried")
    current_count = col("copies")
    previous_count = col("copies_before")
    changes = (
        carry_forward(hashes, LOAD_ID, NEXT_LOAD)
        .groupBy("record", LOAD_ID)
        .agg(
            count_if(~is_previous).alias("copies"),
            count_if(is_previous).alias("copies_before"),
        )
        .groupBy(LOAD_ID)
        .agg(
            F.sum(current_count).alias("row_count"),
            count_if(current_count > 0).alias("distinct_records"),
            F.sum(greatest(current_count - previous_count, lit(0))).alias("added_rows"),
            F.sum(greatest(previous_count - current_count, lit(0))).alias(
                "removed_rows"
            ),
        )
    )
    count_cols = [name for name in changes.columns if name != LOAD_ID]
    is_unchanged = (col("added_rows") == 0) & (col("removed_rows") == 0)
    return (
        linked_deliveries.loads.join(changes, LOAD_ID, "left")
        .fillna(0, count_cols)
        .select(
            col(LOAD_ID).alias("load_id"),
            PERIOD,
            col(PREVIOUS_LOAD).alias("previous_load_id"),
            *count_cols,
            (col(PREVIOUS_LOAD).isNotNull() & is_unchanged).alias("is_repeat"),
        )
    )


def compute_fact_changes(deliveries: Deliveries) -> DataFrame:
    """Return the inserts, updates and deletes that each re-delivery causes in its period's facts.

    Periods that were delivered only once are not read.
    """
    redelivered = deliveries.with_neighbours().where(
        coalesce(PREVIOUS_LOAD, NEXT_LOAD).isNotNull()
    )
    curated = silver.curate(
        bronze.add_derived_columns(redelivered.rows()), within=[LOAD_ID]
    )
    facts = gold.build_fact_table(curated, LOAD_ID, PREVIOUS_LOAD, NEXT_LOAD)

    is_previous = col("carried")
    version = struct(RECORD_HASH, "fact_id", "monto_total")
    version_pairs = (
        carry_forward(facts, LOAD_ID, NEXT_LOAD)
        .where(is_previous | col(PREVIOUS_LOAD).isNotNull())
        .groupBy("telefono", "fecha", LOAD_ID, PERIOD)
        .agg(
            F.max(when(is_previous, version)).alias("old"),
            F.max(when(~is_previous, version)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return version_pairs.where(~old[RECORD_HASH].eqNullSafe(new[RECORD_HASH])).select(
        col(LOAD_ID).alias("load_id"),
        PERIOD,
        "telefono",
        "fecha",
        change_type.alias("change_type"),
        old["fact_id"].alias("old_fact_id"),
        new["fact_id"].alias("new_fact_id"),
        old["monto_total"].alias("old_monto_total"),
        new["monto_total"].alias("new_monto_total"),
    )


def compute_dealer_restatements(deliveries: Deliveries) -> DataFrame:
    """Find dealers whose request count or commission changed from a period's first to last load."""
    is_first = col(PREVIOUS_LOAD).isNull()
    is_last = col(NEXT_LOAD).isNull()
    first_and_last = deliveries.with_neighbours().where(is_first != is_last)
    amount = col("monto_total")
    totals = (
        silver.curate(
            bronze.add_derived_columns(first_and_last.rows()), within=[LOAD_ID]
        )
        .groupBy(PERIOD, blank_to_null(DEALER).alias(DEALER))
        .agg(
            count_if(is_first).alias("events_first"),
            count_if(is_last).alias("events_last"),
            money_sum(when(is_first, amount)).alias("amount_first"),
            money_sum(when(is_last, amount)).alias("amount_last"),
        )
    )
    adjustment = (col("amount_last") - col("amount_first")).cast(MONEY_TOTAL)
    is_restated = (col("events_first") != col("events_last")) | (adjustment != 0)
    return totals.where(is_restated).withColumn("adjustment", adjustment)
