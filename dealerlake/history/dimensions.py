"""Dimensions that span periods: one row per customer, and each dealer's name history."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from dealerlake.columns import DEALER, EVENT_DATE, PERIOD, PHONE
from dealerlake.functions.hashing import fingerprint
from dealerlake.functions.measures import most_frequent
from dealerlake.functions.text import is_non_empty
from dealerlake.storage.scratch import materialize
from dealerlake.storage.tables import PeriodTable, gathered

_CUSTOMER_ATTRIBUTES = ("cliente", "nombre_cliente")
_PROFILE_SCHEMA = "events bigint, cliente string, nombre_cliente string"
_CUSTOMER_SCHEMA = (
    f"telefono string, sk_cliente string, last_periodo string, {_PROFILE_SCHEMA}, "
    f"activity array<struct<{PERIOD} string, {_PROFILE_SCHEMA}>>, first_periodo string"
)


def _last_non_empty(col_name: str, order_col: str) -> Column:
    candidate = when(is_non_empty(col_name), struct(order_col, col_name))
    return F.max(candidate)[col_name].alias(col_name)


def aggregate_customer_activity(curated: DataFrame) -> DataFrame:
    """Return the request count and latest non-empty account code and name per phone and period."""
    return (
        curated.where(is_non_empty(PHONE))
        .groupBy(col(PHONE).alias("telefono"), PERIOD)
        .agg(
            count("*").alias("events"),
            *(_last_non_empty(name, EVENT_DATE) for name in _CUSTOMER_ATTRIBUTES),
        )
    )


def aggregate_customer_periods(activity: DataFrame) -> DataFrame:
    """Aggregate to one row per phone, collecting per-period values in the ``activity`` array."""
    return activity.groupBy("telefono").agg(
        fingerprint("telefono").alias("sk_cliente"),
        F.min(PERIOD).alias("first_periodo"),
        F.max(PERIOD).alias("last_periodo"),
        F.sum("events").alias("events"),
        *(_last_non_empty(name, PERIOD) for name in _CUSTOMER_ATTRIBUTES),
        sort_array(collect_list(struct(PERIOD, "events", *_CUSTOMER_ATTRIBUTES))).alias(
            "activity"
        ),
    )


def get_customer_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the customer dimension, partitioned by the period of each customer's first request."""
    return PeriodTable(spark, path, _CUSTOMER_SCHEMA, period_column="first_periodo")


def build_customers(customer_table: PeriodTable, curated: DataFrame) -> None:
    """Run a full refresh of the customer dimension."""
    customers = aggregate_customer_periods(aggregate_customer_activity(curated))
    customer_table.replace(gathered(customers, None, customer_table.period_column))


def merge_customers(
    customer_table: PeriodTable, curated: DataFrame, periods: Collection[str]
) -> None:
    """Upsert the curated rows of ``periods`` into the customer dimension.

    Existing activity for those periods is replaced, so the merge is idempotent and periods can be
    merged in any order or after a correction. Only the affected customers are re-aggregated, and
    only files containing changed customers are rewritten.
    """
    periods = list(periods)
    in_periods = col(PERIOD).isin(periods)
    incoming = materialize(
        aggregate_customer_activity(curated.where(in_periods)), "activity"
    )
    existing = customer_table.read().select("telefono", "activity")
    was_active = exists("activity", lambda entry: entry[PERIOD].isin(periods))
    incoming_phones = incoming.select("telefono", lit(True).alias("arrives")).distinct()
    affected = existing.join(incoming_phones, "telefono", "left").where(
        col("arrives") | was_active
    )
    affected = materialize(
        affected.select("telefono", col("activity").alias("before")), "known"
    )

    other_activity = affected.select("telefono", inline("before")).where(~in_periods)
    reaggregated = aggregate_customer_periods(other_activity.unionByName(incoming))
    joined = reaggregated.join(affected, "telefono", "full")
    changes = joined.where(~col("activity").eqNullSafe(col("before"))).drop("before")
    still_active = col("activity").isNotNull()
    customer_table.upsert(
        materialize(changes, "changes"), ["telefono"], None, keep=still_active
    )


def dealer_name_versions(curated: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension from each tax id's most frequent name per period.

    ``valid_to`` is the period in which the next version starts. The window functions process one
    row per tax id and period, so large dealers do not cause skew.
    """
    dealer_names = (
        curated.where(is_non_empty(DEALER) & is_non_empty("entidad"))
        .groupBy(DEALER, PERIOD, "entidad")
        .count()
        .groupBy(DEALER, PERIOD)
        .agg(most_frequent("entidad", "count").alias("entidad"))
    )
    dealer_window = Window.partitionBy(DEALER).orderBy(PERIOD)
    name_changed = ~col("entidad").eqNullSafe(lag("entidad").over(dealer_window))
    valid_to = lead(PERIOD).over(dealer_window)
    return (
        dealer_names.withColumn("renamed", name_changed)
        .where("renamed")
        .select(
            DEALER,
            row_number().over(dealer_window).alias("version_no"),
            "entidad",
            col(PERIOD).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
