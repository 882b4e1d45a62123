"""Deduplication audits: removed rows, tie-break conflicts and cross-period duplicates.

All three aggregate in stages, from records to requests, so that the placeholder phone number and
requests with missing keys do not cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from dealerlake.columns import (
    EVENT_DATE,
    EVENT_TIME,
    PLACEHOLDER_PHONE,
    MONEY_TOTAL,
    PERIOD,
    PHONE,
    RECORD_HASH,
    REQUEST_KEY,
)
from dealerlake.functions.measures import money_sum
from dealerlake.functions.text import is_non_empty
from dealerlake.layers import silver
from dealerlake.operators.ranking import keep_latest


def deduplication_losses(snapshot: DataFrame) -> DataFrame:
    """Report row counts and commission at each layer, by period and key class.

    Deduplication merges unrelated requests when the phone number is missing or the placeholder.
    A single scan aggregates to distinct records, then one row per raw phone, then one per request.
    """
    amount = col("monto_total")
    candidate_columns = (*silver.DEDUP_ORDER_COLUMNS, "monto_total")
    cleaned = silver.clean(snapshot.withColumn("_raw_phone", col("telf_cliente")))
    by_record = cleaned.groupBy(*REQUEST_KEY, "_raw_phone", *candidate_columns).count()
    by_raw_phone = by_record.groupBy(*REQUEST_KEY, "_raw_phone").agg(
        F.sum("count").alias("rows"),
        count("*").alias("records"),
        money_sum(amount * col("count")).alias("amount"),
        F.max(struct(*candidate_columns)).alias("kept"),
    )
    by_request = by_raw_phone.groupBy(*REQUEST_KEY).agg(
        *(F.sum(name).alias(name) for name in ("rows", "records", "amount")),
        count("*").alias("spellings"),
        F.max("kept")["monto_total"].alias("kept_amount"),
    )
    key_class = (
        when(~is_non_empty(PHONE), "no_phone")
        .when(col(PHONE) == PLACEHOLDER_PHONE, "filler")
        .when(col(EVENT_DATE).isNull(), "no_date")
        .otherwise("keyed")
    )
    snapshot_amount = money_sum("amount")
    curated_amount = money_sum("kept_amount")
    return by_request.groupBy(PERIOD, key_class.alias("key_class")).agg(
        F.sum("rows").alias("snapshot_rows"),
        F.sum("spellings").alias("current_rows"),
        count("*").alias("curated_rows"),
        (F.sum("rows") - F.sum("records")).alias("exact_repeats"),
        snapshot_amount.alias("snapshot_amount"),
        curated_amount.alias("curated_amount"),
        (snapshot_amount - curated_amount).cast(MONEY_TOTAL).alias("removed_amount"),
    )


def tie_conflicts(snapshot: DataFrame) -> DataFrame:
    """Find requests with records tied on the latest minute, where the hash decides the payout."""
    by_minute = (
        silver.clean(snapshot)
        .where("dq_key_ok")
        .select(*REQUEST_KEY, EVENT_TIME, RECORD_HASH, "monto_total")
        .distinct()
        .groupBy(*REQUEST_KEY, EVENT_TIME)
        .agg(
            count("*").alias("candidates"),
            F.max(RECORD_HASH).alias("kept_hash"),
            F.min("monto_total").alias("min_amount"),
            F.max("monto_total").alias("max_amount"),
        )
    )
    conflicts = keep_latest(by_minute, REQUEST_KEY, [EVENT_TIME]).where(
        col("candidates") > 1
    )
    return conflicts.select(
        PERIOD, *(name for name in by_minute.columns if name != PERIOD)
    )


def repeated_across_periods(curated: DataFrame) -> DataFrame:
    """Find requests duplicated across periods, and sum their commission after the first period."""
    first_amount = coalesce(min_by("monto_total", PERIOD), lit(0))
    return (
        curated.where(col("dq_key_ok") & (col(PHONE) != PLACEHOLDER_PHONE))
        .groupBy(PHONE, EVENT_DATE)
        .agg(
            count("*").alias("periods"),
            F.min(PERIOD).alias("first_periodo"),
            F.max(PERIOD).alias("last_periodo"),
            (money_sum("monto_total") - first_amount)
            .cast(MONEY_TOTAL)
            .alias("repeated_amount"),
            (F.min(RECORD_HASH) == F.max(RECORD_HASH)).alias("same_record"),
        )
        .where(col("periods") > 1)
    )
