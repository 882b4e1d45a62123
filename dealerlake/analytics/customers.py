"""Repeat-customer analytics: churn after retention, request sessionization and cohorts.

Silver has one row per phone, day and period, which bounds the size of each per-phone window.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    lag,
    lit,
    max_by,
    size,
    struct,
    unix_date,
    upper,
    when,
)

from dealerlake.columns import CANCELLED, DEALER, EVENT_DATE, PERIOD, PHONE, RETAINED
from dealerlake.functions.measures import money_sum, safe_divide
from dealerlake.functions.text import blank_to_null, is_non_empty, is_valid_phone

# A retention's commission is clawed back if the phone line is cancelled within this many days.
CLAWBACK_DAYS = 90

# A gap of more than this many days between a phone's requests starts a new case.
CASE_GAP_DAYS = 30


def relapses(curated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each retention with the phone's next cancellation on a later day, in any period.

    A window in descending date order finds the cancellation in one pass, avoiding a self-join.
    """
    outcome = upper("estado")
    decided_requests = curated.where(
        is_valid_phone(PHONE)
        & col(EVENT_DATE).isNotNull()
        & outcome.isin(CANCELLED, RETAINED)
    )
    date_desc_window = Window.partitionBy(PHONE).orderBy(unix_date(EVENT_DATE).desc())
    later_days_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    cancelled_on = F.min(when(outcome == CANCELLED, col(EVENT_DATE))).over(
        later_days_window
    )
    return (
        decided_requests.withColumn("cancelled_on", cancelled_on)
        .where(outcome == RETAINED)
        .select(
            PERIOD,
            PHONE,
            EVENT_DATE,
            DEALER,
            "monto_total",
            *extra_cols,
            "cancelled_on"
        )
        .withColumn("days_kept", date_diff("cancelled_on", EVENT_DATE))
    )


def cohorts(curated: DataFrame) -> DataFrame:
    """Count customers requesting cancellation per cohort (first period seen) and period."""
    activity = (
        curated.where(is_valid_phone(PHONE))
        .select(
            PHONE, PERIOD, F.min(PERIOD).over(Window.partitionBy(PHONE)).alias("cohort")
        )
        .groupBy("cohort", PERIOD)
        .agg(count_distinct(PHONE).alias("customers"), count("*").alias("events"))
    )
    # Every phone appears in its cohort's first period, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return activity.withColumns(
        {"cohort_size": cohort_size, "share": safe_divide("customers", cohort_size)}
    )


def compute_clawbacks(
    curated: DataFrame, as_of: date, days: int = CLAWBACK_DAYS
) -> DataFrame:
    """Sum the commission on retentions cancelled within ``days``, per dealer and period.

    ``too_recent`` counts the remaining retentions that are less than ``days`` old on ``as_of``, the
    last reported date.
    """
    is_early_cancellation = coalesce(col("days_kept") <= days, lit(False))
    is_recent = date_diff(lit(as_of.isoformat()), EVENT_DATE) < days
    return (
        relapses(curated)
        .groupBy(PERIOD, blank_to_null(DEALER).alias(DEALER))
        .agg(
            count("*").alias("retentions"),
            count_if(is_early_cancellation).alias("early_cancellations"),
            count_if(is_recent & ~is_early_cancellation).alias("too_recent"),
            money_sum("monto_total").alias("paid_amount"),
            money_sum(when(is_early_cancellation, col("monto_total"))).alias(
                "clawback_amount"
            ),
        )
    )


def cases(curated: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Sessionize each phone's requests into cases, with contact counts and total commission.

    A case ends only after a gap of more than ``gap_days``, regardless of outcome. ``outcome`` is
    the latest non-empty status. The window and the aggregation share one shuffle.
    """
    phone_window = Window.partitionBy(PHONE).orderBy(EVENT_DATE, PERIOD)
    is_same_case = date_diff(EVENT_DATE, lag(EVENT_DATE).over(phone_window)) <= gap_days
    status_sort_key = when(is_non_empty("estado"), struct(EVENT_DATE, PERIOD))
    return (
        curated.where(is_valid_phone(PHONE) & col(EVENT_DATE).isNotNull())
        .withColumn("opening", when(is_same_case, None).otherwise(col(EVENT_DATE)))
        .withColumn("opened_on", F.max("opening").over(phone_window))
        .groupBy(PHONE, "opened_on")
        .agg(
            F.max(EVENT_DATE).alias("last_contact_on"),
            count("*").alias("events"),
            size(collect_set(EVENT_DATE)).cast("bigint").alias("contact_days"),
            size(collect_set(blank_to_null(DEALER))).cast("bigint").alias("dealers"),
            count_if(upper("estado") == RETAINED).alias("retentions"),
            upper(max_by("estado", status_sort_key)).alias("outcome"),
            money_sum("monto_total").alias("monto_total"),
        )
    )
