"""Per-period monitoring metrics: dealer quality flags, late requests and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, every, least, lit, when

from dealerlake.columns import DEALER, EVENT_DATE, PERIOD
from dealerlake.functions.measures import money_sum, safe_divide
from dealerlake.functions.text import blank_to_null, label, month_text
from dealerlake.operators.succession import align_with_previous_period
from dealerlake.storage.scratch import materialize, freeze_summary

DRIFT_COLUMNS = ("canal", "estado", "motivo", DEALER)


def dealer_scorecard(curated: DataFrame) -> DataFrame:
    """Count rows by quality score and by failed check for each dealer and period."""
    return curated.groupBy(PERIOD, blank_to_null(DEALER).alias(DEALER)).agg(
        count("*").alias("row_count"),
        *(
            count_if(col("dq_score") == score).alias(f"score_{score}")
            for score in range(4)
        ),
        count_if(~col("dq_tel_no_nulo")).alias("no_phone"),
        count_if(~col("dq_tel_len_9")).alias("not_nine_digits"),
        count_if(~col("dq_fecha_valida")).alias("no_date"),
        safe_divide(count_if("dq_key_ok"), count("*")).alias("key_ok_share"),
        avg("dq_score").alias("mean_score"),
    )


def event_timing(curated: DataFrame) -> DataFrame:
    """Summarize each period by event month, classified as late, on time, future or undated."""
    by_month = curated.groupBy(PERIOD, month_text(EVENT_DATE).alias("event_month")).agg(
        count("*").alias("events"), money_sum("monto_total").alias("monto_total")
    )
    month = col("event_month")
    period = col(PERIOD)
    timing = (
        when(month.isNull(), "undated")
        .when(month < period, "late")
        .when(month == period, "on_time")
        .otherwise("future")
    )
    share = safe_divide("events", F.sum("events").over(Window.partitionBy(PERIOD)))
    return by_month.select(
        PERIOD,
        "event_month",
        timing.alias("timing"),
        "events",
        "monto_total",
        share.alias("share"),
    )


def mix_drift(curated: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure each column's distribution drift from the previous period, on a scale of 0 to 1.

    The metric is the total variation distance: half the sum of absolute differences in share.
    """
    labels = curated.select(PERIOD, *(label(name).alias(name) for name in columns))
    unpivoted = labels.unpivot(PERIOD, list(columns), "column_name", "value")
    counts = materialize(
        unpivoted.groupBy(PERIOD, "column_name", "value").count(), "mix"
    )

    first_column = counts.where(col("column_name") == columns[0])
    totals = freeze_summary(
        first_column.groupBy(PERIOD).agg(F.sum("count").alias("period_rows"))
    )
    shares = counts.join(totals, PERIOD).withColumn(
        "share", safe_divide("count", "period_rows")
    )

    is_previous = col("carried")
    share = col("share")
    group_keys = (PERIOD, "previous_periodo", "column_name")
    return (
        align_with_previous_period(
            shares, sorted(row[PERIOD] for row in totals.collect())
        )
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(when(is_previous, -share).otherwise(share)).alias("shift"),
            every(~is_previous).alias("is_new"),
            every(is_previous).alias("is_lost"),
        )
        .groupBy(*group_keys)
        .agg(
            least(F.sum(F.abs("shift")) / 2, lit(1.0)).alias("distance"),
            count_if("is_new").alias("new_values"),
            count_if("is_lost").alias("lost_values"),
        )
    )
