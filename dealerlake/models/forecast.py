"""Forecast each active dealer's daily requests for the coming month.

A forecast is the dealer's level times a weekday weight. Most dealers have too little volume to
show weekly seasonality, so the weights are pooled. The level averages two estimates: the dealer's
long-run share of requests applied to the recent total, which is robust to campaigns, and its own
recent mean, which adapts to new or growing dealers.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    get,
    last_day,
    lit,
    sequence,
)

from dealerlake.columns import DEALER, EVENT_DATE
from dealerlake.functions.measures import sum_counts
from dealerlake.functions.text import is_non_empty
from dealerlake.periods import validate_period
from dealerlake.storage.scratch import materialize

FORECAST_MONTH = "2025-06"

RECENT_DAYS = 28
HALF_LIFE_DAYS = 56


def forecast_daily_requests(
    curated: DataFrame, month: str = FORECAST_MONTH
) -> DataFrame:
    """Forecast each day of ``month`` using only data before it, and include the ``actual`` count.

    A dealer is active if it had a request in the preceding four weeks; ``baseline`` is its daily
    mean over those weeks.
    """
    month_start = date.fromisoformat(f"{validate_period(month)}-01")
    requests = curated.where(is_non_empty(DEALER)).select(
        DEALER, col(EVENT_DATE).alias("fecha")
    )
    daily_counts = materialize(
        requests.groupBy(DEALER, "fecha").agg(count("*").alias("actual")), "days"
    )

    history = daily_counts.where(col("fecha") < month_start)
    age_days = date_diff(lit(month_start), "fecha")
    volume_aggs = (
        (sum_counts("actual", age_days <= RECENT_DAYS) / RECENT_DAYS).alias("baseline"),
        F.sum(
            col("actual") * F.pow(0.5, ceil(age_days / 7) * 7 / HALF_LIFE_DAYS)
        ).alias("faded"),
    )
    weekday_stats = (
        history.groupBy(F.weekday("fecha").alias("weekday")).agg(*volume_aggs).collect()
    )
    recent_total = sum(row["baseline"] for row in weekday_stats)
    decayed_counts = {row["weekday"]: row["faded"] for row in weekday_stats}
    # Add-one smoothing keeps the weekday weights stable when history is sparse.
    smoothed = [decayed_counts.get(weekday, 0.0) + 1 for weekday in range(7)]
    weights = lit([7 * volume / sum(smoothed) for volume in smoothed])

    level = (col("baseline") + col("faded") / sum(smoothed) * recent_total) / 2
    month_days = sequence(lit(month_start), last_day(lit(month_start)))
    return (
        history.groupBy(DEALER)
        .agg(*volume_aggs)
        .where(col("baseline") > 0)
        .withColumn("fecha", explode(month_days))
        .join(
            daily_counts.where(col("fecha") >= month_start), [DEALER, "fecha"], "left"
        )
        .select(
            DEALER,
            "fecha",
            coalesce("actual", lit(0)).alias("actual"),
            "baseline",
            (level * get(weights, F.weekday("fecha"))).alias("forecast"),
        )
    )
