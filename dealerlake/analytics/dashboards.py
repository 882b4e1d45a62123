"""Pre-aggregated tables for the dashboards."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, trunc, when

from dealerlake.columns import PERIOD, PHONE
from dealerlake.functions.measures import money_sum, safe_divide, sum_counts
from dealerlake.functions.text import is_non_empty, label

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Cube dimensions and the bit each sets in the ``rolled_up`` grouping ID when it is rolled up.
_CUBE_GROUPING_BITS = {PERIOD: 4, "canal": 2, "estado": 1}

# Target input rows per task. A task holds up to eight cube cells in memory for each row.
CUBE_ROWS_PER_TASK = 100_000


def totals_cube(
    curated: DataFrame,
    expected_rows: int | None = None,
    rows_per_task: int = CUBE_ROWS_PER_TASK,
) -> DataFrame:
    """Cube requests, exact distinct customers and commission by period, channel and outcome.

    Rolled-up dimensions are null, and ``rolled_up`` distinguishes subtotals from unknown values.
    ``cube`` with a distinct count would shuffle eight copies of each row. Repartitioning by phone
    first lets each task expand and aggregate its rows locally. Phone is not a skewed key, since
    Silver has one row per phone, day and period.

    Spark would size these partitions by their small input size rather than the expanded aggregation
    state, so the partition count is derived from the row count. Pass an estimate as
    ``expected_rows`` to skip the ``count()``.
    """
    row_count = curated.count() if expected_rows is None else expected_rows
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        curated.sparkSession.sparkContext.defaultParallelism,
    )
    label_cols = [label(name).alias(name) for name in ("canal", "estado")]
    grouping_id = col("rolled_up")
    dimension_cols = [
        when(grouping_id.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in _CUBE_GROUPING_BITS.items()
    ]
    phone_totals = (
        curated.select(PHONE, PERIOD, "monto_total", *label_cols)
        .repartition(num_partitions, PHONE)
        .withColumn(
            "rolled_up", explode(lit(list(range(2 ** len(_CUBE_GROUPING_BITS)))))
        )
        .groupBy(PHONE, grouping_id, *dimension_cols)
        .agg(count("*").alias("events"), F.sum("monto_total").alias("monto_total"))
    )
    cube = phone_totals.groupBy(grouping_id, *_CUBE_GROUPING_BITS).agg(
        F.sum("events").alias("events"),
        count_if(is_non_empty(PHONE)).alias("customers"),
        money_sum("monto_total").alias("monto_total"),
    )
    return cube.withColumn("ticket_promedio", safe_divide("monto_total", "events"))


def weekly_calendar(
    facts: DataFrame, date_dim: DataFrame, channel_dim: DataFrame
) -> DataFrame:
    """Count dated requests per ISO week and channel, pivoted to one column per weekday.

    Facts are pre-aggregated by day and channel before the dimension joins.
    """
    daily = (
        facts.groupBy(PERIOD, "sk_fecha", "sk_canal")
        .agg(count("*").alias("bajas"), F.sum("monto_total").alias("monto_total"))
        .join(date_dim, ["sk_fecha", PERIOD])
        .join(channel_dim, ["sk_canal", PERIOD], "left")
    )
    weekday = col("dia_semana")
    return daily.groupBy(
        trunc("fecha", "week").alias("week_start"), "semana_anio", "canal"
    ).agg(
        *(
            sum_counts("bajas", weekday == day).alias(f"n_{day.lower()}")
            for day in WEEKDAYS
        ),
        sum_counts("bajas").alias("bajas"),
        money_sum("monto_total").alias("monto_total"),
    )
