"""Compare each load or period with the previous one using an aggregation instead of a self-join.

Each row is emitted twice: under its own step, and flagged ``carried`` under the next. A single
aggregation can then compare both sides of each key, like a null-safe full outer join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
)

from dealerlake.columns import PERIOD


def carry_forward(df: DataFrame, step_col: str, next_step: Column | str) -> DataFrame:
    """Return each row plus a copy flagged ``carried``, with ``step_col`` set to ``next_step``."""
    exploded_steps = posexplode(array(step_col, next_step)).alias("_distance", "_step")
    return (
        df.select("*", exploded_steps)
        .where(col("_step").isNotNull())
        .withColumns({step_col: col("_step"), "carried": col("_distance") == 1})
        .drop("_distance", "_step")
    )


def align_with_previous_period(df: DataFrame, periods: list[str]) -> DataFrame:
    """Copy rows into the next of the ordered ``periods`` and add ``previous_periodo``.

    The first period is excluded because it has no previous period to compare with.
    """
    previous_periods = lit(periods[:-1]).cast("array<string>")
    next_periods = lit(periods[1:]).cast("array<string>")
    next_period = try_element_at(
        map_from_arrays(previous_periods, next_periods), PERIOD
    )
    previous_period = try_element_at(
        map_from_arrays(next_periods, previous_periods), PERIOD
    )
    aligned = carry_forward(df, PERIOD, next_period).withColumn(
        "previous_periodo", previous_period
    )
    return aligned.where(col("previous_periodo").isNotNull())
