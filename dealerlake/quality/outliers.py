"""Detect extreme commission outliers, such as amounts with a misplaced decimal separator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dealerlake.columns import DEALER, PERIOD, RECORD_HASH
from dealerlake.functions.text import label
from dealerlake.operators.groups import join_null_safe, with_running_sums
from dealerlake.storage.scratch import materialize

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3

_GROUP_KEYS = (PERIOD, "canal")


def compute_exact_quartiles(amounts: DataFrame) -> DataFrame:
    """Return the amounts at ranks ceil(n/4) and ceil(3n/4) for each period and channel.

    Uses the cumulative counts of a histogram, which no single task has to hold in full.
    """
    histogram = amounts.groupBy(*_GROUP_KEYS, "monto_total").count()
    cumulative_counts = with_running_sums(
        histogram, _GROUP_KEYS, ["monto_total"], reached="count"
    )

    def compute_quartile(quartile: int) -> Column:
        reaches_rank = col("reached") * 4 >= col("reached_total") * quartile
        return F.min(when(reaches_rank, col("monto_total"))).alias(f"q{quartile}")

    return cumulative_counts.groupBy(*_GROUP_KEYS).agg(
        compute_quartile(1), compute_quartile(3)
    )


def far_outliers(curated: DataFrame, iqr_multiplier: int = IQR_MULTIPLIER) -> DataFrame:
    """Return rows with amounts strictly outside the Tukey fences for their period and channel."""
    projected = curated.select(
        PERIOD, RECORD_HASH, label("canal").alias("canal"), DEALER, "monto_total"
    )
    amounts = materialize(projected, "amounts").dropna(subset="monto_total")
    quartiles = materialize(compute_exact_quartiles(amounts), "quartiles")
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * iqr_multiplier
    is_within_bounds = col("monto_total").between(q1 - margin, q3 + margin)
    return join_null_safe(amounts, quartiles, _GROUP_KEYS).where(~is_within_bounds)
