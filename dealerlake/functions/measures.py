"""Aggregates and ratios shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from dealerlake.columns import MONEY_TOTAL
from dealerlake.functions.text import as_column


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls. Return zero for an empty or all-null group."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_counts(counts: Column | str, condition: Column | None = None) -> Column:
    """Sum counts, optionally filtered by ``condition``. Return zero if there are none."""
    if condition is not None:
        counts = when(condition, as_column(counts))
    return coalesce(F.sum(counts), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage to two places, using decimal arithmetic for exact half-up rounding."""
    unrounded = try_divide(
        (as_column(numerator) * 100).cast("decimal(20,0)"), denominator
    )
    return F.round(unrounded, 2).cast("double")


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts, the smallest on ties.

    Unlike ``mode``, this keeps only one candidate per group in memory instead of every value.
    """
    value = as_column(value)
    candidate = struct((-col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]
