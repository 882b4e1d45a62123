"""Skew-resistant group totals and running sums."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, xxhash64

from dealerlake.storage.scratch import materialize

# Salting distributes each group across at most this many tasks.
SALT_BUCKETS = 1024


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on shared key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions).drop(
        *right_keys.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Each aggregate is a pair such as ``(F.min, "file_id")``, whose function must also merge partial
    results: ``min``, ``max`` or ``sum``. Groups are salted by ``spread_by``. The window runs over
    partial aggregates only, and the results are joined back on key and salt. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    partial_totals = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return join_null_safe(salted, group_totals, [*keys, "_salt"]).drop("_salt")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **sums: Column | str,
) -> DataFrame:
    """Add running sums per group, ordered by ``order_by``, without sorting a group in one task.

    Each sum adds two columns: ``NAME`` up to and including the row, and ``NAME_total`` over the
    whole group. ``order_by`` must be unique within a group. Rows are range-partitioned, and each
    partition is offset by the sum of the preceding ones. The partitions are materialised because
    a retry could produce different range boundaries.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(range_partitioned, "slices")

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(value).over(running_window) + coalesce(f"_before_{name}", lit(0))
        for name, value in sums.items()
    }
    temp_cols = ["_slice", *(f"_before_{name}" for name in sums)]
    return (
        join_null_safe(materialized, offsets, [*keys, "_slice"])
        .withColumns(running_sums)
        .drop(*temp_cols)
    )
