"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark optimises a small row number limit into a window group limit that runs before the shuffle.
    Each task then shuffles at most ``limit`` rows per key, so skewed keys cost no more than others.
    For limits above Spark's threshold, rows are first ranked within each partition instead.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df.withColumn("_task", spark_partition_id()), *keys, "_task")
        df = df.drop("_task", rank_col)
    return take_top_n(df, *keys)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys are treated as equal."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to ``recency_cols``. Nulls count as oldest."""
    return keep_first(df, keys, [desc_nulls_last(name) for name in recency_cols])
