"""Shared helpers for normalising document DataFrames and attaching operator results."""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from dealerlake.columns import quoted
from dealerlake.operators.ranking import keep_first


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text, substituting the replacement character for invalid UTF-8 bytes."""
    return make_valid_utf8(text_or_empty()).alias("text")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id. Null text becomes empty."""
    valid_df = documents.where(col("doc_id").isNotNull())
    return valid_df.select(col("doc_id").cast("long"), text_or_empty())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that compare documents and reference them by id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts highest is kept.
    The ids are checked first, so text is shuffled only if duplicates exist.
    """
    valid_df = documents.where(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return valid_df
    packed_df = valid_df.select("doc_id", "text", struct("*").alias("row"))
    order_by = [desc_nulls_last("text"), to_json("row")]
    return keep_first(packed_df, ["doc_id"], order_by).select("row.*")


def with_results(documents: DataFrame, df: DataFrame, **results: Column) -> DataFrame:
    """Select the original ``documents`` columns and the ``results`` columns from ``df``.

    A result replaces the input column of the same name; the remaining results are appended.
    """
    columns = [
        results.pop(name.lower(), documents[quoted(name)]).alias(name)
        for name in documents.columns
    ]
    return df.select(
        *columns, *(result.alias(name) for name, result in results.items())
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model along with its code. Each Python worker loads it once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return the number of tasks needed to keep each within ``work_per_task``.

    The result is at least ``spark.sql.shuffle.partitions``.
    """
    return max(
        math.ceil(total_work / work_per_task),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
