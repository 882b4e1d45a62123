"""Profile the content and validity of raw string columns.

Values are counted before they are inspected, so expensive expressions run once per distinct value,
and a skewed value that covers a third of the rows becomes a single row after the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from dealerlake.columns import AMOUNTS, PERIOD, PHONE_DIGITS, quoted, get_source_columns
from dealerlake.functions.measures import money_sum, most_frequent, sum_counts
from dealerlake.functions.parsing import parse_amount
from dealerlake.functions.text import is_non_empty, national_number, shape


def column_profile(snapshot: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length per column and period."""
    value = col("value")
    trimmed = trim(value)
    return (
        snapshot.unpivot(
            PERIOD, list(map(quoted, get_source_columns(snapshot))), "name", "value"
        )
        .groupBy(PERIOD, "name", "value")
        .count()
        .groupBy(PERIOD, "name")
        .agg(
            sum_counts("count").alias("row_count"),
            sum_counts("count", value.isNull()).alias("null_count"),
            sum_counts("count", trimmed == "").alias("blank_count"),
            sum_counts("count", (trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
        .withColumn("name", lower("name"))
        .withColumnRenamed("name", "column_name")
    )


def amount_losses(snapshot: DataFrame) -> DataFrame:
    """Count missing, parsed and rejected values per amount column and period.

    Reports treat missing and rejected values as zero. ``top_rejected`` is the most frequent
    rejected value, and so the one to fix first.
    """
    amount_columns = [
        name.lower() for name in snapshot.columns if name.lower() in AMOUNTS
    ]
    value_counts = (
        snapshot.unpivot(PERIOD, amount_columns, "column_name", "text")
        .groupBy(PERIOD, "column_name", trim("text").alias("text"))
        .count()
        .withColumn("number", parse_amount("text"))
    )
    parsed_amount = col("number")
    is_rejected = is_non_empty("text") & parsed_amount.isNull()
    return value_counts.groupBy(PERIOD, "column_name").agg(
        sum_counts("count", ~is_non_empty("text")).alias("missing"),
        sum_counts("count", parsed_amount.isNotNull()).alias("parsed"),
        sum_counts("count", is_rejected).alias("rejected"),
        money_sum(parsed_amount * col("count")).alias("amount"),
        most_frequent(when(is_rejected, col("text")), "count").alias("top_rejected"),
    )


def key_formats(snapshot: DataFrame) -> DataFrame:
    """Count total and valid rows for each raw phone, date and time format."""
    validity_checks = {
        "telf_cliente": length(national_number("telf_cliente")) == PHONE_DIGITS,
        "fecha": col("_fecha_evt").isNotNull(),
        "hora": col("_hora_evt").isNotNull(),
    }
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("value"),
            is_valid.alias("usable"),
        )
        for name, is_valid in validity_checks.items()
    ]
    return (
        snapshot.select(inline(array(*column_structs)))
        .groupBy("column_name", "value", "usable")
        .count()
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(
            sum_counts("count").alias("row_count"),
            sum_counts("count", col("usable")).alias("usable_rows"),
            F.min("value").alias("example"),
        )
    )
