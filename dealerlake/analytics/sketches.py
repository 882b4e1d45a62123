"""Approximate aggregations that shuffle bounded-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from dealerlake.columns import DEALER, MONEY, PERIOD, PHONE
from dealerlake.functions.text import blank_to_null, is_non_empty, label

# HyperLogLog with 2^14 registers: about 16 kB, and a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14

# A KLL sketch of this size has a maximum rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16384
PERCENTILES = (50, 90, 99)

KEY_COLUMNS = (PHONE, DEALER, "usuario")
MIN_FREQUENT_SHARE = 0.005

# Table-wide sketches are partially aggregated into this many groups before the final merge.
MERGE_GROUPS = 256


def build_customer_sketches(curated: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of phones per period and channel."""
    return (
        curated.where(is_non_empty(PHONE))
        .groupBy(PERIOD, label("canal").alias("canal"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(PHONE, CUSTOMER_SKETCH_BITS).alias("phones"),
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct phones by period and channel, including rollups, from sketches alone."""
    grains = lit(["period_channel", "period", "channel", "all"])
    rolled_up = sketches.cube(PERIOD, "canal").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("phones")).alias("customers"),
    )
    return rolled_up.select("grain", PERIOD, "canal", "events", "customers")


def amount_quantiles(
    curated: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate commission percentiles per period and channel.

    The KLL sketch stores integer cents, so each estimate is an amount present in the data.
    """
    cents = (col("monto_total") * 100).cast("bigint")
    sketches = curated.groupBy(PERIOD, label("canal").alias("canal")).agg(
        count("monto_total").alias("amounts"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("cents"),
    )
    estimates = {
        f"p{percentile}": kll_sketch_get_quantile_bigint("cents", lit(percentile / 100))
        for percentile in percentiles
    }
    percentile_cols = {
        name: (estimate.cast("decimal(18,0)") / 100).cast(MONEY)
        for name, estimate in estimates.items()
    }
    return sketches.where(col("amounts") > 0).withColumns(percentile_cols).drop("cents")


def find_frequent_keys(
    cleaned: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_share: float = MIN_FREQUENT_SHARE,
) -> DataFrame:
    """Find values in at least ``min_share`` of rows, using one scan and a frequent-items sketch.

    The sketch is sized to keep the frequency error below ``min_share / 4``, and the threshold is
    lowered by the same margin. This gives no false negatives and excludes values with a frequency
    below ``min_share / 2``.
    """
    max_items = round(15 / min_share)
    top_k = round(2 / min_share)
    keys = cleaned.select(*(blank_to_null(name).alias(name) for name in columns))
    partial_sketches = keys.groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS))).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_items})").alias(name)
            for name in columns
        ),
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items}), {top_k})"
            ).alias(name)
            for name in columns
        ),
    )
    return (
        merged.unpivot("total_rows", list(columns), "column_name", "candidates")
        .select(
            "column_name",
            inline("candidates").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .dropna(subset="key_value")
        .where(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
