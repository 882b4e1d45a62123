"""Impute missing or unparseable commissions, which reports count as zero.

Commissions follow a tariff based on outcome, price plan and channel. The estimate is the median of
the request's tariff group, which is robust to misplaced decimal separators. Groups with too few
rows fall back to progressively coarser groupings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    percentile,
    percentile_approx,
    substring,
    when,
)

from dealerlake.columns import PERIOD, RECORD_HASH
from dealerlake.models.features import category
from dealerlake.storage.scratch import materialize

# Ordered from most to least predictive: coarser groupings drop columns from the end.
TARIFF_COLUMNS = ("estado", "plan_tarifa", "canal")
MIN_CELL_ROWS = 3

# Known amounts whose record hash starts with one of these are held out to measure the error.
HOLDOUT_DIGITS = ("0", "1")


def estimate_amounts(curated: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each row whose ``row_role`` is ``missing`` or ``holdout``."""
    role = (
        when(col("monto_total").isNull(), "missing")
        .when(substring(RECORD_HASH, 1, 1).isin(*HOLDOUT_DIGITS), "holdout")
        .otherwise("training")
    )
    output_cols = (PERIOD, RECORD_HASH, "row_role", "monto_total")
    requests = materialize(
        curated.withColumn("row_role", role).select(
            *output_cols, *map(category, TARIFF_COLUMNS)
        ),
        "requests",
    )
    is_training = col("row_role") == "training"
    medians = materialize(compute_tariff_medians(requests.where(is_training)), "tariff")

    estimated = requests.where(~is_training)
    median_cols = []
    for depth in range(len(TARIFF_COLUMNS), 0, -1):
        join_keys = list(TARIFF_COLUMNS[:depth])
        median_col = f"median_{depth}"
        eligible_medians = medians.where(
            (col("depth") == depth) & (col("rows") >= MIN_CELL_ROWS)
        )
        lookup = eligible_medians.select(*join_keys, col("median").alias(median_col))
        estimated = estimated.join(lookup, join_keys, "left")
        median_cols.append(median_col)
    global_stats = medians.where(col("depth") == 0).first()
    default_estimate = lit(global_stats["median"] if global_stats else 0.0)
    return estimated.select(
        *output_cols, coalesce(*median_cols, default_estimate).alias("estimate")
    )


def compute_tariff_medians(training: DataFrame) -> DataFrame:
    """Compute median amounts grouped by the first ``depth`` tariff columns, for each depth.

    Only the finest grain is computed from the rows; rollups are weighted medians of its medians.
    """
    base_medians = training.groupBy(*TARIFF_COLUMNS).agg(
        count("*").alias("rows"),
        percentile_approx(col("monto_total").cast("double"), 0.5).alias("median"),
    )
    return base_medians.rollup(*TARIFF_COLUMNS).agg(
        (len(TARIFF_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("rows").alias("rows"),
        percentile("median", 0.5, col("rows")).alias("median"),
    )
