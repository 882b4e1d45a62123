"""Star schema checks: referential integrity and sampling for manual audit."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit

from dealerlake.columns import PERIOD, RECORD_HASH, SOURCE_FILE
from dealerlake.functions.hashing import fingerprint
from dealerlake.functions.measures import safe_divide, sum_counts
from dealerlake.layers import gold
from dealerlake.operators.ranking import top_per_group

SAMPLE_SALT = "audit"
SAMPLE_SIZE = 25
SAMPLE_COLUMNS = (
    PERIOD,
    "sk_canal",
    "fact_id",
    RECORD_HASH,
    SOURCE_FILE,
    "monto_total",
)


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan facts, duplicate keys and unused dimension rows for each period with facts.

    Fact and dimension keys are unioned and counted in one aggregation. This avoids four skewed
    joins, whose hot keys would each account for a large share of the facts.
    """
    keys = list(gold.DIMENSION_KEYS.values())
    fact_keys = tables[gold.FACT_TABLE_NAME].unpivot(
        PERIOD, ["fact_id", *keys], "kind", "key"
    )
    dim_keys = [
        tables[name].select(PERIOD, lit(key), key, lit(True))
        for name, key in gold.DIMENSION_KEYS.items()
    ]
    is_dim_row = col("is_member")
    key_counts = (
        reduce(DataFrame.union, dim_keys, fact_keys.withColumn("is_member", lit(False)))
        .groupBy("key", "kind", PERIOD)
        .agg(count_if(~is_dim_row).alias("uses"), count_if(is_dim_row).alias("members"))
    )
    key_name = col("kind")
    fact_count = col("uses")
    dim_count = col("members")
    orphan_counts = (
        sum_counts(fact_count, (key_name == key) & (dim_count == 0)).alias(
            key.replace("sk_", "orphan_")
        )
        for key in keys
    )
    checks = key_counts.groupBy(PERIOD).agg(
        sum_counts(fact_count, key_name == "fact_id").alias("facts"),
        sum_counts(fact_count - 1, key_name == "fact_id").alias("repeated_fact_ids"),
        *orphan_counts,
        sum_counts(dim_count - 1, dim_count > 0).alias("repeated_dim_keys"),
        sum_counts(dim_count, fact_count == 0).alias("unused_dim_rows"),
    )
    return checks.where(col("facts") > 0)


def stratified_sample(
    facts: DataFrame, salt: str = SAMPLE_SALT, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample up to ``size`` facts per period and channel, each with its sampling weight.

    Rows are ranked by a salted hash of the record, so sampling is deterministic and a larger
    sample is a superset of a smaller one.
    """
    stratum_keys = [PERIOD, "sk_canal"]
    hashed = facts.select(
        *SAMPLE_COLUMNS, fingerprint(lit(salt), RECORD_HASH).alias("draw")
    )
    stratum_sizes = facts.groupBy(*stratum_keys).agg(count("*").alias("group_size"))
    return (
        top_per_group(hashed, stratum_keys, ["draw"], size, "draw_no")
        .join(stratum_sizes, stratum_keys)
        .select(
            *stratum_keys,
            "draw_no",
            *SAMPLE_COLUMNS[len(stratum_keys) :],
            "group_size",
            safe_divide("group_size", least("group_size", lit(size))).alias("weight"),
        )
    )
