"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from dealerlake.analytics import linking
from dealerlake.layers import gold, views
from dealerlake.marts import queries as marts
from dealerlake.plans import queries as plans
from dealerlake.session import session_settings
from dealerlake.sources.inputs import SCHEMAS
from dealerlake.storage.scratch import materialize
from dealerlake.streaming import matching
from tests.support import day, final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the initial plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_silver_applies_partial_window_limit_before_single_shuffle(spark, sample_dir):
    plan = final_plan(views.read_curated(spark, sample_dir, "2025-03"))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Python" not in plan


def test_single_period_query_pushes_down_load_filter_and_prunes_columns(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(marts.mart_top_customers(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(load_id,", plan)
    assert "ReadSchema: struct<load_id:bigint,telf_cliente:string,fecha:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_fact_table_needs_no_shuffle(spark, sample_dir):
    curated_df = materialize(
        views.read_curated(spark, sample_dir, "2025-03"), "curated"
    )
    assert count_shuffles(final_plan(gold.build_fact_table(curated_df))) == 0


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower skew thresholds so small data is planned like large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


def test_duplicate_check_hashes_rows_once(spark, sample_dir):
    plan = (
        marts.mart_duplicate_check(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (plan.toString().count("sha2("), plan.toString().count("FileScan")) == (1, 2)


@pytest.mark.parametrize("job", [plans.silver_curate, plans.gold_star_build])
def test_writes_one_file_per_period_with_many_shuffle_partitions(
    spark, sample_dir, job
):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert len(job(spark, sample_dir).inputFiles()) == 12


def test_large_period_is_written_by_multiple_tasks(as_if_large, sample_dir):
    files = plans.claims_curate(as_if_large, sample_dir).inputFiles()
    assert sum("2025-03" in path for path in files) >= 4


def test_matching_spreads_skewed_time_bucket_across_tasks(as_if_large):
    records_df = as_if_large.range(600).select(
        when(col("id") < 200, "claim").otherwise("report").alias("side"),
        col("id").cast("string").alias("_record_hash"),
        lit("900000000").alias("telefono_cliente"),
        lit(day(1)).alias("ts_evento"),
        lit(1).alias("total"),
        (col("id") % 2 == 0).alias("is_new"),
    )
    pairs_df = matching.find_new_matches(
        records_df, 120, lambda df: df, lane_records=50
    )
    task_counts = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(task_counts) == pairs_df.distinct().count() == 200 * 400 - 100 * 200
    assert max(task_counts) < sum(task_counts) / 3


def test_linking_spreads_skewed_account_across_tasks(as_if_large):
    row_id = col("id")
    curated_df = as_if_large.range(30_000).select(
        (row_id + 900_000_000).cast("string").alias("telefono_cliente"),
        when(row_id < 25_000, "SHARED")
        .otherwise(row_id.cast("string"))
        .alias("cliente"),
    )
    linked_df = linking.link_customers(curated_df).withColumn(
        "task", spark_partition_id()
    )
    task_counts = dict(
        linked_df.where("phones = 25000").groupBy("task").count().collect()
    )
    assert sum(task_counts.values()) == 25_000
    assert max(task_counts.values()) < 5_000


def test_non_broadcast_lookup_uses_skew_join(as_if_large):
    join_key = when(col("id") % 3 > 0, -1).otherwise(col("id"))
    df = as_if_large.range(60_000, numPartitions=8).withColumn("key", join_key)
    totals_df = materialize(df.groupBy("key").count(), "totals")
    assert "skew=true" in final_plan(df.join(totals_df, "key", "left"))
