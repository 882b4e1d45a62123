"""Filtering stored rows by row position gives the same result as a shuffle-based selection."""

import pytest
from pyspark.sql.functions import col

from dealerlake.layers import bronze, silver, views
from dealerlake.operators.places import (
    MAX_BROADCAST_BLOCKS,
    deduplicate_by_position,
    has_row_position,
    with_row_position,
    filter_by_positions,
)
from dealerlake.operators.ranking import keep_latest
from dealerlake.session import session_settings
from dealerlake.storage.scratch import materialize
from tests.support import assert_same_table, final_plan, make_df, collect_sorted


@pytest.mark.parametrize("max_blocks", [0, MAX_BROADCAST_BLOCKS])
def test_filters_by_position_across_files_splits_and_blocks(
    spark, tmp_path, max_blocks
):
    path = str(tmp_path / "numbers")
    numbers = spark.range(20_000, numPartitions=2).withColumn("folder", col("id") % 2)
    numbers.write.option("parquet.block.size", 4096).partitionBy("folder").parquet(path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = with_row_position(spark.read.parquet(path).where("id >= 3000"))
        filtered_df = filter_by_positions(df, df.where("id % 7 < 3"), max_blocks)
        assert collect_sorted(filtered_df) == [
            (n, n % 2) for n in range(3000, 20_000) if n % 7 < 3
        ]
        assert ("BroadcastHashJoin" in final_plan(filtered_df)) == bool(max_blocks)


@pytest.mark.parametrize("max_blocks", [0, MAX_BROADCAST_BLOCKS])
def test_deduplication_keeps_one_row_per_key_despite_hash_collisions(spark, max_blocks):
    # Spark's hash functions skip nulls, so the first two keys collide.
    keys = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        (None, None),
        (None, None),
        *[("b", "b")] * 3,
    ]
    keys_df = make_df(
        spark, "id int, x string, y string", [(n, *k) for n, k in enumerate(keys)]
    )
    df = with_row_position(materialize(keys_df, "keys"))
    deduplicated_df = deduplicate_by_position(
        df,
        ["x", "y"],
        lambda candidates: keep_latest(candidates, ["x", "y"], ["id"]),
        max_blocks,
    )
    assert collect_sorted(deduplicated_df) == [(n, *keys[n]) for n in (0, 1, 2, 4, 7)]


@pytest.mark.parametrize(
    ("view", "choose"),
    [(views.snapshot, bronze.current_rows), (views.history, silver.curate)],
)
def test_position_dedup_matches_shuffle_on_ties_nulls_and_duplicates(
    spark, awkward_dir, view, choose
):
    # When two loads ingest a record at the same timestamp, either load ID may be kept.
    df = view(spark, awkward_dir).drop("_load_id")
    stored_df = materialize(df.union(df).repartition(3), "bronze")
    assert has_row_position(with_row_position(stored_df))
    assert_same_table(
        choose(with_row_position(stored_df)).toArrow(), choose(stored_df).toArrow()
    )


def test_row_position_requires_parquet_source(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("1\n2\n")
    assert not has_row_position(with_row_position(spark.read.csv(str(tmp_path))))
    assert not has_row_position(with_row_position(spark.range(3)))
