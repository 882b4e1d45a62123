"""Tests for in-place table maintenance: compaction, upserts, merges and quarantine."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, xxhash64

from dealerlake.history import compaction, dimensions, upsert
from dealerlake.history.queries import history_compact
from dealerlake.layers import views
from dealerlake.quality import quarantine
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.sources.inputs import SCHEMAS
from dealerlake.storage.files import StoragePath
from dealerlake.storage.scratch import materialize
from dealerlake.storage.tables import PeriodTable
from tests.support import (
    assert_same_table,
    data_files,
    day,
    run_reference_sql,
    collect_sorted,
    stop_at,
)


@pytest.fixture
def scattered(spark, tmp_path):
    """Create a table with 12 small files for March (with duplicate rows) and one for April."""
    table = PeriodTable(spark, str(tmp_path / "history"))
    for period, num_files in (("2025-03", 6), ("2025-03", 6), ("2025-04", 1)):
        table.append(
            spark.range(0, 60, numPartitions=num_files).withColumn(
                "_periodo", lit(period)
            )
        )
    return table


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_preserves_audit_metrics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audit = history_compact(spark, data_dir).toArrow()
    file_columns = ["files_before", "files_after"]
    assert_same_table(
        audit.drop_columns(file_columns),
        run_reference_sql("history/audit_figures", data_dir),
    )
    assert all(
        1 <= after <= before
        for before, after in collect_sorted(audit.select(file_columns))
    )


def test_compaction_rewrites_only_partitions_with_multiple_small_files(scattered):
    rows = collect_sorted(scattered.read())
    april_files = data_files(f"{scattered.path}/_periodo=2025-04")
    assert collect_sorted(compaction.compact(scattered)) == [
        ("2025-03", 12, 1),
        ("2025-04", 1, 1),
    ]
    assert collect_sorted(scattered.read()) == rows
    assert april_files <= data_files(scattered.path)


def test_compaction_splits_large_partition_and_is_idempotent(spark, scattered):
    # Random values do not compress, so the partition keeps its size when file footers are merged.
    random_df = spark.range(0, 100_000, numPartitions=8).select(
        xxhash64("id").alias("id")
    )
    scattered.append(random_df.withColumn("_periodo", lit("2025-03")))
    total_bytes = sum(
        path.stat().st_size for path in data_files(f"{scattered.path}/_periodo=2025-03")
    )
    for files_before in (20, 3):
        file_counts_df = compaction.compact(
            scattered, target_bytes=total_bytes // 3 + 1
        )
        assert collect_sorted(file_counts_df)[0] == ("2025-03", files_before, 3)


def test_compaction_merges_small_files_and_skips_full_size_files(spark, tmp_path):
    def append_rows(num_rows: int) -> set[Path]:
        random_df = spark.range(0, num_rows, numPartitions=10).select(
            xxhash64("id").alias("id")
        )
        table.append(random_df.withColumn("_periodo", lit("2025-03")))
        return data_files(table.path)

    table = PeriodTable(spark, str(tmp_path / "history"))
    full_size_files = append_rows(100_000)
    append_rows(10)
    assert collect_sorted(compaction.compact(table, target_bytes=80_000)) == [
        ("2025-03", 20, 11)
    ]
    assert full_size_files <= data_files(table.path) and table.read().count() == 100_010


def test_compaction_aborts_on_row_loss(scattered):
    files_before = data_files(scattered.path)
    drop_duplicates_patch = patch.object(
        compaction, "_gathered", lambda _, df: df.distinct()
    )
    with drop_duplicates_patch, pytest.raises(
        compaction.CompactionError, match="2025-03"
    ):
        compaction.compact(scattered)
    assert data_files(scattered.path) == files_before


def test_compaction_rejects_streaming_sink_table(scattered):
    Path(scattered.path, "_spark_metadata").mkdir()
    with pytest.raises(compaction.CompactionError, match="stream"):
        compaction.compact(scattered)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(scattered):
    rows = collect_sorted(scattered.read())
    with stop_at(StoragePath, "move_to", lambda file, _: "part-00003" in file.path):
        compaction.compact(scattered)
    assert collect_sorted(scattered.read()) == rows
    compaction.compact(scattered)
    assert collect_sorted(scattered.read()) == rows
    assert len(data_files(scattered.path)) == 2


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    deliveries = read_deliveries(spark, awkward_dir)
    base_path = str(tmp_path)
    upsert.merge_deliveries(deliveries.newest(), base_path)
    may_files = data_files(f"{base_path}/requests/_periodo=2025-05")
    merged_df = upsert.merge_deliveries(deliveries, base_path)
    assert_same_table(
        merged_df.toArrow(), run_reference_sql("history/merged_requests", awkward_dir)
    )
    files = data_files(base_path)
    assert may_files and may_files <= files
    upsert.merge_deliveries(deliveries, base_path)
    assert data_files(base_path) == files


def test_single_customer_merge_rewrites_one_file_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    curated_df = materialize(views.read_curated(spark, sample_dir), "curated")
    customers = dimensions.get_customer_table(spark, str(tmp_path / "customers"))
    dimensions.build_customers(customers, curated_df)
    files_before = data_files(customers.path)
    row_count = customers.read().count()
    update_df = curated_df.where("dq_tel_len_9").orderBy("_record_hash").limit(1)
    update_df = update_df.withColumn("_periodo", lit("2026-01"))
    for expected_rewrites in (1, 0):
        dimensions.merge_customers(customers, update_df, ["2026-01"])
        files_after = data_files(customers.path)
        assert (
            len(files_before - files_after)
            == len(files_after - files_before)
            == expected_rewrites
        )
        files_before = files_after
    assert customers.read().count() == row_count
    assert customers.read().where("last_periodo = '2026-01'").count() == 1


def test_union_of_quarantined_and_accepted_rows_equals_snapshot(
    spark, awkward_dir, tmp_path
):
    snapshot_df = views.snapshot(spark, awkward_dir)
    quarantined_df = quarantine.split_snapshot(snapshot_df, str(tmp_path))
    accepted_df = PeriodTable(spark, str(tmp_path / quarantine.ACCEPTED)).read()
    combined_df = quarantined_df.select(snapshot_df.columns).unionByName(accepted_df)
    assert collect_sorted(combined_df) == collect_sorted(snapshot_df)
