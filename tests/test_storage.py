from itertools import count
from os.path import basename
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from dealerlake.session import session_settings
from dealerlake.storage import scratch
from dealerlake.storage.files import StoragePath, sample_file_per_write
from dealerlake.storage.tables import PeriodTable
from tests.support import SimulatedCrash, data_files, make_df, collect_sorted, stop_at

SCHEMA = "_periodo string, amount int"


@pytest.fixture
def table(spark, tmp_path):
    period_table = PeriodTable(spark, str(tmp_path / "table"))
    period_table.replace(make_df(spark, SCHEMA, [("2025-02", 2), ("2025-03", 3)]))
    return period_table


def read_amounts(table, periods=None):
    return collect_sorted(table.read(periods).select("_periodo", "amount"))


def doubled(rows):
    return rows.withColumn("amount", col("amount") * 2)


def test_replace_preserves_files_of_other_partitions(spark, table):
    february_files = data_files(f"{table.path}/_periodo=2025-02")
    table.replace(make_df(spark, SCHEMA, [("2025-03", 30)]), ["2025-03"])
    assert read_amounts(table) == [("2025-02", 2), ("2025-03", 30)]
    assert february_files <= data_files(table.path)


def test_empty_replace_clears_partition_and_table_stays_readable_as_parquet(
    spark, table
):
    table.replace(make_df(spark, SCHEMA, []), ["2025-03"])
    assert read_amounts(table) == [("2025-02", 2)]
    table.replace(make_df(spark, SCHEMA, []), ["2025-02"])
    assert spark.read.parquet(table.path).count() == 0


def test_replace_repairs_empty_partition_dir_left_by_crash(spark, table):
    Path(table.path, "_periodo=2025-04").mkdir()
    table.replace(make_df(spark, SCHEMA, []), ["2025-04"])
    assert read_amounts(table, ["2025-04"]) == []


def test_failed_write_preserves_existing_partition(spark, table):
    failing_df = make_df(spark, SCHEMA, [("2025-03", 0)]).withColumn(
        "amount", 1 / col("amount")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, ["2025-03"])
    assert read_amounts(table, ["2025-03"]) == [("2025-03", 3)]


def test_read_lists_only_files_of_requested_partitions(table):
    assert all("2025-03" in path for path in table.read(["2025-03"]).inputFiles())
    assert read_amounts(table, ["1999-01"]) == []


def test_read_infers_schema_from_requested_partitions(spark, table):
    table.append(make_df(spark, f"{SCHEMA}, note string", [("2025-04", 4, "new")]))
    assert "note" not in table.read(["2025-03"]).columns
    assert "note" in table.read().columns


def test_reading_missing_table_raises_unless_schema_is_declared(spark, tmp_path):
    missing_table = PeriodTable(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    assert missing_table.declaring(SCHEMA).read().count() == 0


def test_rewrite_leaves_table_unchanged_when_verification_fails(table):
    def fail_verification(old_df, new_df):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        table.rewrite(doubled, ["2025-03"], fail_verification)
    table.recover()
    assert read_amounts(table) == [("2025-02", 2), ("2025-03", 3)]


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_rewrite_is_atomic_and_recovery_is_idempotent(table, renames):
    rename_counter = count()
    with stop_at(StoragePath, "move_to", lambda *_: next(rename_counter) == renames):
        table.rewrite(doubled)
    for _ in range(3):
        assert read_amounts(table) == [("2025-02", 4), ("2025-03", 6)]
        assert read_amounts(table, ["2025-03"]) == [("2025-03", 6)]
        table.recover()


def test_rewrite_writes_rows_once_and_backs_up_old_files(table):
    old_files = {path.name for path in data_files(table.path)}
    new_files = set()
    table.rewrite(
        doubled, verify=lambda _, df: new_files.update(map(basename, df.inputFiles()))
    )
    assert {path.name for path in data_files(table.path)} == new_files
    assert {path.name for path in data_files(f"{table.path}.swaps")} == old_files


def test_labelled_append_is_idempotent_after_crash(spark, table):
    df = make_df(spark, SCHEMA, [("2025-03", 4), ("2025-04", 5)])
    with stop_at(StoragePath, "move_to", lambda _, target: "2025-04" in target):
        table.append_whole(df, "batch-1")
    for _ in range(2):
        table.append_whole(df, "batch-1")
    assert [amount for _, amount in read_amounts(table)] == [2, 3, 4, 5]


def test_upsert_rewrites_only_files_with_changed_keys(spark, tmp_path):
    schema = "key int, amount int, _periodo string"
    table = PeriodTable(spark, str(tmp_path / "a table"), schema)
    for key in (None, 1, 2):
        table.append(make_df(spark, schema, [(key, 0, "2025/3 %")]))
    old_files = data_files(table.path)
    changes_df = make_df(
        spark, schema, [(None, 7, "2025/3 %"), (1, None, None), (3, 8, "2025-04")]
    )
    table.upsert(changes_df, ["key"], None, keep=col("amount").isNotNull())
    assert collect_sorted(table.read().drop("_periodo")) == [(None, 7), (2, 0), (3, 8)]
    assert len(old_files & data_files(table.path)) == 1


def test_schema_is_merged_from_one_footer_per_write(spark, table):
    table.append(
        spark.range(20, numPartitions=10).withColumn("_periodo", lit("2025-03"))
    )
    assert len(sample_file_per_write(table.read())) == 2
    assert sorted(table.read().columns) == ["_periodo", "amount", "id"]


def test_recovering_interrupted_rewrite_preserves_later_write(spark, table):
    with stop_at(StoragePath, "move_to"):
        table.rewrite(doubled)
    table.replace(make_df(spark, SCHEMA, [("2025-03", 30)]), ["2025-03"])
    table.recover()
    assert read_amounts(table) == [("2025-02", 4), ("2025-03", 30)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert collect_sorted(stored_df) == [(0,), (1,), (2,)]


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(SimulatedCrash), session_settings(spark, overrides):
        raise SimulatedCrash
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
