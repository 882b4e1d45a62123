"""Tests for the shuffle, sort and write behavior that determines the layer jobs' disk usage."""

import re
from contextlib import ExitStack
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from dealerlake.analytics import dashboards
from dealerlake.history.queries import history_compact
from dealerlake.plans import queries as plans
from dealerlake.session import MAX_OPEN_FILES, session_settings, unsorted_writes
from dealerlake.streaming import queries as streams

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Used to detect full-row shuffles: Bronze/Silver report, fact and customer rows each have one.
PAYLOAD_COLUMNS = {"observacion", "fact_id", "sk_cliente"}


class CapturedWrite(NamedTuple):
    table: str
    shuffled: set[tuple[str, str]]
    open_files: str | None


def shuffled_fields(df: DataFrame) -> set[tuple[str, str]]:
    """Return the name and type of each column shuffled in the initial physical plan."""
    fields = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        elif node.nodeName() == "Exchange":
            fields.update(re.findall(r"(\w+):(\w+)", node.schema().catalogString()))
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return fields


@pytest.fixture
def writes(monkeypatch) -> list[CapturedWrite]:
    """Capture the DataFrame writes made during a test."""
    captured = []

    def make_spy(original_write):
        def spy(writer, path, *args, **kwargs):
            open_files = writer._spark.conf.get(OPEN_FILES_SETTING, None)
            captured.append(
                CapturedWrite(Path(path).name, shuffled_fields(writer._df), open_files)
            )
            original_write(writer, path, *args, **kwargs)

        return spy

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return captured


def assert_only_keys_shuffled(writes: list[CapturedWrite]) -> None:
    shuffled = {name for write in writes for name, _ in write.shuffled}
    assert "_record_hash" in shuffled
    assert not shuffled & PAYLOAD_COLUMNS


def test_delivery_gate_shuffles_only_keys(spark, awkward_dir, writes):
    plans.delivery_gate(spark, awkward_dir)
    assert_only_keys_shuffled(writes)


def test_unsorted_writes_handles_overlapping_contexts_and_respects_session_config(
    spark,
):
    with ExitStack() as first_context:
        first_context.enter_context(unsorted_writes(spark))
        with unsorted_writes(spark):
            first_context.close()
            assert spark.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with session_settings(spark, {OPEN_FILES_SETTING: "0"}), unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_flat_view_shuffles_hashes_as_binary(spark, awkward_dir, writes):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled = shuffled_fields(plans.warehouse_publish(spark, awkward_dir))
    binary_columns = {name for name, dtype in shuffled if dtype == "binary"}
    assert binary_columns == {
        "record_bytes",
        "fact_bytes",
        "customer_key",
        "dealer_key",
    }
    assert_only_keys_shuffled(writes)


@pytest.mark.parametrize("tasks", [1000, 6000])
def test_cube_partition_count_scales_with_row_count(spark, tasks):
    string_columns = ("telefono_cliente", "_periodo", "canal", "estado")
    curated_df = spark.range(tasks * dashboards.CUBE_ROWS_PER_TASK).select(
        *(col("id").cast("string").alias(name) for name in string_columns),
        lit(1).alias("monto_total"),
    )
    plan = (
        dashboards.totals_cube(curated_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(rf"\(telefono_cliente#\d+, {tasks}\), REPARTITION_BY_NUM", plan)


def test_bronze_ingest_avoids_full_row_shuffle_and_sort(spark, awkward_dir, writes):
    plans.bronze_ingest(spark, awkward_dir)
    assert_only_keys_shuffled(writes)
    assert {write.open_files for write in writes} == {str(MAX_OPEN_FILES)}


def test_silver_from_history_shuffles_only_keys(spark, awkward_dir, writes):
    plans.silver_from_history(spark, awkward_dir)
    assert_only_keys_shuffled(writes)


def test_silver_curate_shuffles_only_keys(spark, awkward_dir, writes):
    plans.silver_curate(spark, awkward_dir)
    assert_only_keys_shuffled(writes)


def test_stream_gold_refresh_shuffles_only_keys(spark, awkward_dir, writes):
    streams.stream_gold_refresh(spark, awkward_dir)
    assert_only_keys_shuffled(writes)


def test_small_files_are_compacted_without_shuffle(spark, awkward_dir, writes):
    history_compact(spark, awkward_dir)
    assert [
        write.shuffled for write in writes if write.table.startswith("staging")
    ] == [set()]


def test_gold_star_build_shuffles_only_keys(spark, awkward_dir, writes):
    plans.gold_star_build(spark, awkward_dir)
    assert_only_keys_shuffled(writes)


def test_dealer_surrogate_keys_are_added_after_last_shuffle(spark, awkward_dir, writes):
    plans.gold_star_build(spark, awkward_dir)
    (dealer_write,) = (write for write in writes if write.table == "dim_entidad")
    assert {name for name, _ in dealer_write.shuffled} == {
        "ruc_entidad",
        "entidad",
        "_periodo",
    }


def test_stream_claim_match_shuffles_hashes_as_binary(spark, awkward_dir, writes):
    streams.stream_claim_match(spark, awkward_dir)
    dtypes = {
        dtype
        for write in writes
        for name, dtype in write.shuffled
        if name.endswith("_hash")
    }
    assert dtypes == {"binary"}
