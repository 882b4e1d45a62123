"""Tests for the quality gate that validates deliveries before they are published."""

from unittest.mock import patch

import pytest

from dealerlake.layers import silver
from dealerlake.layers.gold import FACT_TABLE_NAME
from dealerlake.plans.gate import BuildInvariantError, publish_good_loads
from dealerlake.plans.lake import CURATED, HISTORY, Lake
from dealerlake.sources.deliveries import read_deliveries
from tests.support import (
    data_files,
    day,
    make_report_row,
    load,
    collect_sorted,
    write_tables,
)

# Load ID -> (rows with a date, rows without a date). All loads belong to the same period.
LOAD_ROW_COUNTS = {1: (9, 1), 2: (8, 0), 3: (8, 2), 4: (9, 0), 5: (0, 0)}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    rows = [
        make_report_row(
            load_id,
            str(phone),
            str(load_id),
            **({} if phone < num_dated else {"fecha": None})
        )
        for load_id, (num_dated, num_undated) in LOAD_ROW_COUNTS.items()
        for phone in range(num_dated + num_undated)
    ]
    loads = [load(load_id, "2025-03", load_id) for load_id in LOAD_ROW_COUNTS]
    data_dir = tmp_path_factory.mktemp("gate")
    return read_deliveries(
        spark, write_tables(data_dir, report_loads=loads, report_rows=rows * 2)
    )


def test_period_retains_latest_valid_load(spark, deliveries, tmp_path):
    lake = Lake(spark, str(tmp_path))
    publish_good_loads(deliveries.received_by(day(3)), lake)
    assert collect_sorted(lake.read(CURATED).groupBy("_load_id").count()) == [(1, 10)]

    assert collect_sorted(publish_good_loads(deliveries, lake).drop("_periodo")) == [
        (1, 10, 9, "published", 1, 10, 10),
        (2, 8, 8, "shrunk", 1, 10, 10),
        (3, 10, 8, "low_quality", 1, 10, 10),
        (4, 9, 9, "published", 4, 9, 36),
        (5, 0, 0, "empty", 4, 9, 36),
    ]
    assert collect_sorted(
        lake.read(FACT_TABLE_NAME).groupBy("monto_total").count()
    ) == [(4, 9)]
    assert (lake.read("dim_cliente").count(), lake.read(HISTORY).count()) == (9, 74)

    files_before = data_files(tmp_path)
    publish_good_loads(deliveries, lake)
    assert data_files(tmp_path) == files_before


def test_duplicate_silver_keys_block_publishing(spark, deliveries, tmp_path):
    lake = Lake(spark, str(tmp_path))
    skip_dedup_patch = patch.object(silver, "latest_per_request", lambda df, _: df)
    with skip_dedup_patch, pytest.raises(
        BuildInvariantError, match="20 Silver rows, 10 distinct"
    ):
        publish_good_loads(deliveries, lake)
    assert not lake.table(CURATED).exists() and not lake.table(FACT_TABLE_NAME).exists()
