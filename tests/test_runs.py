"""End-to-end tests on a persisted lake: monthly files, syncs, restarts and publishing."""

import shutil
from pathlib import Path

import pytest

from dealerlake.columns import MissingColumnsError
from dealerlake.history.revisions import curated_as_of
from dealerlake.layers.gold import FACT_TABLE_NAME
from dealerlake.plans import jobs
from dealerlake.plans.lake import BRONZE_TABLES, CURATED, Lake
from dealerlake.sources.deliveries import read_deliveries
from tests.support import (
    data_files,
    day,
    make_df,
    make_report_row,
    load,
    collect_sorted,
    write_tables,
)

EARLY_ARRIVAL_CUTOFF = day(5)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Return three early monthly loads, then reloads that empty February and correct March."""
    loads = [load(1, "2025-01", 1), load(2, "2025-02", 2), load(3, "2025-03", 3)]
    loads += [load(4, "2025-02", 10), load(5, "2025-03", 11)]
    report_rows = [
        make_report_row(1, "1"),
        make_report_row(2, "2"),
        make_report_row(3, "3"),
        make_report_row(5, "4"),
        make_report_row(5, "4"),
        make_report_row(5, None),
    ]
    data_dir = tmp_path_factory.mktemp("deliveries")
    return read_deliveries(
        spark, write_tables(data_dir, report_loads=loads, report_rows=report_rows)
    )


def test_each_run_uses_one_ingestion_timestamp_across_bronze_tables(spark, tmp_path):
    raw_path = tmp_path / "report.tsv"
    lake = Lake(spark, str(tmp_path))
    raw_path.write_text(
        "TELF CLIENTE\tFECHA\tHORA\n1\t01/03/2025\t09:00\n1\t01/03/2025\t10:00\n"
    )
    for _ in range(2):
        jobs.ingest_file(spark, str(raw_path), lake.bronze)
    history, snapshot, current = (
        collect_sorted(lake.read(name).select("_ingestion_ts", "HORA"))
        for name in BRONZE_TABLES
    )
    assert len({ingestion_ts for ingestion_ts, _ in history}) == 2
    assert (snapshot, current) == (history[2:], history[3:])


def test_gold_writes_nothing_when_silver_lacks_key_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.table(CURATED).replace(
        make_df(spark, "canal string, _periodo string", [("WEB", "2025-03")])
    )
    with pytest.raises(MissingColumnsError, match="telefono_cliente, fecha_evento"):
        jobs.build_gold(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()
