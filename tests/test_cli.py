import shutil

import pytest

from dealerlake.cli import main
from dealerlake.layers.gold import FACT_TABLE_NAME
from dealerlake.plans.jobs import build_silver
from dealerlake.plans.lake import Lake
from dealerlake.session import session_settings
from dealerlake.sources.zone import list_landed_files, with_bytes
from dealerlake.storage.tables import PeriodTable
from tests.support import (
    assert_same_table,
    run_reference_sql,
    make_report_row,
    load,
    collect_sorted,
    write_tables,
)


@pytest.fixture(scope="module")
def run(spark):
    """Run the CLI and restore the time zone, which the CLI sets to UTC on the shared session."""

    def run_cli(*args):
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([str(arg) for arg in args])

    return run_cli


@pytest.fixture(scope="module")
def base(run, sample_dir, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    run("sync", sample_dir, lake_dir)
    return lake_dir


def test_bronze_silver_gold_jobs_chain_with_default_options(spark, run, tmp_path):
    raw_file = tmp_path / "report.tsv"
    raw_file.write_text(
        "TELF_CLIENTE\tFECHA\tHORA\tCANAL\n1\t01/03/2025\t10:00\tMÓDULO\n", "latin-1"
    )
    run("bronze", raw_file, tmp_path / "bronze", "--encoding", "ISO-8859-1")
    run("silver", tmp_path / "bronze", tmp_path / "silver")
    run("gold", tmp_path / "silver", tmp_path / "gold")
    run("report", "channel-totals", tmp_path, "--output", tmp_path / "totals")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "totals"))) == [
        ("MÓDULO", 1, 0)
    ]


def write_landing_file(landing_dir, source, month, text):
    path = landing_dir / source / month / f"{source}.tsv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_months_parses_each_file_with_its_own_header(spark, run, tmp_path):
    landing_dir = tmp_path / "zone"
    write_landing_file(landing_dir, "shop", "2024/12", "not a report")
    write_landing_file(
        landing_dir, "shop", "2025/01", "TELF_CLIENTE\tFECHA\tHORA\tRUC\n1\t\t\t20-1\n"
    )
    write_landing_file(
        landing_dir,
        "shop",
        "2025/02",
        "Ruc Entidad\tHORA\tFECHA\tTELF_CLIENTE\n20-2\t\t\t2\n",
    )
    write_landing_file(landing_dir, "shop", "2025/old", "not a report")
    run("months", landing_dir, tmp_path, "--source", "shop", "--first", "2025-01")
    lake = Lake(spark, str(tmp_path))
    tax_ids = [("2025-01", "201"), ("2025-02", "202")]
    assert (
        collect_sorted(lake.read("dim_entidad").select("_periodo", "ruc_entidad"))
        == tax_ids
    )
    all_periods_df = build_silver(spark, lake.bronze, lake.silver, periods=None)
    assert collect_sorted(all_periods_df.select("_periodo", "ruc_entidad")) == tax_ids


def test_office_files_are_ingested_once_and_replaced_on_redelivery(
    spark, run, tmp_path
):
    landing_dir = tmp_path / "zone"
    lake = Lake(spark, str(tmp_path))
    header = "TELF_CLIENTE\tFECHA\tHORA\n"
    write_landing_file(landing_dir, "north side", "2025/03", header + "1\n")
    write_landing_file(landing_dir, "south", "2025/03", header + "2\n")
    write_landing_file(landing_dir, "west", "2025/03", "TELF_CLIENTE;FECHA;HORA\n9\n")
    run("offices", landing_dir, tmp_path)
    write_landing_file(landing_dir, "south", "2025/03", header + "3\n")
    run("offices", landing_dir, tmp_path)
    assert collect_sorted(lake.read("historico").select("telf_cliente")) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted(
        lake.read(FACT_TABLE_NAME).select("telefono", "_source_file")
    ) == [
        ("1", "raw/north side/2025/03/north side.tsv"),
        ("3", "raw/south/2025/03/south.tsv"),
    ]


def test_empty_and_hidden_office_files_are_validated(spark, run, tmp_path):
    landing_dir = tmp_path / "zone"
    lake = Lake(spark, str(tmp_path))
    header = "TELF_CLIENTE\tFECHA\tHORA\n"
    for phone, office in enumerate(("a", ".b", "_c")):
        write_landing_file(landing_dir, office, "2025/03", f"{header}{phone}\n")
    run("offices", landing_dir, tmp_path)
    write_landing_file(landing_dir, "a", "2025/03", "")
    run("offices", landing_dir, tmp_path)
    verdict_counts_df = (
        spark.read.parquet(f"{lake.bronze}/verdicts").groupBy("verdict").count()
    )
    assert collect_sorted(verdict_counts_df) == [("empty", 1), ("ok", 3)]
    assert collect_sorted(lake.read("curated").select("source_name")) == [
        (".b",),
        ("_c",),
    ]


def test_with_bytes_reads_only_selected_files(spark, tmp_path):
    for office in ("old", "new"):
        write_landing_file(tmp_path, office, "2025/03", office)
    files_df = list_landed_files(spark, str(tmp_path))
    (tmp_path / "old/2025/03/old.tsv").unlink()
    ingested_df = files_df.where("file_path LIKE 'raw/old/%'").select("file_id")
    new_files_df = with_bytes(
        files_df.join(ingested_df, "file_id", "left_anti"), str(tmp_path)
    )
    assert collect_sorted(new_files_df.select("file_bytes")) == [(b"new",)]


def test_tax_id_column_is_resolved_per_run_within_a_month(spark, run, tmp_path):
    row_by_headers = {
        "RUC": "1\t\t\t21",
        "RUC_ENTIDAD": "2\t\t\t22",
        "RUC_ENTIDAD\tRUC": "3\t\t\t23\t",
    }
    for headers, row in row_by_headers.items():
        (tmp_path / "report.tsv").write_text(
            f"TELF_CLIENTE\tFECHA\tHORA\t{headers}\n{row}\n"
        )
        run("bronze", tmp_path / "report.tsv", tmp_path / "bronze")
    run("silver", tmp_path / "bronze", tmp_path / "silver", "--from-history")
    curated_df = (
        Lake(spark, str(tmp_path))
        .read("curated")
        .select("telefono_cliente", "ruc_entidad")
    )
    assert collect_sorted(curated_df) == [("1", "21"), ("2", "22"), ("3", None)]


def test_streamed_history_supports_refresh_and_rewind(spark, run, tmp_path):
    loads = [load(1, "2025-03", 1), load(2, "2025-03", 9)]
    rows = [make_report_row(1, "1"), make_report_row(2, "2")]
    staging_dir = write_tables(tmp_path / "sent", report_loads=loads, report_rows=rows)
    data_dir = tmp_path
    (data_dir / "report_rows.parquet").mkdir()
    shutil.copy(f"{staging_dir}/report_rows.parquet", data_dir / "report_rows.parquet")
    shutil.copy(f"{staging_dir}/report_loads.parquet", data_dir)
    run("stream", "report-history", data_dir, tmp_path)
    run("refresh", tmp_path)
    run("rewind", tmp_path, "2025-04-05", "--output", tmp_path / "past")
    assert collect_sorted(
        Lake(spark, str(tmp_path)).read(FACT_TABLE_NAME).select("telefono")
    ) == [("2",)]
    as_of_df = spark.read.parquet(str(tmp_path / "past"))
    assert collect_sorted(as_of_df.select("telefono_cliente")) == [("1",)]


def test_quality_gate_uses_cli_thresholds(spark, run, tmp_path):
    loads = [load(1, "2025-03", 1)]
    rows = [make_report_row(1, "1"), make_report_row(1, None)]
    data_dir = write_tables(tmp_path / "data", report_loads=loads, report_rows=rows)
    run("gate", data_dir, tmp_path, "--min-key-ok", "50")
    assert Lake(spark, str(tmp_path)).read(FACT_TABLE_NAME).count() == 2


def test_stream_processes_new_files_incrementally(spark, run, tmp_path):
    source_dir = tmp_path / "data" / "claim_rows.parquet"
    source_dir.mkdir(parents=True)
    for batch in ("1", "2"):
        claim = load(0, "2025-03", 1) | make_report_row(0, batch, total="2,50")
        staging_dir = write_tables(tmp_path / batch, claim_rows=[claim])
        shutil.copy(
            f"{staging_dir}/claim_rows.parquet", source_dir / f"{batch}.parquet"
        )
        run("stream", "claim-totals", source_dir.parent, tmp_path)
    totals_df = spark.read.parquet(str(tmp_path / "gold" / "claim_totals"))
    assert collect_sorted(totals_df.select("claims", "total")) == [(2, 5)]


def test_statements_and_quarantine_write_only_target_periods(spark, run, base):
    for period in ("2025-02", "2025-03"):
        run("statements", base, period)
    run("quarantine", base)
    assert PeriodTable(spark, f"{base}/gold/statements").periods() == [
        "2025-02",
        "2025-03",
    ]
    assert PeriodTable(spark, f"{base}/bronze/quarantine").periods() == ["2025-03"]


def test_rewind_rebuilds_point_in_time_snapshot_from_history(
    spark, run, base, sample_dir, tmp_path
):
    run("rewind", base, "2025-04-10", "--output", tmp_path / "past")
    as_of_df = spark.read.parquet(str(tmp_path / "past")).withColumnRenamed(
        "_load_id", "load_id"
    )
    expected = run_reference_sql("history/curated_as_of", sample_dir)
    assert_same_table(as_of_df.select(expected.column_names).toArrow(), expected)


def test_maintenance_commands_work_on_a_synced_lake(spark, run, base, sample_dir):
    run("upsert", base)
    run("customers", base)
    run("compact", base, "--table", "curated")
    merged_df = spark.read.parquet(f"{base}/silver/merged/requests")
    assert (
        merged_df.count()
        == run_reference_sql("history/merged_requests", sample_dir).num_rows
    )
    customer_dim_df = Lake(spark, str(base)).read("dim_cliente", ["2025-03"])
    assert (
        spark.read.parquet(f"{base}/gold/customers").count() == customer_dim_df.count()
    )


def test_claims_star_schema_is_published_under_source_name(
    spark, run, sample_dir, tmp_path
):
    run("claims", sample_dir, tmp_path)
    run("publish", tmp_path, "claimed", "--source", "claims")
    expected_count = run_reference_sql("layers/curated_claims", sample_dir).num_rows
    assert spark.table("claimed.silver_claims_curated").count() == expected_count
    assert spark.table("claimed.gold_requests_flat").count() == expected_count


def test_malformed_period_fails_argument_parsing(run, capsys):
    with pytest.raises(SystemExit):
        run("month", "report.tsv", "lake", "March")
    assert "YYYY-MM" in capsys.readouterr().err


def test_report_prints_to_stdout(run, base, capsys):
    run("report", "reconcile-counts", base, "1999-01")
    assert "|1999-01|0" in capsys.readouterr().out
