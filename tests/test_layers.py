import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, rand
from pyspark.sql.types import StructType

from dealerlake.columns import MissingColumnsError
from dealerlake.layers import bronze, gold, silver, views
from dealerlake.marts import reports
from dealerlake.quality.profiles import amount_losses
from dealerlake.quality.star import check_integrity
from dealerlake.sources.deliveries import read_deliveries
from tests.support import day, make_df, collect_sorted


def make_bronze_df(spark, header: str, *rows: tuple):
    raw_df = make_df(
        spark, ", ".join(f"`{name}` string" for name in header.split()), list(rows)
    )
    audit_columns = {
        "_periodo": "2025-03",
        "_source_file": " report.tsv",
        "_ingestion_ts": day(1),
    }
    return bronze.add_derived_columns(
        raw_df.withColumns({k: lit(v) for k, v in audit_columns.items()})
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_raw_row_is_transformed_into_fact_row(spark):
    header = "TELF_CLIENTE FECHA HORA MONTO_TOTAL Ruc_Entidad CANAL N.Caso _caja"
    values = (
        "+51 900-000-001",
        "30/12/2024",
        "09:05",
        "12,505",
        "20-1",
        " Web ",
        " 7 ",
        " c ",
    )
    curated_df = silver.curate(make_bronze_df(spark, header, values))
    row = curated_df.first()
    fact = gold.build_fact_table(curated_df).first()

    assert row["_record_hash"] == sha256("||".join(values[:-1]))
    assert (row["N.Caso"], row["_caja"], row["_source_file"]) == (
        "7",
        " c ",
        " report.tsv",
    )
    assert (row.monto_total, row.ruc_entidad, row.canal) == (
        Decimal("12.51"),
        "201",
        "Web",
    )
    assert fact["fact_id"] == sha256(
        "900000001||2024-12-30||2024-12-30 09:05:00||2025-03"
    )
    assert (fact["sk_entidad"], fact["sk_canal"]) == (sha256("201||"), sha256("Web"))
    assert collect_sorted(gold.build_date_dimension(curated_df)) == [
        (
            date(2024, 12, 30),
            sha256("2024-12-30"),
            2024,
            12,
            30,
            "2024-12",
            "Mon",
            1,
            "2025-03",
        )
    ]


def test_last_tax_id_column_takes_precedence_even_when_null(spark):
    bronze_df = make_bronze_df(
        spark, "TELF_CLIENTE FECHA HORA Ruc RUC_ENTIDAD", ("1", "", "", "", "20")
    )
    assert silver.curate(bronze_df).first()["ruc_entidad"] is None


def test_missing_phone_column_is_flagged_not_rejected(spark):
    bronze_df = make_bronze_df(
        spark, "TELF_CLIENTE FECHA HORA", ("900000001", "01/03/2025", None)
    )
    curated_df = silver.curate(bronze_df.drop("TELF_CLIENTE"))
    flags_df = curated_df.select("telefono_cliente", *silver.QUALITY_COLUMNS)
    assert collect_sorted(flags_df) == [(None, False, False, True, False, 1)]


def test_amount_losses_audits_only_columns_present_in_source(spark):
    bronze_df = make_bronze_df(
        spark, "TELF_CLIENTE FECHA HORA TOTAL", ("1", None, None, " S/ 5")
    )
    assert collect_sorted(amount_losses(bronze_df)) == [
        ("2025-03", "total", 0, 0, 1, 0, "S/ 5")
    ]


def test_bronze_error_lists_missing_key_columns(spark):
    with pytest.raises(MissingColumnsError, match="telf_cliente, hora"):
        make_bronze_df(spark, "FECHA TOTAL")


def test_gold_schemas_are_stable_when_silver_columns_are_missing(spark):
    minimal_df = make_df(
        spark, "telefono_cliente string, fecha_evento date, _periodo string", []
    )
    for name, df in gold.build_star_schema(minimal_df).items():
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(gold.SCHEMAS[name]).simpleString()
        )


def test_blank_and_null_channels_share_dimension_row_without_double_counting(spark):
    rows = [("1", None, None, None), ("2", None, None, "  "), ("3", None, None, "WEB")]
    curated_df = silver.curate(
        make_bronze_df(spark, "TELF_CLIENTE FECHA HORA CANAL", *rows)
    )
    tables = gold.build_star_schema(curated_df)
    totals_df = reports.channel_totals(
        tables[gold.FACT_TABLE_NAME], tables["dim_canal"], "2025-03"
    )
    assert [tuple(row) for row in totals_df.collect()] == [(None, 2, 0), ("WEB", 1, 0)]


def test_integrity_checks_detect_corrupted_star_schema(spark):
    rows = [("1", "01/03/2025", None, "WEB"), ("2", "02/03/2025", None, "APP")]
    curated_df = silver.curate(
        make_bronze_df(spark, "TELF_CLIENTE FECHA HORA CANAL", *rows)
    )
    tables = gold.build_star_schema(curated_df)
    first_fact_df = tables[gold.FACT_TABLE_NAME].where("telefono = '1'")
    corrupted_tables = tables | {
        gold.FACT_TABLE_NAME: first_fact_df.union(first_fact_df).union(first_fact_df),
        "dim_canal": tables["dim_canal"].limit(0),
        "dim_entidad": tables["dim_entidad"].union(tables["dim_entidad"]),
    }
    assert collect_sorted(check_integrity(corrupted_tables)) == [
        ("2025-03", 3, 2, 0, 0, 0, 3, 1, 2)
    ]
    counts_df = reports.reconcile_counts(
        curated_df, corrupted_tables[gold.FACT_TABLE_NAME], "2025-03"
    )
    assert collect_sorted(counts_df) == [("2025-03", 2, 3, -1)]


def test_silver_is_independent_of_row_order_and_bronze_deduplication(
    spark, awkward_dir
):
    snapshot_df = views.snapshot(spark, awkward_dir)
    expected = collect_sorted(silver.curate(bronze.current_rows(snapshot_df)))
    assert collect_sorted(silver.curate(snapshot_df)) == expected
    assert (
        collect_sorted(silver.curate(snapshot_df.repartition(7, rand(1)))) == expected
    )


def test_join_fallback_for_many_loads_returns_same_rows(spark, awkward_dir):
    deliveries = read_deliveries(spark, awkward_dir)
    assert collect_sorted(deliveries.rows(max_listed=2)) == collect_sorted(
        deliveries.rows()
    )
