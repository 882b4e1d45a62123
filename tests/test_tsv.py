import random

import pytest

from dealerlake.sources import tsv
from dealerlake.sources.deliveries import read_deliveries
from tests.support import make_df, make_report_row, load, collect_sorted, write_tables


def test_clean_header_trims_names_and_replaces_spaces():
    header = [" TELF CLIENTE ", "Año  fiscal\xa0", "", "_caja"]
    assert tsv.clean_header(header) == ["TELF_CLIENTE", "Año__fiscal", "_c2", "_caja"]


@pytest.mark.parametrize("header", ["Ruc\tRUC", "MONTO TOTAL\tMONTO_TOTAL"])
def test_rejects_colliding_column_names(spark, tmp_path, header):
    (tmp_path / "report.tsv").write_text(f"FECHA\t{header}\n1\t2\t3\n")
    with pytest.raises(tsv.HeaderError, match=header.split("\t")[0]):
        tsv.read_tsv(spark, str(tmp_path))


def test_rejects_file_without_header(spark, tmp_path):
    (tmp_path / "report.tsv").write_text("")
    with pytest.raises(tsv.HeaderError, match="no header"):
        tsv.read_tsv(spark, str(tmp_path / "report.tsv"))


@pytest.mark.parametrize(
    ("codec", "encoding"), [("utf-8-sig", "UTF-8"), ("latin-1", "ISO-8859-1")]
)
def test_reads_all_columns_as_untrimmed_strings(spark, tmp_path, codec, encoding):
    path = tmp_path / "report.tsv"
    path.write_bytes("N. LÍNEA\t\tTOTAL\r\n007\tñ\t 1,5 \r\n008\r\n".encode(codec))
    df = tsv.read_tsv(spark, str(path), tsv.Dialect(encoding=encoding))
    assert df.columns == ["N._LÍNEA", "_c1", "TOTAL", "_source_file"]
    source_file = f"file:{path}"
    assert collect_sorted(df) == [
        ("007", "ñ", " 1,5 ", source_file),
        ("008", None, None, source_file),
    ]


def test_read_fails_on_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("FECHA\tHORA\n1\t2\n")
    (tmp_path / "b.tsv").write_text("HORA\tFECHA\n2\t1\n")
    with pytest.raises(Exception, match="header does not conform"):
        tsv.read_tsv(spark, str(tmp_path)).collect()


def test_landing_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(2)
    alphabet = [
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        " ",
        "#",
        ",",
        "a",
        "ñ",
        "😀",
        "\0",
        "\ufeff",
    ]

    def make_random_value():
        return "".join(rng.choices(alphabet, k=rng.randrange(5))) or None

    df = make_df(
        spark,
        "a string, b string",
        [(make_random_value(), make_random_value()) for _ in range(5000)],
    )
    tsv.land_report(df, str(tmp_path / "report"))
    landed_df = tsv.read_tsv(spark, str(tmp_path / "report"), tsv.LANDING_DIALECT)
    assert collect_sorted(landed_df.select("a", "b")) == collect_sorted(df)


def test_landed_loads_are_partitioned_by_source_year_month_and_never_overwritten(
    spark, tmp_path
):
    loads = [load(1, "2025-03", 1), load(2, "2025-03", 2)]
    data_dir = write_tables(
        tmp_path,
        report_loads=loads,
        report_rows=[make_report_row(1, "1"), make_report_row(2, "2")],
    )
    deliveries = read_deliveries(spark, data_dir)
    raw_dir = tmp_path / "raw"
    tsv.land_deliveries(deliveries, str(raw_dir))
    assert {
        str(part.parent.relative_to(raw_dir)) for part in raw_dir.rglob("*.tsv")
    } == {f"line_report/year=2025/month=03/load={load_id}" for load_id in (1, 2)}
    with pytest.raises(Exception, match="already exists"):
        tsv.land_deliveries(deliveries, str(raw_dir))
