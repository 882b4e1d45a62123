"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dealerlake.definitions import build_duckdb_sql
from dealerlake.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a run."""


@contextmanager
def stop_at(
    target: object, method: str, when=lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject a crash on the first ``method`` call matching ``when`` and assert the block raises."""
    original = getattr(target, method)

    def maybe_crash(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(target, method, maybe_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def day(offset: int) -> datetime:
    return datetime(2025, 3, 31, tzinfo=UTC) + timedelta(days=offset)


def load(load_id: int, period: str, arrival_day: int) -> dict:
    return {
        "load_id": load_id,
        "periodo": period,
        "source_file": f"raw/{period}.tsv",
        "received_at": day(arrival_day),
    }


def make_report_row(
    load_id: int, phone: str | None, amount: str | None = "10", **overrides
) -> dict:
    defaults = {"fecha": "01/03/2025", "hora": "10:00"}
    return {
        "load_id": load_id,
        "telf_cliente": phone,
        "monto_total": amount,
        **defaults,
        **overrides,
    }


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the raw tables as Parquet with small row groups. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(table, data_dir / f"{table_name}.parquet", row_group_size=500)
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(build_duckdb_sql(name)).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first and timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Only floats are compared with a tolerance."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def data_files(data_dir: Path | str) -> set[Path]:
    return set(Path(data_dir).rglob("*.parquet"))


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
