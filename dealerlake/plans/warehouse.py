"""Publish the Silver and Gold tables to the session catalog for SQL users and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealerlake.columns import PERIOD, quoted
from dealerlake.plans.lake import CURATED, GOLD_TABLES, Lake
from dealerlake.sources.zone import REPORT_SOURCE
from dealerlake.storage.files import StoragePath
from dealerlake.storage.tables import PeriodTable

FLAT_VIEW = "gold_requests_flat"

# Dimensions are unique by key and period, so the left joins neither drop nor duplicate facts.
# The customer and dealer dimensions are too large to broadcast, so hashes are shuffled as binary,
# at half the size of hex strings.
_FLAT_VIEW_QUERY = """
    WITH fact AS (
        SELECT _periodo, unhex(_record_hash) AS record_bytes, unhex(fact_id) AS fact_bytes,
               unhex(sk_cliente) AS customer_key, unhex(sk_entidad) AS dealer_key,
               ts_evento, monto_total, day.fecha, anio_mes, dia_semana, semana_anio, canal
        FROM {database}.gold_fact_bajas_retenciones
        LEFT JOIN {database}.gold_dim_fecha AS day USING (sk_fecha, _periodo)
        LEFT JOIN {database}.gold_dim_canal USING (sk_canal, _periodo)
    ), customer AS (
        SELECT unhex(sk_cliente) AS customer_key, _periodo, telefono
        FROM {database}.gold_dim_cliente
    ), dealer AS (
        SELECT unhex(sk_entidad) AS dealer_key, _periodo, ruc_entidad, entidad
        FROM {database}.gold_dim_entidad
    )
    SELECT _periodo, lower(hex(record_bytes)) AS _record_hash, lower(hex(fact_bytes)) AS fact_id,
           ts_evento, monto_total, fecha, anio_mes, dia_semana, semana_anio,
           telefono, ruc_entidad, entidad, canal
    FROM fact
    LEFT JOIN customer USING (customer_key, _periodo)
    LEFT JOIN dealer USING (dealer_key, _periodo)
"""

# Returns null on division by zero. Named to match the equivalent function in other SQL dialects.
_SAFE_DIVIDE = "safe_divide(x DOUBLE, y DOUBLE) RETURNS DOUBLE RETURN try_divide(x, y)"


def publish(lake: Lake, database: str, source: str = REPORT_SOURCE) -> None:
    """Register ``silver_SOURCE_curated``, the five ``gold_`` tables and the denormalized view.

    The tables are external: no data is copied, and republishing only picks up new partitions,
    replaced files and new Silver columns.
    """
    spark, schema_name = lake.spark, quoted(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {schema_name} LOCATION :path",
        args={"path": StoragePath(spark, f"{lake.base}/warehouse").full_path()},
    )
    names = {CURATED: f"silver_{source}_{CURATED}"} | {
        name: f"gold_{name}" for name in GOLD_TABLES
    }
    for table_name, published_name in names.items():
        _register_table(
            lake.table(table_name), f"{schema_name}.{quoted(published_name)}"
        )
    view_query = _FLAT_VIEW_QUERY.format(database=schema_name)
    spark.sql(f"CREATE OR REPLACE VIEW {schema_name}.{FLAT_VIEW} AS {view_query}")
    spark.sql(f"CREATE FUNCTION IF NOT EXISTS {schema_name}.{_SAFE_DIVIDE}")


def read_flat_requests(spark: SparkSession, database: str) -> DataFrame:
    """Read the published facts joined with the attributes of their four dimensions."""
    return spark.table(f"{quoted(database)}.{FLAT_VIEW}")


def _register_table(table: PeriodTable, name: str) -> None:
    """Create or update an external catalog table, and compute size statistics for join planning."""
    spark, schema = table.spark, table.read().schema
    path = StoragePath(spark, table.path).full_path()
    if spark.catalog.tableExists(name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get("published_from") != path:
            raise ValueError(f"{name} exists and was not published from {path}")
        existing = {column.lower() for column in spark.table(name).columns}
        new_fields = StructType(
            [field for field in schema if field.name.lower() not in existing]
        )
        if new_fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({PERIOD}) "
            "LOCATION :path TBLPROPERTIES (published_from = :path)",
            args={"path": path},
        )
    spark.catalog.recoverPartitions(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
