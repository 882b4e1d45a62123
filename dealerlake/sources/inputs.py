"""Schemas and readers for the raw input tables, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.columns import AMOUNTS, INGESTED_AT, LOAD_ID, PERIOD, SOURCE_FILE

# The string columns of each source, in the order they are delivered and hashed.
REPORT_FIELDS = (
    "telf_cliente",
    "fecha",
    "hora",
    *AMOUNTS,
    "ruc_entidad",
    "entidad",
    "canal",
    "estado",
    "usuario",
    "ejecutivo",
    "nombre_cliente",
    "cliente",
    "motivo",
    "plan_tarifa",
    "observacion",
)
CLAIM_FIELDS = (
    "telf_cliente",
    "fecha",
    "hora",
    "ruc_entidad",
    "ruc",
    "entidad",
    "cliente",
    "total",
)

_DELIVERY = "source_file string, periodo string, received_at timestamp"

SCHEMAS = {
    "report_loads": f"load_id bigint, {_DELIVERY}",
    "report_rows": ", ".join(
        ["load_id bigint", *(f"{name} string" for name in REPORT_FIELDS)]
    ),
    "claim_rows": ", ".join([_DELIVERY, *(f"{name} string" for name in CLAIM_FIELDS)]),
    "landing_files": "file_id bigint, file_path string, received_at timestamp, file_bytes binary",
    "dealer_payments": (
        "payment_id bigint, periodo string, ordered_at timestamp, ruc string, "
        "amount_cents bigint, status string"
    ),
}

_AUDIT_NAMES = {
    "load_id": LOAD_ID,
    "received_at": INGESTED_AT,
    "source_file": SOURCE_FILE,
    "periodo": PERIOD,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def with_audit_names(df: DataFrame) -> DataFrame:
    """Rename delivery metadata columns to the audit column names used across the layers."""
    return df.withColumnsRenamed(_AUDIT_NAMES)
