"""Column names and types shared by all layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Metadata columns. A leading underscore excludes a column from trimming and from the record hash.
PERIOD = "_periodo"
LOAD_ID = "_load_id"
INGESTED_AT = "_ingestion_ts"
SOURCE_FILE = "_source_file"
RECORD_HASH = "_record_hash"

# Silver columns for a request's phone number, event date and time, and dealer.
PHONE = "telefono_cliente"
EVENT_DATE = "fecha_evento"
EVENT_TIME = "ts_evento"
DEALER = "ruc_entidad"

# The grain of Silver. Phone comes first because sorts compare a prefix of their first column.
REQUEST_KEY = (PHONE, EVENT_DATE, PERIOD)

# Source columns that the layers reference by name, case-insensitively.
KEY_FIELDS = ("telf_cliente", "fecha", "hora")
AMOUNTS = ("monto_total", "monto_operador", "monto_rp", "monto_retail", "total")
LABELS = (
    "entidad",
    "canal",
    "estado",
    "usuario",
    "ejecutivo",
    "nombre_cliente",
    "cliente",
)

# Source header variants for the dealer's tax id. The last one present takes precedence.
TAX_ID_HEADERS = ("Ruc_Entidad", "RUC_ENTIDAD", "RUC", "Ruc")

# The placeholder that agents enter when the customer's number is unknown.
PLACEHOLDER_PHONE = "999999999"
PHONE_DIGITS = 9

# Request status values in ``estado``.
CANCELLED = "BAJA"
RETAINED = "RETENIDO"
VOIDED = "ANULADO"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quoted(name: str) -> str:
    """Quote a source column name, which may contain dots, accents or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_source_columns(df: DataFrame) -> list[str]:
    """Return the non-metadata columns in schema order."""
    return [name for name in df.columns if not name.startswith("_")]


def require_columns(df: DataFrame, required: tuple[str, ...], table_name: str) -> None:
    """Raise an error listing all required columns missing from ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def with_optional_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add missing columns as typed nulls to keep the schema consistent across months."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df
