"""Gold layer: a star schema with one fact per request and four dimensions, all scoped by period.

Surrogate keys are hashes of natural keys, so the fact table needs no lookup or shuffle, and
a date, phone number or dealer has the same key across periods and sources.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, day, dayname, lit, month, weekofyear, year

from dealerlake.columns import (
    AMOUNTS,
    DEALER,
    EVENT_DATE,
    EVENT_TIME,
    INGESTED_AT,
    MONEY,
    PERIOD,
    PHONE,
    RECORD_HASH,
    SOURCE_FILE,
    require_columns,
    with_optional_columns,
)
from dealerlake.functions.hashing import format_date, fingerprint, format_utc_timestamp
from dealerlake.functions.text import month_text

FACT_TABLE_NAME = "fact_bajas_retenciones"

# Repartitions a DataFrame without changing its rows.
LayoutTransform = Callable[[DataFrame], DataFrame]

# The surrogate key that joins the fact table to each dimension.
DIMENSION_KEYS = {
    "dim_fecha": "sk_fecha",
    "dim_cliente": "sk_cliente",
    "dim_entidad": "sk_entidad",
    "dim_canal": "sk_canal",
}

SCHEMAS = {
    "dim_fecha": (
        "fecha date, sk_fecha string, anio int, mes int, dia int, anio_mes string, "
        "dia_semana string, semana_anio int, _periodo string"
    ),
    "dim_cliente": "telefono string, sk_cliente string, _periodo string",
    "dim_entidad": "ruc_entidad string, entidad string, sk_entidad string, _periodo string",
    "dim_canal": "canal string, sk_canal string, _periodo string",
    FACT_TABLE_NAME: (
        "fact_id string, sk_fecha string, sk_cliente string, sk_entidad string, sk_canal string, "
        "fecha date, telefono string, ts_evento timestamp, "
        + "".join(f"{amount} {MONEY}, " for amount in AMOUNTS)
        + "conteo_evento int, _record_hash string, _source_file string, "
        "_ingestion_ts timestamp, _periodo string"
    ),
}

_OPTIONAL_COLUMNS = {
    EVENT_TIME: "timestamp",
    DEALER: "string",
    "entidad": "string",
    "canal": "string",
    **dict.fromkeys(AMOUNTS, MONEY),
    RECORD_HASH: "string",
    SOURCE_FILE: "string",
    INGESTED_AT: "timestamp",
}


def _prepare_requests(silver_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename Silver columns to their Gold names and add any missing optional columns."""
    require_columns(silver_df, (PHONE, EVENT_DATE), "the curated table")
    return with_optional_columns(silver_df, _OPTIONAL_COLUMNS).select(
        col(EVENT_DATE).alias("fecha"),
        col(PHONE).alias("telefono"),
        *_OPTIONAL_COLUMNS,
        PERIOD,
        *extra_columns,
    )


@cache
def _surrogate_key(name: str) -> Column:
    natural_keys = {
        "fact_id": [
            "telefono",
            format_date("fecha"),
            format_utc_timestamp(EVENT_TIME),
            PERIOD,
        ],
        "sk_fecha": [format_date("fecha")],
        "sk_cliente": ["telefono"],
        "sk_entidad": [DEALER, "entidad"],
        "sk_canal": ["canal"],
    }
    return fingerprint(*natural_keys[name]).alias(name)


def _get_dimension_members(silver_df: DataFrame, *natural_key: str) -> DataFrame:
    """Return the distinct values of a natural key in each period.

    Empty strings are converted to null because both hash to the same surrogate key. Keeping
    them as separate members would double-count their facts in a join.
    """
    keys_df = _prepare_requests(silver_df).select(*natural_key, PERIOD)
    return keys_df.replace("", None, subset=list(natural_key)).distinct()


def build_date_dimension(silver_df: DataFrame) -> DataFrame:
    """Build the dimension of request dates, with calendar attributes and ISO week."""
    dates_df = _get_dimension_members(silver_df, "fecha").dropna(subset="fecha")
    return dates_df.select(
        "fecha",
        _surrogate_key("sk_fecha"),
        year("fecha").alias("anio"),
        month("fecha").alias("mes"),
        day("fecha").alias("dia"),
        month_text("fecha").alias("anio_mes"),
        dayname("fecha").alias("dia_semana"),
        weekofyear("fecha").alias("semana_anio"),
        PERIOD,
    )


def build_customer_dimension(
    silver_df: DataFrame, apply_layout: LayoutTransform | None = None
) -> DataFrame:
    """Build the customer dimension from normalised phone numbers, excluding nulls.

    ``apply_layout`` runs before the surrogate keys are added, as they make up most of the row size.
    """
    phones_df = _get_dimension_members(silver_df, "telefono").dropna(subset="telefono")
    if apply_layout:
        phones_df = apply_layout(phones_df)
    return phones_df.select("telefono", _surrogate_key("sk_cliente"), PERIOD)


def build_dealer_dimension(
    silver_df: DataFrame, apply_layout: LayoutTransform | None = None
) -> DataFrame:
    """Build the dealer dimension from exact (tax id, name) pairs. Either value may be null.

    ``apply_layout`` runs before the surrogate keys are added.
    """
    dealers_df = _get_dimension_members(silver_df, DEALER, "entidad")
    if apply_layout:
        dealers_df = apply_layout(dealers_df)
    return dealers_df.select(DEALER, "entidad", _surrogate_key("sk_entidad"), PERIOD)


def build_channel_dimension(silver_df: DataFrame) -> DataFrame:
    """Build the channel dimension from exact names. Missing channels share one unknown member."""
    return _get_dimension_members(silver_df, "canal").select(
        "canal", _surrogate_key("sk_canal"), PERIOD
    )


def build_fact_table(silver_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact row per Silver row, with ``extra_columns`` appended."""
    return _prepare_requests(silver_df, *extra_columns).select(
        _surrogate_key("fact_id"),
        *map(_surrogate_key, DIMENSION_KEYS.values()),
        "fecha",
        "telefono",
        EVENT_TIME,
        *AMOUNTS,
        lit(1).alias("conteo_evento"),
        RECORD_HASH,
        SOURCE_FILE,
        INGESTED_AT,
        PERIOD,
        *extra_columns,
    )


def build_dimensions(
    silver_df: DataFrame, apply_layout: LayoutTransform | None = None
) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by table name.

    ``apply_layout`` is used only for the customer and dealer dimensions, which grow with the data.
    """
    return {
        "dim_fecha": build_date_dimension(silver_df),
        "dim_cliente": build_customer_dimension(silver_df, apply_layout),
        "dim_entidad": build_dealer_dimension(silver_df, apply_layout),
        "dim_canal": build_channel_dimension(silver_df),
    }


def build_star_schema(
    silver_df: DataFrame, apply_layout: LayoutTransform | None = None
) -> dict[str, DataFrame]:
    """Build the five Gold tables, keyed by table name."""
    return build_dimensions(silver_df, apply_layout) | {
        FACT_TABLE_NAME: build_fact_table(silver_df)
    }
