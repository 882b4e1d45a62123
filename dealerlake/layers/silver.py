"""Silver layer: typed records with data quality flags, one per phone number, date and period.

Rules apply to whichever columns are present, so they work for every source. Invalid values are
set to null or flagged; the raw values remain in Bronze under the same ``_record_hash``.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, trim, when

from dealerlake.columns import (
    AMOUNTS,
    DEALER,
    EVENT_DATE,
    EVENT_TIME,
    INGESTED_AT,
    LABELS,
    PHONE,
    PHONE_DIGITS,
    RECORD_HASH,
    REQUEST_KEY,
    TAX_ID_HEADERS,
    quoted,
)
from dealerlake.functions.parsing import parse_amount
from dealerlake.functions.text import digits_only, national_number
from dealerlake.layers.bronze import get_latest_records

# Deduplication keeps the record that sorts highest on these columns for each request.
DEDUP_ORDER_COLUMNS = (EVENT_TIME, INGESTED_AT, RECORD_HASH)

QUALITY_COLUMNS = (
    "dq_tel_no_nulo",
    "dq_tel_len_9",
    "dq_fecha_valida",
    "dq_key_ok",
    "dq_score",
)

_TAX_ID_HEADER = "_tax_id_header"


def find_tax_id_columns(columns: Iterable[str]) -> list[str]:
    """Return the dealer tax id columns, ordered from lowest to highest precedence."""
    aliases = [header.lower() for header in TAX_ID_HEADERS]
    matches = (name for name in columns if name.lower() in aliases)
    return sorted(matches, key=lambda name: aliases.index(name.lower()))


def with_tax_id_header(raw_df: DataFrame) -> DataFrame:
    """Tag a file's rows with the name of its tax id column.

    When loads are read together, rows also get the other loads' columns, which must be ignored.
    """
    headers = ["", *find_tax_id_columns(raw_df.columns)]
    return raw_df.withColumn(_TAX_ID_HEADER, lit(headers[-1].lower()))


def _resolve_tax_id(headers: list[str]) -> Column:
    """Return the tax id from the row's tagged column, or the last non-null one if untagged."""
    tag = col(_TAX_ID_HEADER)
    values = [when(tag.isNull() | (tag == name.lower()), col(name)) for name in headers]
    return coalesce(*reversed(values))


@cache
def _build_key_columns(has_phone: bool) -> dict[str, Column]:
    return {
        EVENT_DATE: col("_fecha_evt"),
        EVENT_TIME: col("_hora_evt"),
        PHONE: (
            national_number("telf_cliente") if has_phone else lit(None).cast("string")
        ),
    }


@cache
def _build_typed_columns(
    has_header_tag: bool, *source_columns: str
) -> dict[str, Column]:
    original_names = {name.lower(): name for name in source_columns}
    typed_columns = {}
    for lower_name, name in original_names.items():
        if lower_name in AMOUNTS:
            typed_columns[lower_name] = parse_amount(name)
        elif lower_name != DEALER:
            typed_columns[lower_name if lower_name in LABELS else name] = trim(
                quoted(name)
            )
    tax_id_columns = find_tax_id_columns(source_columns)
    if tax_id_columns:
        typed_columns[DEALER] = digits_only(
            _resolve_tax_id(tax_id_columns) if has_header_tag else tax_id_columns[-1]
        )
    return typed_columns


@cache
def _build_quality_columns() -> dict[str, Column]:
    phone_length = coalesce(length(PHONE), lit(0))
    has_phone = phone_length > 0
    has_date = col(EVENT_DATE).isNotNull()
    checks = {
        "dq_tel_no_nulo": has_phone,
        "dq_tel_len_9": phone_length == PHONE_DIGITS,
        "dq_fecha_valida": has_date,
    }
    score = sum(passed.cast("int") for passed in checks.values())
    return {**checks, "dq_key_ok": has_phone & has_date, "dq_score": score}


def with_request_key(bronze_df: DataFrame) -> DataFrame:
    """Add the event date, event time and normalised phone number (null if the source has none)."""
    has_phone = "telf_cliente" in map(str.lower, bronze_df.columns)
    return bronze_df.withColumns(_build_key_columns(has_phone))


def with_typed_values(df: DataFrame) -> DataFrame:
    """Trim source strings, parse amounts and strip non-digits from the tax id.

    Known column names are lower-cased; other columns keep their original names.
    """
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    source_columns = (
        name for name in string_columns if not name.startswith("_") and name != PHONE
    )
    return df.withColumns(
        _build_typed_columns(_TAX_ID_HEADER in df.columns, *source_columns)
    )


def with_quality_flags(df: DataFrame) -> DataFrame:
    """Add data quality flags for the request key and a score from 0 to 3. Flags are never null."""
    return df.withColumns(_build_quality_columns())


def latest_per_request(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per request key, using ``within`` as extra grouping columns."""
    return get_latest_records(df, [*REQUEST_KEY, *within], DEDUP_ORDER_COLUMNS)


def clean(bronze_df: DataFrame) -> DataFrame:
    """Apply the Silver cleaning rules without deduplicating. Requires no shuffle."""
    return with_quality_flags(with_typed_values(with_request_key(bronze_df)))


def curate(bronze_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest record per request, then apply the cleaning rules.

    A period's snapshot gives the same result as its current rows: equal raw phone numbers
    normalise identically and both layers select the same record. Bronze deduplication can
    therefore be skipped, saving a shuffle.
    """
    latest_df = latest_per_request(with_request_key(bronze_df), within)
    return with_quality_flags(with_typed_values(latest_df))


def curate_keys(bronze_df: DataFrame) -> DataFrame:
    """Return the keys and quality flags ``curate`` would produce, for reports that need only those.

    They do not depend on which duplicate is kept, so two columns are read and nothing is hashed.
    """
    return with_quality_flags(
        with_request_key(bronze_df).select(*REQUEST_KEY).distinct()
    )
