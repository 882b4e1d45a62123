"""Bronze layer: raw source records with audit columns."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, unhex

from dealerlake.columns import (
    KEY_FIELDS,
    PERIOD,
    RECORD_HASH,
    quoted,
    require_columns,
    get_source_columns,
)
from dealerlake.functions.hashing import fingerprint
from dealerlake.functions.parsing import parse_date, parse_minute
from dealerlake.operators.places import PLACE, deduplicate_by_position, has_row_position
from dealerlake.operators.ranking import keep_latest


@cache
def event_columns() -> dict[str, Column]:
    """Parse the event date and minute-precision time from the untrimmed ``fecha`` and ``hora``."""
    return {
        "_fecha_evt": parse_date("fecha"),
        "_hora_evt": parse_minute(concat_ws(" ", "fecha", "hora")),
    }


@cache
def _record_hash(*columns: str) -> Column:
    return fingerprint(*columns)


def add_derived_columns(raw_df: DataFrame) -> DataFrame:
    """Add the event date, event time and record hash, and convert empty strings to null.

    The hash covers the source columns in order and excludes metadata columns, so it is stable
    across loads.
    """
    require_columns(raw_df, KEY_FIELDS, "the delivery")
    source_columns = [quoted(name) for name in get_source_columns(raw_df)]
    hashed_df = raw_df.withColumn(RECORD_HASH, _record_hash(*source_columns))
    return hashed_df.replace("", None, subset=source_columns).withColumns(
        event_columns()
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ranked by ``order_by``, which ends with the record hash.

    If ``df`` has row positions (see ``with_row_position``), only the key, ordering and position
    columns are shuffled, and only for duplicate keys. A second scan then fetches the selected
    records. Without row positions, full rows are shuffled.
    """
    if not has_row_position(df):
        return keep_latest(df, keys, order_by)

    def select_latest(duplicates_df: DataFrame) -> DataFrame:
        compact_df = duplicates_df.withColumn(RECORD_HASH, unhex(RECORD_HASH))
        return keep_latest(
            compact_df.select(*keys, *order_by, *PLACE), keys, [*order_by, *PLACE]
        )

    return deduplicate_by_position(df, keys, select_latest)


def current_rows(snapshot: DataFrame) -> DataFrame:
    """Return the latest record for each raw phone number, event date and period.

    Times have no seconds, so ties are common. The greatest hash breaks them deterministically.
    """
    keys = ["telf_cliente", "_fecha_evt", PERIOD]
    return get_latest_records(snapshot, keys, ["_hora_evt", RECORD_HASH])
