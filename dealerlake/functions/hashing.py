"""Deterministic record hashes and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    lit,
    lower,
    sha2,
    timestamp_add,
    unix_seconds,
)

SEPARATOR = "||"


def fingerprint_array(values: Column | str) -> Column:
    """Return the hex SHA-256 of a string array joined by ``||``, with nulls as empty strings."""
    return sha2(array_join(values, SEPARATOR, null_replacement=""), 256)


def fingerprint(*columns: Column | str) -> Column:
    """Return the hex SHA-256 of string columns joined by ``||``, with nulls as empty strings."""
    return fingerprint_array(array(*columns))


def hash_to_hex(digest: Column | str) -> Column:
    """Convert a binary hash to a lowercase hex string."""
    return lower(F.hex(digest))


def format_date(date_col: str) -> Column:
    """Format a date as ``yyyy-MM-dd``, the format used when hashing keys."""
    return col(date_col).cast("string")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
