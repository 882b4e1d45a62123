"""Quarantine source rows that fail validation, before deduplication can drop them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    trim,
    when,
)

from dealerlake.columns import AMOUNTS, PERIOD, PHONE_DIGITS, RECORD_HASH
from dealerlake.functions.parsing import parse_amount
from dealerlake.functions.text import national_number
from dealerlake.operators.projection import computed_once
from dealerlake.plans.jobs import store_all
from dealerlake.plans.lake import get_layer_table
from dealerlake.storage.tables import Periods

QUARANTINE = "quarantine"
ACCEPTED = "accepted"


def with_failure_reasons(snapshot: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed rules, or an empty string if none fail."""
    phone_length = coalesce(length(national_number("telf_cliente")), lit(0))
    parse_failures = [
        (trim(name) != "") & parse_amount(name).isNull()
        for name in snapshot.columns
        if name.lower() in AMOUNTS
    ]
    rules = {
        "no_phone": phone_length == 0,
        "phone_length": ~phone_length.isin(0, PHONE_DIGITS),
        "bad_date": col("_fecha_evt").isNull(),
        "bad_amount": reduce(or_, parse_failures, lit(False)),
    }
    violations = (when(condition, reason) for reason, condition in rules.items())
    return computed_once(snapshot, reasons=concat_ws(",", *violations))


def split_snapshot(
    snapshot: DataFrame, base: str, periods: Periods = None
) -> DataFrame:
    """Write each row to the quarantine or accepted table, and return the quarantined rows."""
    flagged = with_failure_reasons(snapshot)
    is_invalid = col("reasons") != ""
    tables = {
        QUARANTINE: flagged.where(is_invalid),
        ACCEPTED: flagged.where(~is_invalid).drop("reasons"),
    }
    store_all(tables, base, periods)
    quarantine = get_layer_table(snapshot.sparkSession, base, QUARANTINE)
    return quarantine.declaring(flagged.schema).read(periods)


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Return one row per quarantined record, with the raw values to fix and an occurrence count."""
    group_keys = (
        PERIOD,
        RECORD_HASH,
        "telf_cliente",
        "fecha",
        "monto_total",
        "reasons",
    )
    return quarantine.groupBy(*group_keys).agg(count("*").alias("copies"))
