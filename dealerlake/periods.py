"""Helpers for periods: the ``YYYY-MM`` months by which data is delivered, stored and rebuilt."""

import calendar
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealerlake.columns import PERIOD

DEFAULT_PERIOD = "2025-03"


def is_period(text: str) -> bool:
    return bool(re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text))


def validate_period(period: str) -> str:
    """Return ``period`` if it is a valid ``YYYY-MM`` month; otherwise raise ``ValueError``."""
    if not is_period(period):
        raise ValueError(f"period must be written YYYY-MM, got {period!r}")
    return period


def latest_period_end(periods: Iterable[str]) -> date:
    """Return the last day of the latest valid period, or ``date.min`` if there is none."""
    latest = max(filter(is_period, periods), default=None)
    if latest is None:
        return date.min
    year, month = map(int, latest.split("-"))
    return date(year, month, calendar.monthrange(year, month)[1])


def filter_period(df: DataFrame, period: str) -> DataFrame:
    """Filter to one period. On a stored table this prunes all other partitions."""
    return df.where(col(PERIOD) == period)


def list_periods(df: DataFrame, column: str = PERIOD) -> list[str]:
    """Return the sorted distinct periods in ``df``. Safe to collect: at most one row per month."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
