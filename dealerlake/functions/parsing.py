"""Strict parsers for dates, timestamps and amounts. Invalid input returns null.

Each parser validates the format first. This keeps results independent of the session
configuration and avoids a JVM exception for every malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    replace,
    try_to_timestamp,
    unix_seconds,
    when,
)

from dealerlake.functions.text import as_column

# Format of request timestamps in the source reports.
MINUTE_FORMAT = "dd/MM/yyyy HH:mm"

_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
_NUMBER_PATTERN = r"\s*+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)"


def parse_date(text: Column | str) -> Column:
    """Parse a zero-padded ``dd/MM/yyyy`` date with no leading or trailing characters.

    Casting the parts in ISO order is faster than ``to_date``, and involves no time zone.
    """
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), iso_date.try_cast("date"))


def parse_minute(text: Column | str) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` as a UTC timestamp, regardless of the session time zone."""
    text = as_column(text)
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(MINUTE_FORMAT + "X"))
    return when(text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d\z"), timestamp)


def to_utc_date(timestamp: Column | str, offset_minutes: int = 0) -> Column:
    """Return the UTC date of a timestamp plus an offset, regardless of the session time zone."""
    epoch_days = floor((unix_seconds(timestamp) + 60 * offset_minutes) / (24 * 60 * 60))
    return date_from_unix_date(epoch_days.cast("int"))


def parse_amount(text: Column | str, scale: int = 2) -> Column:
    """Parse a number with a decimal comma or point, rounding half away from zero.

    A sign, an exponent and surrounding whitespace are allowed. Currency symbols, thousands
    separators and numbers of more than 18 digits return null. Values in scientific notation that
    underflow the scale become zero without being expanded, since expansion could take minutes.
    """
    text = as_column(text)
    normalized = replace(text, lit(","), lit("."))
    underflows = F.abs(normalized.try_cast("double")) < 10.0 ** -(scale + 1)
    validated = when(text.rlike(rf"^{_NUMBER_PATTERN}\s*\z"), normalized).when(
        text.rlike(rf"^{_NUMBER_PATTERN}[eE][+-]?\d++\s*\z"),
        when(underflows, "0").otherwise(normalized),
    )
    return validated.try_cast(f"decimal(18,{scale})")
