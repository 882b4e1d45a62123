"""Column expressions for cleaning and validating source strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    upper,
    when,
)

from dealerlake.columns import PLACEHOLDER_PHONE, PHONE_DIGITS

COUNTRY_CODE = "51"


def as_column(column: Column | str) -> Column:
    """Accept a column or a column name, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that missing values have a single representation."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that a value is neither null nor empty. The result is never null."""
    return coalesce(as_column(text) != "", lit(False))


def label(text: Column | str) -> Column:
    """Uppercase a category for case-insensitive comparison, converting empty strings to null."""
    return upper(blank_to_null(text))


def digits_only(text: Column | str) -> Column:
    """Keep only ASCII digits. A string with no digits becomes empty, and null stays null."""
    text = as_column(text)
    return when(text.rlike("[^0-9]"), regexp_replace(text, "[^0-9]+", "")).otherwise(
        text
    )


def national_number(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, and the country code if nine digits follow it.

    Most numbers are already clean and skip both regex replacements.
    """
    phone = as_column(phone)
    national_pattern = rf"[0-9]{{{PHONE_DIGITS}}}\z"
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(phone.rlike(f"^{national_pattern}"), phone).otherwise(
        regexp_replace(digits, f"^{COUNTRY_CODE}(?={national_pattern})", "")
    )


def is_valid_phone(phone: Column | str) -> Column:
    """Check that a normalized phone number has nine digits and is not the placeholder."""
    phone = as_column(phone)
    return (length(phone) == PHONE_DIGITS) & (phone != PLACEHOLDER_PHONE)


def month_text(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, matching the period format."""
    return as_column(date).cast("string").substr(1, 7)


def shape(text: Column | str) -> Column:
    """Return a value's format pattern, masking ASCII digits as ``9`` and ASCII letters as ``A``."""
    masks = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, masks)
