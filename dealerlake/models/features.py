"""Feature expressions shared by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, upper


def category(name: str) -> Column:
    """Trim and uppercase a categorical column. Nulls become empty strings to match in joins."""
    trimmed = btrim(name, lit(" \t\N{NO-BREAK SPACE}"))
    return coalesce(upper(trimmed), lit("")).alias(name)
