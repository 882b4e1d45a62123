"""Detect incorrect commission payments caused by data entry and formatting errors."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

from dealerlake.columns import DEALER, PERIOD
from dealerlake.functions.measures import money_sum
from dealerlake.functions.parsing import parse_amount
from dealerlake.functions.text import blank_to_null
from dealerlake.layers import silver

SALES_TAX = Decimal("0.18")

# Shares are rounded individually, so their sum may be off by a few cents.
TOLERANCE = Decimal("0.05")


def inconsistent_amounts(
    curated: DataFrame, sales_tax: Decimal = SALES_TAX, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Count commissions that do not match their shares or taxed total, per dealer and period.

    If the shares and taxed total reconcile with each other but not with the commission, the
    commission was mistyped. ``overstated_amount`` is what this adds to the dealer's statement.
    """

    def exceeds_tolerance(left: Column, right: Column) -> Column:
        return F.abs(left - right) > tolerance

    commission = col("monto_total")
    gross = col("total")
    shares = col("monto_operador") + col("monto_rp") + col("monto_retail")
    split_mismatch = exceeds_tolerance(commission, shares)
    tax_mismatch = exceeds_tolerance(commission * (1 + sales_tax), gross)
    is_mistyped = (
        split_mismatch
        & tax_mismatch
        & ~exceeds_tolerance(shares * (1 + sales_tax), gross)
    )
    return curated.groupBy(PERIOD, blank_to_null(DEALER).alias(DEALER)).agg(
        count("*").alias("events"),
        count_if(split_mismatch).alias("split_mismatches"),
        count_if(tax_mismatch).alias("tax_mismatches"),
        count_if(is_mistyped).alias("mistyped"),
        money_sum(when(is_mistyped, commission - shares)).alias("overstated_amount"),
    )


def spreadsheet_amount(text: Column | str) -> Column:
    """Parse an amount with a currency prefix, thousands separators or accounting parentheses.

    A single point or comma is a decimal separator, as in Silver. Unsupported formats return null.
    """
    trimmed = regexp_replace(text, r"^\s+|\s+\z", "")
    without_currency = regexp_replace(trimmed, r"^([(+-]?)S/\.? *", "$1")
    signed = regexp_replace(without_currency, r"^\((\S*)\)\z", "-$1")

    def strip_grouping(thousands_sep: str, decimal_sep: str) -> Column:
        group = rf"[{thousands_sep}]\d{{3}}"
        is_grouped = signed.rlike(
            rf"^[+-]?\d{{1,3}}{group}(({group})*+[{decimal_sep}]\d+|({group})++)\z"
        )
        return when(is_grouped, replace(signed, lit(thousands_sep)))

    return parse_amount(
        coalesce(strip_grouping(".", ","), strip_grouping(",", "."), signed)
    )


def recoverable_amounts(snapshot: DataFrame) -> DataFrame:
    """Sum the commission that Silver rejects but lenient parsing recovers, per dealer and period.

    Silver parsing stays strict; this reports what dealers would be owed if those values were fixed.
    """
    requests = silver.latest_per_request(silver.with_request_key(snapshot))
    curated = silver.with_typed_values(
        requests.withColumn("_written", trim("monto_total"))
    )
    rejected = curated.where((col("_written") != "") & col("monto_total").isNull())
    return (
        rejected.withColumn("amount", spreadsheet_amount("_written"))
        .groupBy(PERIOD, blank_to_null(DEALER).alias(DEALER))
        .agg(
            count("*").alias("rejected"),
            count("amount").alias("recoverable"),
            money_sum("amount").alias("recoverable_amount"),
        )
    )
