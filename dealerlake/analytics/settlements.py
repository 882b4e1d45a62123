"""Reconciliation of dealer claims against the report, and of commissions against payments."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, struct, when

from dealerlake.analytics.customers import CLAWBACK_DAYS, relapses
from dealerlake.analytics.linking import TAX_ID_DIGITS, resolve_dealers
from dealerlake.columns import (
    DEALER,
    EVENT_DATE,
    MONEY_TOTAL,
    PERIOD,
    PHONE,
    REQUEST_KEY,
)
from dealerlake.functions.hashing import fingerprint
from dealerlake.functions.measures import money_sum, sum_counts
from dealerlake.functions.text import blank_to_null, digits_only, is_valid_phone
from dealerlake.layers import gold
from dealerlake.operators.stacking import union_by_name
from dealerlake.storage.scratch import materialize

CLAIM_STATUSES = (
    "granted",
    "repeated",
    "disputed",
    "unreported",
    "unverifiable",
    "without_key",
)

_REQUEST_JOIN_KEYS = [PHONE, EVENT_DATE]
_CENT = Decimal("0.01")


def match_claims(report: DataFrame, claims: DataFrame) -> DataFrame:
    """Left-join each claim to its request's reported ``payee`` and ``paid`` total.

    The join ignores period because requests are often reported one or more periods late. If a
    request has several report rows, the earliest with a dealer is used. ``is_reported`` is null
    unless the claim has both a date and a valid phone.
    """
    has_valid_key = is_valid_phone(PHONE) & col(EVENT_DATE).isNotNull()
    payee = blank_to_null(DEALER)
    credit = F.min(struct(payee.isNull(), PERIOD, payee.alias("payee"), "total")).alias(
        "credit"
    )
    credits = report.where(has_valid_key).groupBy(*_REQUEST_JOIN_KEYS).agg(credit)
    return claims.join(credits, _REQUEST_JOIN_KEYS, "left").select(
        *REQUEST_KEY,
        blank_to_null(DEALER).alias(DEALER),
        "dq_key_ok",
        col("total").alias("claimed"),
        when(has_valid_key, col("credit").isNotNull()).alias("is_reported"),
        "credit.payee",
        col("credit.total").alias("paid"),
    )


def settle_claims(report: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by status for each claiming dealer and period.

    Only the first claim from the dealer credited with a request is ``granted``. That dealer's later
    claims are ``repeated``, and other dealers' claims are ``disputed``. A claim is ``unverifiable``
    if its phone is a placeholder or malformed, or if either tax ID is missing.
    ``open_balance`` covers disputed and unreported claims, plus the difference between claimed and
    paid amounts on granted claims. Together with the granted, repeated and unchecked totals, it
    sums to ``claimed_total``.
    """
    claimant = col(DEALER)
    payee = col("payee")
    status = col("ruling")
    request_window = Window.partitionBy(*_REQUEST_JOIN_KEYS)
    first_payee_claim_period = F.min(when(claimant == payee, col(PERIOD))).over(
        request_window
    )
    status_expr = (
        when(~col("dq_key_ok"), "without_key")
        .when(col("is_reported").isNull() | claimant.isNull(), "unverifiable")
        .when(~col("is_reported"), "unreported")
        .when(payee.isNull(), "unverifiable")
        .when(payee != claimant, "disputed")
        .when(col(PERIOD) == first_payee_claim_period, "granted")
        .otherwise("repeated")
    )

    def sum_by_status(amount_col: str, *statuses: str) -> Column:
        return money_sum(when(status.isin(*statuses), col(amount_col)))

    open_balance = sum_by_status(
        "claimed", "granted", "disputed", "unreported"
    ) - sum_by_status("paid", "granted")
    return (
        match_claims(report, claims)
        .withColumn("ruling", status_expr)
        .groupBy(PERIOD, DEALER)
        .agg(
            count("*").alias("claims"),
            *(count_if(status == name).alias(name) for name in CLAIM_STATUSES),
            money_sum("claimed").alias("claimed_total"),
            sum_by_status("paid", "granted").alias("granted_total"),
            sum_by_status("claimed", "repeated").alias("repeated_total"),
            sum_by_status("claimed", "unverifiable", "without_key").alias(
                "unchecked_total"
            ),
            open_balance.cast(MONEY_TOTAL).alias("open_balance"),
        )
    )


def amounts_due(
    curated: DataFrame, payments: DataFrame, clawback_days: int = CLAWBACK_DAYS
) -> DataFrame:
    """Compute the amount due and running balance per canonical dealer and period.

    The amount due is commission minus clawbacks and payments. Dealers are resolved across name
    variants and tax IDs. Only payments with status ``paid`` are included; those with an unmatched
    tax ID are grouped under a null dealer key. Requests and payments are pre-aggregated before the
    dealer joins, so a large dealer does not become a hot key.
    """
    dealer_cols = (DEALER, "entidad")
    requests = materialize(
        curated.select(*REQUEST_KEY, *dealer_cols, "estado", "monto_total"), "curated"
    )
    dealers = materialize(
        resolve_dealers(gold.build_dealer_dimension(requests)), "dealers"
    )

    early_cancellations = relapses(requests, "entidad").where(
        col("days_kept") <= clawback_days
    )
    commission = union_by_name(
        source.groupBy(*dealer_cols, PERIOD).agg(F.sum("monto_total").alias(name))
        for name, source in (("earned", requests), ("clawback", early_cancellations))
    )
    commission = commission.withColumn("sk_entidad", fingerprint(*dealer_cols))
    commission = commission.join(
        dealers.select("sk_entidad", "dealer_key"), "sk_entidad"
    )

    tax_id_lookup = dealers.where(length(DEALER) == TAX_ID_DIGITS).select(
        DEALER, "dealer_key"
    )
    amount = col("amount_cents").cast("decimal(20,0)") * _CENT
    payment_totals = (
        payments.where(col("status") == "paid")
        .groupBy(digits_only("ruc").alias(DEALER), col("periodo").alias(PERIOD))
        .agg(count("*").alias("payments"), F.sum(amount).alias("paid"))
        .join(tax_id_lookup.distinct(), DEALER, "left")
    )

    due = (col("earned") - col("clawback") - col("paid")).cast(MONEY_TOTAL)
    cumulative_window = Window.partitionBy("dealer_key").orderBy(PERIOD)
    return (
        union_by_name([commission, payment_totals])
        .groupBy("dealer_key", PERIOD)
        .agg(
            money_sum("earned").alias("earned"),
            money_sum("clawback").alias("clawback"),
            sum_counts("payments").alias("payments"),
            money_sum("paid").alias("paid"),
        )
        .withColumns(
            {
                "due": due,
                "balance": F.sum(due).over(cumulative_window).cast(MONEY_TOTAL),
            }
        )
    )
