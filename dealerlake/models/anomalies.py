"""Rank dealers with unusually high commissions, outcome rates or claims for fraud review.

Each signal is a mean over a dealer's requests or claims in a period. It is converted to two
z-scores: one against the period's other dealers and one against the dealer's own history. Both
account for the sampling variance of small dealers, and the first also for between-dealer
variance, as in a funnel plot with overdispersion (Spiegelhalter, 2005).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hypot,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    upper,
    when,
)

from dealerlake.analytics.settlements import match_claims
from dealerlake.columns import DEALER, PERIOD, PHONE, RETAINED, VOIDED
from dealerlake.functions.measures import sum_counts
from dealerlake.functions.text import is_non_empty, is_valid_phone
from dealerlake.operators.groups import with_running_sums
from dealerlake.storage.scratch import materialize, freeze_summary

# Pseudo-observations that shrink each dealer toward the mean, so that a single outlier from a
# low-volume dealer does not outrank a consistent pattern.
PRIOR_OBSERVATIONS = 10


def aggregate_signals(report: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each signal's count ``n``, ``sum`` and sum of ``squares`` per dealer and period.

    Ticket amounts are log-transformed to limit the impact of misplaced decimal separators.
    """

    def unpivot_signals(df: DataFrame, **signals: Column) -> DataFrame:
        values = (value.cast("double").alias(name) for name, value in signals.items())
        return df.select(DEALER, PERIOD, *values).unpivot(
            [DEALER, PERIOD], None, "signal", "x"
        )

    outcome, x = upper("estado"), col("x")
    request_signals = unpivot_signals(
        report,
        ticket=log1p(F.abs("monto_total")),
        retained=outcome == RETAINED,
        voided=outcome == VOIDED,
        untraceable_line=~is_valid_phone(PHONE).eqNullSafe(True),
    )
    claim_signals = unpivot_signals(
        match_claims(report, claims),
        unreported_claim=~col("is_reported"),
        inflated_claim=col("claimed") > col("paid"),
    )
    return (
        request_signals.union(claim_signals)
        .where(is_non_empty(DEALER) & x.isNotNull())
        .groupBy(DEALER, PERIOD, "signal")
        .agg(
            count("*").alias("n"), F.sum(x).alias("sum"), F.sum(x * x).alias("squares")
        )
    )


def compute_peer_baselines(totals: DataFrame) -> DataFrame:
    """Compute the mean (``norm``), ``variance`` and ``between`` variance per signal and period.

    ``between`` is the DerSimonian-Laird moment estimate of between-dealer variance.
    """
    n, total = col("n").cast("double"), col("sum")
    mean = F.sum(total) / F.sum(n)
    variance = greatest(F.sum("squares") / F.sum(n) - mean * mean, lit(0.0))
    excess_variation = (
        F.sum(total * total / n) - F.sum(total) * mean - (count("*") - 1) * variance
    )
    between_variance = try_divide(excess_variation, F.sum(n) - F.sum(n * n) / F.sum(n))
    return totals.groupBy(PERIOD, "signal").agg(
        mean.alias("norm"),
        variance.alias("variance"),
        greatest(between_variance, lit(0.0)).alias("between"),
    )


def _one_sided_z_score(difference: Column, variance: Column) -> Column:
    """Return the z-score, or zero if it is negative or undefined."""
    return greatest(try_divide(difference, sqrt(variance)), lit(0.0))


def rank_dealers(report: DataFrame, claims: DataFrame) -> DataFrame:
    """Score and rank all dealers in each period, reporting each dealer's strongest signal."""
    totals = materialize(aggregate_signals(report, claims), "signals")
    n, variance = col("n"), col("variance")
    residual_sum = col("sum") - n * col("norm")
    weight = n + PRIOR_OBSERVATIONS
    deviation = residual_sum / weight
    # Measure each past period against its own mean so that campaigns do not cause false positives.
    history_window = Window.partitionBy(DEALER, "signal").orderBy(PERIOD)
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    past_weight = F.sum(n).over(history_window) + PRIOR_OBSERVATIONS
    past_deviation = F.sum(residual_sum).over(history_window) / past_weight
    scored = totals.join(
        freeze_summary(compute_peer_baselines(totals)), [PERIOD, "signal"]
    ).withColumns(
        {
            "peer": _one_sided_z_score(deviation, variance / weight + col("between")),
            "past": _one_sided_z_score(
                deviation - past_deviation, variance / weight + variance / past_weight
            ),
        }
    )

    def l2_norm(score: Column) -> Column:
        return F.round(sqrt(F.sum(score * score)), 4)

    def count_observations(signal: str) -> Column:
        return sum_counts(n, col("signal") == signal)

    signal_score = F.round(hypot("peer", "past"), 6)
    dealer_scores = scored.groupBy(PERIOD, DEALER).agg(
        count_observations("untraceable_line").alias("events"),
        count_observations("unreported_claim").alias("claims"),
        l2_norm(col("peer")).alias("peer_score"),
        l2_norm(col("past")).alias("history_score"),
        l2_norm(signal_score).alias("anomaly_score"),
        F.max(when(signal_score > 0, struct(signal_score, "signal")))["signal"].alias(
            "main_signal"
        ),
    )
    order_by = [desc("anomaly_score"), DEALER]
    ranked = with_running_sums(dealer_scores, [PERIOD], order_by, rank_no=lit(1))
    return ranked.select(*dealer_scores.columns, "rank_no")
