"""Queries that run the data quality checks on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.columns import DEALER, EVENT_TIME, REQUEST_KEY
from dealerlake.layers import gold, views
from dealerlake.quality import (
    duplicates,
    monitors,
    outliers,
    payments,
    profiles,
    quarantine,
    star,
)
from dealerlake.storage.scratch import materialize, create_scratch_dir


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dealer's data quality per period."""
    return monitors.dealer_scorecard(views.read_curated(spark, data_dir))


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the snapshot into accepted and quarantined rows, and list the invalid records."""
    base = create_scratch_dir(spark, "quality")
    quarantined = quarantine.split_snapshot(views.snapshot(spark, data_dir), base)
    return quarantine.summarize_quarantine(quarantined)


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable amounts per period and column."""
    return profiles.amount_losses(views.snapshot(spark, data_dir))


def key_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phone, date and time formats found in the source data."""
    return profiles.key_formats(views.snapshot(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per period."""
    return profiles.column_profile(views.snapshot(spark, data_dir))


def dedup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and commission removed by Bronze and Silver deduplication."""
    return duplicates.deduplication_losses(views.snapshot(spark, data_dir))


def dedup_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose payout is decided only by the deduplication tie-breaker."""
    return duplicates.tie_conflicts(views.snapshot(spark, data_dir))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and dimension tables, and check their referential integrity."""
    keys = views.read_curated(spark, data_dir).select(
        *REQUEST_KEY, EVENT_TIME, DEALER, "entidad", "canal"
    )
    return star.check_integrity(gold.build_star_schema(materialize(keys, "curated")))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each period's report by event month to show late-arriving events."""
    return monitors.event_timing(views.read_curated(spark, data_dir))


def cross_period_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests reported in more than one period, which may be paid twice."""
    return duplicates.repeated_across_periods(views.read_curated(spark, data_dir))


def period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in channels, outcomes, reasons and dealers between periods."""
    return monitors.mix_drift(views.read_curated(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme commission outliers within each period and channel."""
    return outliers.far_outliers(views.read_curated(spark, data_dir))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    salt: str = star.SAMPLE_SALT,
    size: int = star.SAMPLE_SIZE,
) -> DataFrame:
    """Return a deterministic sample of facts, stratified by period and channel."""
    facts = views.facts(spark, data_dir).select(*star.SAMPLE_COLUMNS)
    return star.stratified_sample(materialize(facts, "facts"), salt, size)


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dealer's commissions that do not match their shares or taxed total."""
    return payments.inconsistent_amounts(views.read_curated(spark, data_dir))


def amount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each dealer's commission rejected due to currency symbols, separators or parentheses."""
    return payments.recoverable_amounts(views.snapshot(spark, data_dir))
