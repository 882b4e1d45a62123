"""Period report queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.columns import DEALER, REQUEST_KEY
from dealerlake.layers import gold, silver, views
from dealerlake.marts import reports
from dealerlake.periods import DEFAULT_PERIOD
from dealerlake.plans.jobs import store
from dealerlake.plans.lake import CURATED, create_scratch_lake
from dealerlake.storage.scratch import materialize


def mart_period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct phone count and event date range for each period."""
    return reports.period_overview(views.read_curated_keys(spark, data_dir))


def mart_top_customers(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top 50 phone numbers by request count for a period."""
    return reports.top_customers(
        views.read_curated_keys(spark, data_dir, period), period
    )


def mart_daily(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily request and commission totals for a period."""
    return reports.daily_totals(views.facts(spark, data_dir, period), period)


def _materialize_curated(
    spark: SparkSession, data_dir: str, period: str, *dimension_cols: str
) -> DataFrame:
    """Materialize the Silver columns for the fact table and one dimension to compute them once."""
    curated = views.read_curated(spark, data_dir, period)
    return materialize(
        curated.select(*REQUEST_KEY, "monto_total", *dimension_cols), "curated"
    )


def mart_by_channel(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return a period's request and commission totals by channel, using the channel dimension."""
    curated = _materialize_curated(spark, data_dir, period, "canal")
    return reports.channel_totals(
        gold.build_fact_table(curated), gold.build_channel_dimension(curated), period
    )


def mart_by_entity(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top 50 dealers by request count for a period, using the dealer dimension."""
    curated = _materialize_curated(spark, data_dir, period, DEALER, "entidad")
    return reports.top_dealers(
        gold.build_fact_table(curated), gold.build_dealer_dimension(curated), period
    )


def mart_period_kpi(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return a period's KPIs: request count, commission and average ticket."""
    return reports.headline_figures(views.facts(spark, data_dir, period), period)


def mart_quality(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the share of a period's Silver rows that have a valid key."""
    return reports.key_quality(views.read_curated_keys(spark, data_dir, period), period)


def mart_duplicate_check(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return a period's most duplicated keys in the snapshot, the current rows and Silver."""
    snapshot = views.snapshot(spark, data_dir, period)
    curated_key_counts = reports.rows_per_key(silver.curate(snapshot), CURATED)
    return reports.find_duplicate_keys(
        [reports.count_bronze_rows_per_key(snapshot), curated_key_counts], period
    )


def mart_reconcile(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Write a period's Silver and fact tables to a scratch lake and reconcile their row counts."""
    lake = create_scratch_lake(spark)
    curated = store(
        views.read_curated(spark, data_dir, period), lake.silver, CURATED, [period]
    )
    facts = store(
        gold.build_fact_table(curated), lake.gold, gold.FACT_TABLE_NAME, [period]
    )
    return reports.reconcile_counts(curated, facts, period)
