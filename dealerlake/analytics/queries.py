"""Entry points that run each analytics query on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.analytics import (
    customers,
    dashboards,
    dealers,
    linking,
    settlements,
    sketches,
)
from dealerlake.columns import REQUEST_KEY
from dealerlake.layers import gold, silver, views
from dealerlake.periods import latest_period_end, list_periods
from dealerlake.plans.jobs import store
from dealerlake.plans.lake import create_scratch_lake
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.sources.inputs import read_input
from dealerlake.storage.scratch import materialize


def commission_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dealer's monthly commission statement."""
    return dealers.write_statements(
        views.read_curated(spark, data_dir), create_scratch_lake(spark).gold
    )


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's daily commission with month-to-date and trailing seven-day totals."""
    return dealers.running_totals(views.read_curated(spark, data_dir))


def entity_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dealer's requests and commission with the previous period."""
    return dealers.month_over_month(views.read_curated(spark, data_dir))


def entity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all dealers by commission in each period, with cumulative shares."""
    return dealers.concentration(views.read_curated(spark, data_dir))


def agent_retention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by retentions per dealer and period."""
    return dealers.best_agents(views.read_curated(spark, data_dir))


def retention_relapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phone's next cancellation after each paid retention."""
    return customers.relapses(views.read_curated(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning customers per cohort (first period seen) and period."""
    return customers.cohorts(views.read_curated_keys(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every combination of period, channel and outcome."""
    snapshot_count = views.snapshot(spark, data_dir).count()
    return dashboards.totals_cube(
        views.read_curated(spark, data_dir), expected_rows=snapshot_count
    )


def weekly_channel_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per week and channel using the date and channel dimensions."""
    projected = views.read_curated(spark, data_dir).select(
        *REQUEST_KEY, "canal", "monto_total"
    )
    curated = materialize(projected, "curated")
    return dashboards.weekly_calendar(
        gold.build_fact_table(curated),
        gold.build_date_dimension(curated),
        gold.build_channel_dimension(curated),
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per period and channel, and estimate unique customers from the sketches."""
    hll_sketches = sketches.build_customer_sketches(views.read_curated(spark, data_dir))
    return sketches.estimate_unique_customers(
        store(hll_sketches, create_scratch_lake(spark).gold, "phone_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of commission per period and channel."""
    return sketches.amount_quantiles(views.read_curated(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among phones, tax IDs and logins across the full history."""
    return sketches.find_frequent_keys(silver.clean(views.history(spark, data_dir)))


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dealer dimension members to canonical dealers."""
    return linking.resolve_dealers(
        gold.build_dealer_dimension(views.read_curated(spark, data_dir))
    )


def customer_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link phone lines through shared account codes."""
    return linking.link_customers(views.read_curated(spark, data_dir))


def retention_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each dealer's commission for retentions that were cancelled within 90 days."""
    as_of = latest_period_end(list_periods(read_deliveries(spark, data_dir).loads))
    return customers.compute_clawbacks(views.read_curated(spark, data_dir), as_of)


def cancellation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's requests into cases."""
    return customers.cases(views.read_curated(spark, data_dir))


def claim_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dealer's claims against the amounts credited to it in the monthly report."""
    report = views.read_curated(spark, data_dir)
    claims = views.read_curated_claims(spark, data_dir)
    return settlements.settle_claims(report, claims)


def dealer_amounts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amount due per dealer and period, net of clawbacks and payments."""
    payments = read_input(spark, data_dir, "dealer_payments")
    amounts_due = settlements.amounts_due(views.read_curated(spark, data_dir), payments)
    return store(amounts_due, create_scratch_lake(spark).gold, "amounts_due")
