"""Registry of named reports that can be run against a stored lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dealerlake.analytics import (
    consolidation,
    customers,
    dashboards,
    dealers,
    linking,
    settlements,
    sketches,
)
from dealerlake.history import dimensions, lineage, revisions
from dealerlake.layers import silver
from dealerlake.layers.gold import FACT_TABLE_NAME
from dealerlake.marts import reports as marts
from dealerlake.models import anomalies, forecast, imputation, retention, segments
from dealerlake.periods import latest_period_end
from dealerlake.plans.lake import CURATED, CURRENT, GOLD_TABLES, HISTORY, SNAPSHOT, Lake
from dealerlake.plans.origins import origin_lake
from dealerlake.plans.sync import stored_deliveries
from dealerlake.quality import duplicates, monitors, outliers, payments, profiles, star

Report = Callable[[Lake, str], DataFrame]


def _make_mart_report(report_fn: Callable[..., DataFrame], *tables: str) -> Report:
    """Create a report that passes one period's tables, followed by the period, to ``report_fn``."""
    return lambda lake, period: report_fn(
        *(lake.read(name, [period]) for name in tables), period
    )


def _make_single_period_report(
    report_fn: Callable[..., DataFrame], *tables: str
) -> Report:
    """Create a report that passes one period's tables to ``report_fn``."""
    return lambda lake, period: report_fn(
        *(lake.read(name, [period]) for name in tables)
    )


def _make_cross_period_report(
    report_fn: Callable[..., DataFrame], *tables: str
) -> Report:
    """Create a report that reads all periods of the given tables."""
    return lambda lake, _: report_fn(*map(lake.read, tables))


def _make_cross_source_report(
    report_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Report:
    """Create a report that compares claims with the monthly report in a multi-source lake."""
    return lambda lake, _: report_fn(
        *(origin_lake(lake, origin).read(CURATED) for origin in ("report", "claims"))
    )


def _clawbacks(lake: Lake, _: str) -> DataFrame:
    return customers.compute_clawbacks(
        lake.read(CURATED), latest_period_end(lake.table(CURATED).periods())
    )


def _duplicate_keys(lake: Lake, period: str) -> DataFrame:
    layers = {name: lake.read(name, [period]) for name in (SNAPSHOT, CURRENT, CURATED)}
    for name in (SNAPSHOT, CURRENT):
        layers[name] = silver.with_request_key(layers[name])
    return marts.find_duplicate_keys(
        map(marts.rows_per_key, layers.values(), layers), period
    )


def _star_integrity(lake: Lake, period: str) -> DataFrame:
    return star.check_integrity(
        {name: lake.read(name, [period]) for name in GOLD_TABLES}
    )


def _dealer_segments(lake: Lake, _: str) -> DataFrame:
    return segments.segment_dealers(segments.build_dealer_profiles(lake.read(CURATED)))


REPORTS: dict[str, Report] = {
    "period-overview": _make_cross_period_report(marts.period_overview, CURATED),
    "top-customers": _make_mart_report(marts.top_customers, CURATED),
    "daily-totals": _make_mart_report(marts.daily_totals, FACT_TABLE_NAME),
    "channel-totals": _make_mart_report(
        marts.channel_totals, FACT_TABLE_NAME, "dim_canal"
    ),
    "top-dealers": _make_mart_report(marts.top_dealers, FACT_TABLE_NAME, "dim_entidad"),
    "headline-figures": _make_mart_report(marts.headline_figures, FACT_TABLE_NAME),
    "key-quality": _make_mart_report(marts.key_quality, CURATED),
    "repeated-keys": _duplicate_keys,
    "reconcile-counts": _make_mart_report(
        marts.reconcile_counts, CURATED, FACT_TABLE_NAME
    ),
    "column-profile": _make_single_period_report(profiles.column_profile, SNAPSHOT),
    "amount-losses": _make_single_period_report(profiles.amount_losses, SNAPSHOT),
    "key-formats": _make_single_period_report(profiles.key_formats, SNAPSHOT),
    "deduplication-losses": _make_single_period_report(
        duplicates.deduplication_losses, SNAPSHOT
    ),
    "tie-conflicts": _make_single_period_report(duplicates.tie_conflicts, SNAPSHOT),
    "recoverable-amounts": _make_single_period_report(
        payments.recoverable_amounts, SNAPSHOT
    ),
    "inconsistent-amounts": _make_single_period_report(
        payments.inconsistent_amounts, CURATED
    ),
    "dealer-scorecard": _make_single_period_report(monitors.dealer_scorecard, CURATED),
    "event-timing": _make_single_period_report(monitors.event_timing, CURATED),
    "outliers": _make_single_period_report(outliers.far_outliers, CURATED),
    "star-integrity": _star_integrity,
    "audit-sample": _make_single_period_report(star.stratified_sample, FACT_TABLE_NAME),
    "lineage": _make_single_period_report(
        lineage.trace_facts, FACT_TABLE_NAME, HISTORY
    ),
    "statements": _make_single_period_report(dealers.statements, CURATED),
    "concentration": _make_single_period_report(dealers.concentration, CURATED),
    "best-agents": _make_single_period_report(dealers.best_agents, CURATED),
    "amount-quantiles": _make_single_period_report(sketches.amount_quantiles, CURATED),
    "repeated-across-periods": _make_cross_period_report(
        duplicates.repeated_across_periods, CURATED
    ),
    "mix-drift": _make_cross_period_report(monitors.mix_drift, CURATED),
    "running-totals": _make_cross_period_report(dealers.running_totals, CURATED),
    "month-over-month": _make_cross_period_report(dealers.month_over_month, CURATED),
    "relapses": _make_cross_period_report(customers.relapses, CURATED),
    "clawbacks": _clawbacks,
    "cases": _make_cross_period_report(customers.cases, CURATED),
    "cohorts": _make_cross_period_report(customers.cohorts, CURATED),
    "totals-cube": _make_cross_period_report(dashboards.totals_cube, CURATED),
    "weekly-calendar": _make_cross_period_report(
        dashboards.weekly_calendar, FACT_TABLE_NAME, "dim_fecha", "dim_canal"
    ),
    "dealer-names": _make_cross_period_report(dimensions.dealer_name_versions, CURATED),
    "resolved-dealers": _make_cross_period_report(
        linking.resolve_dealers, "dim_entidad"
    ),
    "linked-customers": _make_cross_period_report(linking.link_customers, CURATED),
    "estimated-amounts": _make_cross_period_report(
        imputation.estimate_amounts, CURATED
    ),
    "dealer-segments": _dealer_segments,
    "forecast": lambda lake, period: forecast.forecast_daily_requests(
        lake.read(CURATED), period
    ),
    "retention-scores": lambda lake, period: retention.score_requests(
        lake.read(CURATED), period
    ),
    "load-audit": lambda lake, _: revisions.audit_loads(stored_deliveries(lake)),
    "fact-changes": lambda lake, _: revisions.compute_fact_changes(
        stored_deliveries(lake)
    ),
    "restatements": lambda lake, _: revisions.compute_dealer_restatements(
        stored_deliveries(lake)
    ),
}

CROSS_SOURCE_REPORTS: dict[str, Report] = {
    "reconciled-claims": _make_cross_source_report(consolidation.reconcile),
    "settlements": _make_cross_source_report(settlements.settle_claims),
    "anomaly-scores": _make_cross_source_report(anomalies.rank_dealers),
}
