"""Validate each delivery before publishing, so that a period keeps its latest valid load."""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from dealerlake.columns import LOAD_ID, MONEY_TOTAL, PERIOD, REQUEST_KEY
from dealerlake.functions.measures import money_sum
from dealerlake.layers import gold, silver
from dealerlake.operators.places import with_row_position
from dealerlake.periods import list_periods
from dealerlake.plans import jobs, sync
from dealerlake.plans.lake import CURATED, HISTORY, Lake
from dealerlake.sources.deliveries import ARRIVAL_ORDER, Deliveries
from dealerlake.storage.scratch import temporary_tables
from dealerlake.storage.tables import PeriodTable

MIN_KEY_OK_PERCENT = 90
MIN_SIZE_PERCENT = 90

PUBLISHED = "published"

_VERDICT_SCHEMA = (
    f"load_id bigint, {PERIOD} string, curated_rows bigint, key_ok bigint, verdict string, "
    f"live_load_id bigint, live_facts bigint, live_amount {MONEY_TOTAL}"
)


class BuildInvariantError(RuntimeError):
    """Raised when a load's tables violate an invariant that must hold for any input."""


def verdict_table(lake: Lake) -> PeriodTable:
    """Return the audit table of each load's counts, verdict and its period's resulting live load."""
    return PeriodTable(lake.spark, f"{lake.base}/verdicts", _VERDICT_SCHEMA)


def publish_good_loads(
    deliveries: Deliveries,
    lake: Lake,
    min_key_ok_percent: float = MIN_KEY_OK_PERCENT,
    min_size_percent: float = MIN_SIZE_PERCENT,
) -> DataFrame:
    """Ingest all loads into history, publish each period's latest valid one, and return verdicts.

    A load is rejected as ``empty``, ``low_quality`` (low share of valid keys) or ``shrunk`` (too
    few rows relative to the previous published load). Loads are staged and validated in temporary
    tables. All loads of a period are re-evaluated when it gets a new one, to handle late arrivals.
    Verdicts are written last, so an interrupted run is reprocessed.
    """
    sync.sync(deliveries, lake, last_step=sync.INGESTED)
    verdicts = verdict_table(lake)
    loads = sync.ledger_of(lake).finished(sync.INGESTED)
    periods = list_periods(
        loads.join(verdicts.read(), col(LOAD_ID) == col("load_id"), "anti")
    )
    if not periods:
        return verdicts.read()

    with temporary_tables(lake.spark, "candidates") as stage:
        curated = stage(
            silver.curate(
                with_row_position(lake.read(HISTORY, periods)), within=[LOAD_ID]
            )
        )
        facts = stage(gold.build_fact_table(curated, LOAD_ID))
        counts = _count_rows_per_load(
            loads.where(col(PERIOD).isin(periods)), curated, facts
        )
        thresholds = (
            Fraction(str(percent)) / 100
            for percent in (min_key_ok_percent, min_size_percent)
        )
        evaluated_loads = list(
            _evaluate_loads(counts.orderBy(*ARRIVAL_ORDER).collect(), *thresholds)
        )

        live_by_period = {
            load[PERIOD]: load.load_id
            for load in evaluated_loads
            if load.verdict == PUBLISHED
        }
        is_live = col(LOAD_ID).isin(list(live_by_period.values()))
        live_curated = curated.where(is_live)
        live_facts = facts.where(is_live).drop(LOAD_ID)
        published = jobs.store(
            live_curated, lake.silver, CURATED, list(live_by_period), gather=False
        )
        star_tables = jobs.build_star_tables(published, list(live_by_period)) | {
            gold.FACT_TABLE_NAME: live_facts
        }
        jobs.store_all(star_tables, lake.gold, list(live_by_period))
    verdicts.replace(
        lake.spark.createDataFrame(evaluated_loads, _VERDICT_SCHEMA).coalesce(1),
        periods,
    )
    return verdicts.read()


def _count_rows_per_load(
    loads: DataFrame, curated: DataFrame, facts: DataFrame
) -> DataFrame:
    silver_counts = curated.groupBy(LOAD_ID).agg(
        count("*").alias("curated_rows"),
        count_if("dq_key_ok").alias("key_ok"),
        count_distinct(struct(*REQUEST_KEY)).alias("requests"),
    )
    gold_totals = facts.groupBy(LOAD_ID).agg(
        count("*").alias("facts"), money_sum("monto_total").alias("amount")
    )
    return (
        loads.join(silver_counts, LOAD_ID, "left")
        .join(gold_totals, LOAD_ID, "left")
        .fillna(0)
    )


def _evaluate_loads(
    loads: Iterable[Row], min_key_ok_ratio: Fraction, min_size_ratio: Fraction
) -> Iterator[Row]:
    """Yield a verdict per load. Requires arrival order, as each verdict depends on earlier ones."""
    live_by_period: dict[str, Row] = {}
    for load in loads:
        period = load[PERIOD]
        if not load.curated_rows:
            verdict = "empty"
        elif load.key_ok < min_key_ok_ratio * load.curated_rows:
            verdict = "low_quality"
        elif (
            period in live_by_period
            and load.curated_rows < min_size_ratio * live_by_period[period].curated_rows
        ):
            verdict = "shrunk"
        elif load.requests == load.curated_rows == load.facts:
            verdict, live_by_period[period] = PUBLISHED, load
        else:
            raise BuildInvariantError(
                f"load {load[LOAD_ID]} has {load.curated_rows} Silver rows, "
                f"{load.requests} distinct keys and {load.facts} facts"
            )
        live_load = live_by_period.get(period)
        yield Row(
            load_id=load[LOAD_ID],
            _periodo=period,
            curated_rows=load.curated_rows,
            key_ok=load.key_ok,
            verdict=verdict,
            live_load_id=live_load[LOAD_ID] if live_load else None,
            live_facts=live_load.facts if live_load else 0,
            live_amount=live_load.amount if live_load else Decimal(0),
        )
