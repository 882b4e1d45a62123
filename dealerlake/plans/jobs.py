"""Bronze, Silver and Gold jobs, and the monthly pipeline that runs them in order.

Layers share data only through stored tables, so each job can be scheduled and rerun independently.
"""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from dealerlake.columns import INGESTED_AT, LOAD_ID, PERIOD
from dealerlake.layers import bronze, gold, silver
from dealerlake.operators.places import with_row_position
from dealerlake.periods import DEFAULT_PERIOD, validate_period
from dealerlake.plans.lake import (
    CURATED,
    CURRENT,
    HISTORY,
    SNAPSHOT,
    Lake,
    get_layer_table,
)
from dealerlake.session import run_concurrently
from dealerlake.sources.deliveries import Deliveries
from dealerlake.sources.tsv import DEFAULT_DIALECT, Dialect, read_tsv
from dealerlake.sources.zone import REPORT_SOURCE, list_landed_periods, landing_path
from dealerlake.storage.scratch import freeze_summary
from dealerlake.storage.tables import Periods, gathered

# These are derived from a stored table without a shuffle, or clustered by ``build_star_tables``.
_PERIOD_CLUSTERED_TABLES = (
    SNAPSHOT,
    CURRENT,
    gold.FACT_TABLE_NAME,
    "dim_cliente",
    "dim_entidad",
)


def _normalize_periods(periods: str | Periods) -> Periods:
    return [validate_period(periods)] if isinstance(periods, str) else periods


def store(
    df: DataFrame,
    layer_base: str,
    name: str,
    periods: Periods = None,
    gather: bool = True,
) -> DataFrame:
    """Overwrite period partitions of a layer's table with ``df``, and read them back.

    Set ``gather=False`` to skip clustering by period when no shuffle has mixed the periods.
    """
    table = get_layer_table(df.sparkSession, layer_base, name).declaring(df.schema)
    table.replace(gathered(df, periods) if gather else df, periods)
    return table.read(periods)


def store_all(
    tables: dict[str, DataFrame], layer_base: str, periods: Periods = None
) -> None:
    """Overwrite period partitions of several independent tables in a layer concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(
            get_layer_table(spark, layer_base, name).replace,
            df if name in _PERIOD_CLUSTERED_TABLES else gathered(df, periods),
            periods,
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)


def build_star_tables(
    curated: DataFrame, periods: Periods = None
) -> dict[str, DataFrame]:
    """Build the five Gold tables from stored Silver rows, partitioned as ``store_all`` expects."""
    return gold.build_star_schema(curated, partial(gathered, periods=periods))


def activate_loads(
    history: DataFrame,
    loads: dict[str, int],
    bronze_base: str,
    names: Sequence[str] = (SNAPSHOT, CURRENT),
) -> None:
    """Overwrite each given period's snapshot and current rows from its load, even if empty."""
    snapshot = history.where(col(LOAD_ID).isin(list(loads.values())))
    builders = {
        SNAPSHOT: lambda: snapshot,
        CURRENT: lambda: bronze.current_rows(with_row_position(snapshot)),
    }
    store_all({name: builders[name]() for name in names}, bronze_base, list(loads))


def _ingest(df: DataFrame, active_loads: dict[str, int], bronze_base: str) -> None:
    """Append to the history table, then derive the snapshot and current tables from it.

    This parses the text only once and gives a load the same metadata columns in all three tables.
    """
    history = get_layer_table(df.sparkSession, bronze_base, HISTORY).declaring(
        df.schema
    )
    history.append(df)
    activate_loads(history.read(list(active_loads)), active_loads, bronze_base)


def ingest_file(
    spark: SparkSession,
    raw_path: str,
    bronze_base: str,
    period: str = DEFAULT_PERIOD,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Append a period's report to the history, and overwrite its snapshot and current rows.

    Each run creates a new load, using the start time as its load ID and ingestion timestamp.
    """
    validate_period(period)
    load_id = time.time_ns() // 1000
    raw_df = read_tsv(spark, raw_path, dialect)
    audit_columns = {
        LOAD_ID: lit(load_id),
        INGESTED_AT: timestamp_micros(lit(load_id)),
        PERIOD: lit(period),
    }
    df = bronze.add_derived_columns(
        silver.with_tax_id_header(raw_df).withColumns(audit_columns)
    )
    _ingest(df, {period: load_id}, bronze_base)


def ingest_deliveries(deliveries: Deliveries, bronze_base: str) -> None:
    """Append multiple loads to the history in one job, and activate each period's latest load."""
    _ingest(
        bronze.add_derived_columns(deliveries.rows()),
        deliveries.in_force(),
        bronze_base,
    )


def build_silver(
    spark: SparkSession,
    bronze_base: str,
    silver_base: str,
    periods: str | Periods = DEFAULT_PERIOD,
    bronze_table: str = CURRENT,
) -> DataFrame:
    """Build Silver for one, several or all (``None``) periods, and return the stored rows.

    If the current table is unavailable, pass the history table as ``bronze_table``: Silver then
    deduplicates across all loads.
    """
    periods = _normalize_periods(periods)
    curated = silver.curate(
        with_row_position(
            get_layer_table(spark, bronze_base, bronze_table).read(periods)
        )
    )
    return store(curated, silver_base, CURATED, periods, gather=False)


def build_gold(
    spark: SparkSession,
    silver_base: str,
    gold_base: str,
    periods: str | Periods = DEFAULT_PERIOD,
) -> None:
    """Build the star schema for one, several or all (``None``) periods.

    Each dimension scans only the Silver columns it needs, which is cheaper than caching the table.
    """
    periods = _normalize_periods(periods)
    curated = get_layer_table(spark, silver_base, CURATED).read(periods)
    store_all(build_star_tables(curated, periods), gold_base, periods)


def store_with_star(
    curated: DataFrame, lake: Lake, periods: Periods = None, gather: bool = True
) -> None:
    """Overwrite Silver partitions with already curated rows, and build their star schema."""
    silver_df = store(curated, lake.silver, CURATED, periods, gather)
    store_all(build_star_tables(silver_df, periods), lake.gold, periods)


def run_month(
    spark: SparkSession,
    raw_path: str,
    base: str,
    period: str = DEFAULT_PERIOD,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Run one month from raw file to Gold, and return a per-table summary for that month.

    A rerun appends another load to the history and leaves all other row counts unchanged.
    """
    lake = Lake(spark, base)
    ingest_file(spark, raw_path, lake.bronze, period, dialect)
    build_silver(spark, lake.bronze, lake.silver, period)
    build_gold(spark, lake.silver, lake.gold, period)
    return freeze_summary(lake.summary([period]))


def run_months(
    spark: SparkSession,
    raw_base: str,
    base: str,
    source: str = REPORT_SOURCE,
    start: str | None = None,
    end: str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Run a source's landed months from ``start`` through ``end``, each with its own header."""
    landed = list_landed_periods(spark, raw_base, source)
    periods = [
        period for period in landed if (start or period) <= period <= (end or period)
    ]
    if not periods:
        raise FileNotFoundError(f"no month of {source} to run under {raw_base}")
    for period in periods:
        run_month(spark, landing_path(raw_base, period, source), base, period, dialect)
    return freeze_summary(Lake(spark, base).summary(periods))
