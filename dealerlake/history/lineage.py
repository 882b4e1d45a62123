"""Trace facts back to their source records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, size, struct, when

from dealerlake.columns import INGESTED_AT, LOAD_ID, PERIOD, RECORD_HASH, SOURCE_FILE
from dealerlake.functions.measures import money_sum
from dealerlake.history.revisions import curated_as_of
from dealerlake.layers import gold
from dealerlake.plans.lake import CURATED, HISTORY, Lake
from dealerlake.plans.sync import INGESTED, ledger_of, stored_deliveries
from dealerlake.sources.deliveries import ARRIVAL_ORDER

_RAW_COLUMN_ALIASES = {
    "telf_cliente": "raw_phone",
    "fecha": "raw_fecha",
    "monto_total": "raw_monto_total",
}


def trace_facts(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each fact to its raw values, its occurrence count in the history, and its first load.

    Duplicate records are partially aggregated before the shuffle, collecting only their load ids.
    """
    join_keys = [RECORD_HASH, PERIOD]
    record_lineage = history.groupBy(*join_keys).agg(
        count("*").alias("copies"),
        size(collect_set(LOAD_ID)).cast("bigint").alias("loads"),
        F.min(struct(*ARRIVAL_ORDER, SOURCE_FILE, *_RAW_COLUMN_ALIASES)).alias("first"),
    )
    first_seen = col("first")
    return facts.join(record_lineage, join_keys).select(
        PERIOD,
        RECORD_HASH,
        "fact_id",
        "monto_total",
        *(
            first_seen[name].alias(raw_name)
            for name, raw_name in _RAW_COLUMN_ALIASES.items()
        ),
        "copies",
        "loads",
        first_seen[SOURCE_FILE].alias("first_source_file"),
        first_seen[INGESTED_AT].alias("first_seen_at"),
        first_seen[LOAD_ID].alias("first_load_id"),
    )


def summarize_load_lineage(lake: Lake, as_of: datetime) -> DataFrame:
    """Summarize each load's ingestion mode, history row count and downstream contribution.

    The contribution covers its current Silver rows and commission, its Silver rows at ``as_of``,
    and the facts whose source record first appeared in that load.
    """
    history = lake.read(HISTORY)
    curated = lake.read(CURATED)
    as_of_snapshot = curated_as_of(stored_deliveries(lake), as_of)
    traced_facts = trace_facts(gold.build_fact_table(curated), history)
    row_count = count("*")
    load_metrics = (
        history.groupBy(LOAD_ID).agg(row_count.alias("history_rows")),
        curated.groupBy(LOAD_ID).agg(
            row_count.alias("curated_rows"),
            money_sum("monto_total").alias("monto_total"),
        ),
        as_of_snapshot.groupBy(LOAD_ID).agg(row_count.alias("as_of_rows")),
        traced_facts.groupBy(col("first_load_id").alias(LOAD_ID)).agg(
            row_count.alias("first_seen_facts")
        ),
    )
    ingestion_mode = when(bool_or(col("step") == INGESTED), "batch").otherwise("stream")
    loads = (
        ledger_of(lake)
        .entries()
        .groupBy(LOAD_ID, PERIOD)
        .agg(ingestion_mode.alias("ingested_by"))
    )
    for metrics in load_metrics:
        loads = loads.join(metrics, LOAD_ID, "left")
    return loads.fillna(0).withColumnRenamed(LOAD_ID, "load_id")
