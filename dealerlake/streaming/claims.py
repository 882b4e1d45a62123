"""Streaming writers for dealer claims, which arrive in daily batches and may be redelivered."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unhex
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.columns import DEALER, EVENT_TIME, MONEY_TOTAL, RECORD_HASH, REQUEST_KEY
from dealerlake.functions.measures import money_sum
from dealerlake.functions.parsing import to_utc_date
from dealerlake.functions.text import blank_to_null, month_text
from dealerlake.layers import bronze, silver
from dealerlake.operators.ranking import keep_latest
from dealerlake.operators.repeats import deduplicate_stream
from dealerlake.periods import list_periods
from dealerlake.sources.inputs import with_audit_names
from dealerlake.storage.scratch import temporary_tables
from dealerlake.storage.tables import PeriodTable

_TOTALS_KEY = (DEALER, "event_day")


def clean_claims(claim_rows: DataFrame) -> DataFrame:
    """Hash and clean incoming claims with the batch Bronze and Silver transformations."""
    return silver.clean(bronze.add_derived_columns(with_audit_names(claim_rows)))


def _make_upsert_sink(
    table: PeriodTable, keys: Sequence[str], order_by: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` sink that upserts the latest row per key, ordered by ``order_by``.

    A row is skipped if the existing row is at least as recent, so the sink is idempotent. New keys
    are appended, and only files containing a superseded row are rewritten.
    """
    key = struct(*keys)
    version = struct(*order_by)
    is_stale = (key == col("_key")) & (version <= col("_standing"))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_tables(table.spark, "upsert") as materialize:
            latest_df = materialize(keep_latest(batch_df, keys, order_by))
            periods = list_periods(latest_df, table.period_column)
            existing_df = table.read(periods).select(
                key.alias("_key"), version.alias("_standing")
            )
            table.upsert(
                materialize(latest_df.join(existing_df, is_stale, "anti")),
                keys,
                periods,
            )

    return upsert_batch


def upsert_curated(claims: DataFrame, curated: PeriodTable) -> DataStreamWriter:
    """Upsert the latest cleaned claim for each request into the curated table."""
    sink = _make_upsert_sink(
        curated.declaring(claims.schema), REQUEST_KEY, silver.DEDUP_ORDER_COLUMNS
    )
    return claims.writeStream.foreachBatch(sink)


def totals_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the daily claim totals table, partitioned by event month."""
    schema = (
        f"event_day date, {DEALER} string, claims bigint, total {MONEY_TOTAL}, "
        "last_event timestamp, event_month string"
    )
    return PeriodTable(spark, path, schema, period_column="event_month")


def upsert_daily_totals(claims: DataFrame, totals: PeriodTable) -> DataStreamWriter:
    """Upsert the count and sum of deduplicated claims per UTC day and dealer.

    Each micro-batch emits only the totals it changes. The claim count increases monotonically, so
    it serves as the row version for the upsert.
    """
    records = claims.select(
        unhex(RECORD_HASH).alias("record"), EVENT_TIME, DEALER, "total"
    )
    daily_totals = (
        deduplicate_stream(records.dropna(subset=EVENT_TIME))
        .groupBy(
            to_utc_date(EVENT_TIME).alias("event_day"),
            blank_to_null(DEALER).alias(DEALER),
        )
        .agg(
            count("*").alias("claims"),
            money_sum("total").alias("total"),
            F.max(EVENT_TIME).alias("last_event"),
        )
        .withColumn("event_month", month_text("event_day"))
    )
    sink = _make_upsert_sink(totals, _TOTALS_KEY, ["claims"])
    return daily_totals.writeStream.outputMode("update").foreachBatch(sink)
