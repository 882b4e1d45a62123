"""Period reports over the Silver layer and the star schema.

``bajas`` counts requests regardless of outcome, and unparseable amounts count as zero.
Rankings use their group keys as the final sort keys to break ties deterministically.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from dealerlake.columns import DEALER, EVENT_DATE, PERIOD, PHONE, REQUEST_KEY
from dealerlake.functions.measures import money_sum, percentage, safe_divide
from dealerlake.functions.text import national_number
from dealerlake.operators.ranking import top_per_group
from dealerlake.operators.stacking import union_by_name
from dealerlake.periods import filter_period
from dealerlake.plans.lake import CURRENT, SNAPSHOT

RANKING_SIZE = 50
MAX_LISTED_DUPLICATES = 100


def _aggregate_requests_and_commission(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("bajas"), money_sum("monto_total").alias("monto_total")
    )


def _aggregate_by_dimension(
    facts: DataFrame, dimension: DataFrame, surrogate_key: str, *group_cols: str
) -> DataFrame:
    """Aggregate facts by dimension columns, pre-aggregating by surrogate key to avoid join skew."""
    by_member = _aggregate_requests_and_commission(facts, surrogate_key, PERIOD).join(
        dimension, [surrogate_key, PERIOD], "left"
    )
    return by_member.groupBy(*group_cols).agg(
        F.sum("bajas").alias("bajas"), money_sum("monto_total").alias("monto_total")
    )


def period_overview(curated: DataFrame) -> DataFrame:
    """Return the row count, distinct phone count and event date range for each period."""
    return (
        curated.groupBy(PERIOD)
        .agg(
            count("*").alias("filas"),
            count_distinct(PHONE).alias("clientes_unicos"),
            F.min(EVENT_DATE).alias("fecha_min"),
            F.max(EVENT_DATE).alias("fecha_max"),
        )
        .orderBy(PERIOD)
    )


def top_customers(
    curated: DataFrame, period: str, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the phone numbers with the most requests in a period."""
    request_counts = (
        filter_period(curated, period).groupBy(PHONE).agg(count("*").alias("bajas"))
    )
    return request_counts.orderBy(desc("bajas"), PHONE).limit(size)


def daily_totals(facts: DataFrame, period: str) -> DataFrame:
    """Aggregate requests and commission by day. Facts with a null date form the first row."""
    return _aggregate_requests_and_commission(
        filter_period(facts, period), "fecha"
    ).orderBy("fecha")


def channel_totals(facts: DataFrame, channels: DataFrame, period: str) -> DataFrame:
    """Aggregate requests and commission by channel, sorted by descending request count."""
    totals = _aggregate_by_dimension(
        filter_period(facts, period), channels, "sk_canal", "canal"
    )
    return totals.orderBy(desc("bajas"), "canal")


def top_dealers(
    facts: DataFrame, dealers: DataFrame, period: str, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the dealers with the most requests in a period, with their commission."""
    totals = _aggregate_by_dimension(
        filter_period(facts, period), dealers, "sk_entidad", DEALER, "entidad"
    )
    return totals.orderBy(desc("bajas"), DEALER, "entidad").limit(size)


def headline_figures(facts: DataFrame, period: str) -> DataFrame:
    """Return a period's request count, commission and average ticket; empty if it has no facts."""
    totals = _aggregate_requests_and_commission(filter_period(facts, period), PERIOD)
    return totals.withColumn("ticket_promedio", safe_divide("monto_total", "bajas"))


def key_quality(curated: DataFrame, period: str) -> DataFrame:
    """Compute the percentage of a period's rows that have both a phone number and a date."""
    grouped = filter_period(curated, period).groupBy(PERIOD)
    counts = grouped.agg(
        count("*").alias("total"), count_if("dq_key_ok").alias("key_ok")
    )
    return counts.withColumn("pct_key_ok", percentage("key_ok", "total"))


def rows_per_key(rows: DataFrame, layer: str) -> DataFrame:
    """Count a layer's rows by phone number, date and period."""
    key_counts = rows.groupBy(*REQUEST_KEY).agg(count("*").alias("repeticiones"))
    return key_counts.withColumn("layer", lit(layer))


def count_bronze_rows_per_key(snapshot: DataFrame) -> DataFrame:
    """Compute ``rows_per_key`` for a snapshot and its current rows in one two-column scan.

    The current table has one row per raw phone format, regardless of which record is kept.
    """
    raw_key_counts = snapshot.groupBy("telf_cliente", "_fecha_evt", PERIOD).count()
    key_cols = {PHONE: national_number("telf_cliente"), EVENT_DATE: col("_fecha_evt")}
    grouped = raw_key_counts.withColumns(key_cols).groupBy(*REQUEST_KEY)
    layer_counts = grouped.agg(
        F.sum("count").alias(SNAPSHOT), count("*").alias(CURRENT)
    )
    return layer_counts.unpivot(
        list(REQUEST_KEY), [SNAPSHOT, CURRENT], "layer", "repeticiones"
    )


def find_duplicate_keys(
    key_counts: Iterable[DataFrame], period: str, size: int = MAX_LISTED_DUPLICATES
) -> DataFrame:
    """Return the most duplicated (phone, date) keys in each layer. Silver must have none."""
    duplicates = filter_period(union_by_name(key_counts), period).where(
        col("repeticiones") > 1
    )
    order_by = [desc("repeticiones"), PHONE, EVENT_DATE]
    ranked = top_per_group(duplicates, ["layer"], order_by, size, "rank")
    return ranked.select("layer", PHONE, EVENT_DATE, "repeticiones")


def reconcile_counts(curated: DataFrame, facts: DataFrame, period: str) -> DataFrame:
    """Compare a period's Silver and fact counts. Always returns one row; ``diff`` should be 0."""
    layer = col("layer")
    combined = union_by_name(
        filter_period(df, period).select(lit(name).alias("layer"))
        for name, df in (("silver", curated), ("gold", facts))
    )
    counts = combined.agg(
        lit(period).alias("periodo"),
        count_if(layer == "silver").alias("silver_rows"),
        count_if(layer == "gold").alias("gold_rows"),
    )
    return counts.withColumn("diff", col("silver_rows") - col("gold_rows"))
