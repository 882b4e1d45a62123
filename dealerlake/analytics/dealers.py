"""Dealer commission statements, trends and rankings.

Each analysis pre-aggregates requests before any window or join, so large dealers do not cause data
skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    trunc,
    unix_date,
    upper,
    when,
)

from dealerlake.columns import (
    AMOUNTS,
    CANCELLED,
    DEALER,
    EVENT_DATE,
    MONEY_TOTAL,
    PERIOD,
    RETAINED,
)
from dealerlake.functions.measures import (
    money_sum,
    most_frequent,
    safe_divide,
    sum_counts,
)
from dealerlake.functions.text import blank_to_null, is_non_empty
from dealerlake.operators.groups import with_running_sums
from dealerlake.operators.ranking import top_per_group
from dealerlake.operators.succession import align_with_previous_period
from dealerlake.periods import list_periods
from dealerlake.plans.jobs import store
from dealerlake.storage.scratch import materialize
from dealerlake.storage.tables import Periods

TRAILING_DAYS = 7
TOP_N_AGENTS = 3


def _aggregate_by_dealer(curated: DataFrame, time_col: str) -> DataFrame:
    return curated.groupBy(blank_to_null(DEALER).alias(DEALER), time_col).agg(
        count("*").alias("events"), money_sum("monto_total").alias("monto_total")
    )


def statements(curated: DataFrame) -> DataFrame:
    """Aggregate requests and amounts per dealer and period, using its most frequent name."""
    dealer_cols = [blank_to_null(name).alias(name) for name in (DEALER, "entidad")]
    totals_by_name = curated.groupBy(PERIOD, *dealer_cols).agg(
        count("*").alias("events"),
        count_if(col("monto_total").isNull()).alias("events_without_amount"),
        *(F.sum(amount).alias(amount) for amount in AMOUNTS),
    )
    return totals_by_name.groupBy(PERIOD, DEALER).agg(
        most_frequent("entidad", "events").alias("entidad"),
        F.sum("events").alias("events"),
        F.sum("events_without_amount").alias("events_without_amount"),
        *(money_sum(amount).alias(amount) for amount in AMOUNTS),
    )


def write_statements(
    curated: DataFrame, gold_base: str, periods: Periods = None
) -> DataFrame:
    """Build statements from ``curated``, overwrite those for ``periods``, and return them."""
    return store(statements(curated), gold_base, "statements", periods)


def running_totals(curated: DataFrame) -> DataFrame:
    """Return each dealer's daily commission with month-to-date and trailing seven-day totals."""
    daily = _aggregate_by_dealer(curated.dropna(subset=EVENT_DATE), EVENT_DATE)
    epoch_day = unix_date(EVENT_DATE)
    mtd_window = Window.partitionBy(DEALER, trunc(EVENT_DATE, "month")).orderBy(
        epoch_day
    )
    trailing_window = (
        Window.partitionBy(DEALER).orderBy(epoch_day).rangeBetween(1 - TRAILING_DAYS, 0)
    )
    # Apply the dealer window first so that the dealer-and-month window can reuse its shuffle.
    trailing_cols = {
        "events_7d": F.sum("events").over(trailing_window),
        "amount_7d": F.sum("monto_total").over(trailing_window).cast(MONEY_TOTAL),
    }
    month_to_date = F.sum("monto_total").over(mtd_window).cast(MONEY_TOTAL)
    return daily.withColumns(trailing_cols).select(
        *daily.columns, month_to_date.alias("month_to_date"), *trailing_cols
    )


def month_over_month(curated: DataFrame) -> DataFrame:
    """Compare dealer totals with the previous period, including dealers present in only one."""
    totals = materialize(_aggregate_by_dealer(curated, PERIOD), "dealer-totals")
    is_previous = col("carried")
    amount = col("monto_total")
    comparison = (
        align_with_previous_period(totals.dropna(subset=DEALER), list_periods(totals))
        .groupBy(PERIOD, "previous_periodo", DEALER)
        .agg(
            sum_counts("events", ~is_previous).alias("events"),
            sum_counts("events", is_previous).alias("previous_events"),
            money_sum(when(~is_previous, amount)).alias("monto_total"),
            money_sum(when(is_previous, amount)).alias("previous_amount"),
        )
    )
    prev_amount = col("previous_amount")
    return comparison.withColumn(
        "growth", safe_divide(amount - prev_amount, F.abs(prev_amount))
    )


def concentration(curated: DataFrame) -> DataFrame:
    """Rank dealers by commission within each period and compute their cumulative share."""
    totals = _aggregate_by_dealer(curated, PERIOD).dropna(subset=DEALER)
    sort_order = [desc("monto_total"), DEALER]
    ranked = with_running_sums(
        totals, [PERIOD], sort_order, rank_no=lit(1), cumulative="monto_total"
    )
    return ranked.select(
        PERIOD,
        DEALER,
        "monto_total",
        "rank_no",
        col("cumulative").cast(MONEY_TOTAL).alias("cumulative_amount"),
        safe_divide("cumulative", "cumulative_total").alias("cumulative_share"),
    )


def best_agents(curated: DataFrame, size: int = TOP_N_AGENTS) -> DataFrame:
    """Return the top agents by retentions per dealer and period, with the dealer's retention rate.

    Only cancelled or retained requests are counted. Ties go to the agent with fewer requests.
    """
    outcome = upper("estado")
    group_keys = [DEALER, PERIOD]
    is_eligible = (
        outcome.isin(CANCELLED, RETAINED)
        & is_non_empty(DEALER)
        & is_non_empty("usuario")
    )
    agent_totals = materialize(
        curated.where(is_eligible)
        .groupBy(*group_keys, lower("usuario").alias("usuario"))
        .agg(
            count("*").alias("decided"), count_if(outcome == RETAINED).alias("retained")
        ),
        "agents",
    )
    dealer_rates = agent_totals.groupBy(*group_keys).agg(
        safe_divide(F.sum("retained"), F.sum("decided")).alias("dealer_rate")
    )
    sort_order = [desc("retained"), "decided", "usuario"]
    top_agents = top_per_group(agent_totals, group_keys, sort_order, size, "rank_no")
    return top_agents.join(dealer_rates, group_keys).select(
        PERIOD,
        DEALER,
        "usuario",
        "rank_no",
        "decided",
        "retained",
        safe_divide("retained", "decided").alias("retention_rate"),
        "dealer_rate",
    )
