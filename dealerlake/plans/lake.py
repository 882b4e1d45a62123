"""Names and storage locations of the nine lake tables for one source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, lit, when

from dealerlake.columns import MONEY, PERIOD
from dealerlake.functions.measures import money_sum
from dealerlake.layers import gold
from dealerlake.operators.stacking import union_by_name
from dealerlake.storage.scratch import create_scratch_dir
from dealerlake.storage.tables import Periods, PeriodTable

HISTORY = "historico"
SNAPSHOT = "snapshot"
CURRENT = "vigente"
CURATED = "curated"

BRONZE_TABLES = (HISTORY, SNAPSHOT, CURRENT)
GOLD_TABLES = tuple(gold.SCHEMAS)
ALL_TABLES = (*BRONZE_TABLES, CURATED, *GOLD_TABLES)

_TABLES_WITH_AMOUNTS = (CURATED, gold.FACT_TABLE_NAME)


def get_layer_table(spark: SparkSession, layer_base: str, name: str) -> PeriodTable:
    """Return the named table under ``layer_base``. Only Gold tables have fixed schemas."""
    return PeriodTable(spark, f"{layer_base}/{name}", gold.SCHEMAS.get(name))


@dataclass(frozen=True)
class Lake:
    """A data lake with one directory per layer under a base path."""

    spark: SparkSession
    base: str

    @property
    def bronze(self) -> str:
        return f"{self.base}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.base}/silver"

    @property
    def gold(self) -> str:
        return f"{self.base}/gold"

    def table(self, name: str) -> PeriodTable:
        layer_paths = {
            **dict.fromkeys(BRONZE_TABLES, self.bronze),
            CURATED: self.silver,
            **dict.fromkeys(GOLD_TABLES, self.gold),
        }
        return get_layer_table(self.spark, layer_paths[name], name)

    def read(self, name: str, periods: Periods = None) -> DataFrame:
        return self.table(name).read(periods)

    def census(self, periods: Periods = None) -> DataFrame:
        """Union the rows of all nine tables so they can be counted in a single scan.

        The columns are ``table_name``, ``_periodo`` and, where it is numeric, ``monto_total``.
        """

        def read_projection(name: str) -> DataFrame:
            amount_ddl = (
                f"monto_total {MONEY}, " if name in _TABLES_WITH_AMOUNTS else ""
            )
            df = (
                self.table(name).declaring(f"{amount_ddl}{PERIOD} string").read(periods)
            )
            return df.withColumn("table_name", lit(name))

        return union_by_name(map(read_projection, ALL_TABLES))

    def summary(self, periods: Periods = None) -> DataFrame:
        """Return each table's path and row count, plus commission totals for Silver and facts."""
        paths = [
            lit(part) for name in ALL_TABLES for part in (name, self.table(name).path)
        ]
        tables = self.spark.tvf.explode(create_map(*paths)).toDF("table_name", "path")
        grouped = self.census(periods).groupBy("table_name")
        counts = grouped.agg(
            count("*").alias("row_count"), F.sum("monto_total").alias("amount")
        )
        has_amounts = col("table_name").isin(*_TABLES_WITH_AMOUNTS)
        return (
            union_by_name([tables, counts])
            .groupBy("table_name")
            .agg(
                F.max("path").alias("path"),
                coalesce(F.max("row_count"), lit(0)).alias("row_count"),
                when(has_amounts, money_sum("amount")).alias("monto_total"),
            )
        )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on shared storage for the lifetime of the application."""
    return Lake(spark, create_scratch_dir(spark, "lake"))
