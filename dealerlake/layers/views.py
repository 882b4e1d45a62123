"""Non-materialized Bronze, Silver and Gold views over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.layers import bronze, gold, silver
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.sources.inputs import read_input, with_audit_names


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows from every load of the monthly report."""
    return bronze.add_derived_columns(read_deliveries(spark, data_dir).rows())


def snapshot(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the Bronze rows from the latest load of ``period``, or of each period if omitted."""
    return bronze.add_derived_columns(
        read_deliveries(spark, data_dir).of_period(period).newest().rows()
    )


def placed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of all periods with row positions, for jobs that keep every column."""
    return bronze.add_derived_columns(
        read_deliveries(spark, data_dir).newest().with_places().rows()
    )


def read_curated(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the Silver rows of the monthly report."""
    return silver.curate(snapshot(spark, data_dir, period))


def read_curated_keys(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return only the Silver keys and quality flags. Much cheaper than ``read_curated``."""
    return silver.curate_keys(snapshot(spark, data_dir, period))


def facts(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Return the Gold fact table of the monthly report."""
    return gold.build_fact_table(read_curated(spark, data_dir, period))


def read_claims_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows for dealer claims, which arrive in incremental batches."""
    return bronze.add_derived_columns(
        with_audit_names(read_input(spark, data_dir, "claim_rows"))
    )


def read_curated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows for dealer claims."""
    return silver.curate(read_claims_history(spark, data_dir))
