"""Entry points that run the landing zone jobs on the office files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.columns import INGESTED_AT, SOURCE_FILE
from dealerlake.plans.jobs import store
from dealerlake.plans.lake import CURATED, create_scratch_lake
from dealerlake.sources.inputs import read_input


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_files")
