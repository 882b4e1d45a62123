"""Entry points that run the models on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.columns import DEALER, REQUEST_KEY
from dealerlake.layers import views
from dealerlake.models import anomalies, forecast, imputation, retention, segments
from dealerlake.storage.scratch import materialize


def retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the retention model and score requests in the latest periods."""
    return retention.score_requests(views.read_curated(spark, data_dir))


def amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing commissions and a holdout sample of known ones."""
    return imputation.estimate_amounts(views.read_curated(spark, data_dir))


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active dealer's daily requests for a month, alongside the actual counts."""
    return forecast.forecast_daily_requests(views.read_curated(spark, data_dir))


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment dealers by volume, retention, average ticket and data quality."""
    return segments.segment_dealers(
        segments.build_dealer_profiles(views.read_curated(spark, data_dir))
    )


def entity_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each period's dealers by anomaly score against their peers and their own history."""
    required_cols = (*REQUEST_KEY, DEALER, "estado", "monto_total", "total")
    report = materialize(
        views.read_curated(spark, data_dir).select(*required_cols), "curated"
    )
    return anomalies.rank_dealers(report, views.read_curated_claims(spark, data_dir))
