"""Predict the probability that a cancellation request ends in retention.

Uses logistic regression on reason, channel and price plan, plus a regularised per-dealer effect.
The regression is fitted on pre-aggregated counts, so its iterations never scan the requests.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, upper

from dealerlake.columns import CANCELLED, DEALER, PERIOD, RECORD_HASH, RETAINED
from dealerlake.models.features import category
from dealerlake.storage.scratch import materialize

FIRST_SCORED_PERIOD = "2025-05"

FEATURES = ("motivo", "canal", "plan_tarifa")
NUM_HASHED_FEATURES = 2**14

# Prior standard deviation of the dealer effects, in log-odds.
DEALER_EFFECT_STDDEV = 0.5


def score_requests(
    curated: DataFrame, first_scored_period: str = FIRST_SCORED_PERIOD
) -> DataFrame:
    """Train on cancelled or retained requests before ``first_scored_period``; score later ones."""
    outcome = upper("estado")
    labelled = curated.where(outcome.isin(CANCELLED, RETAINED)).select(
        PERIOD,
        RECORD_HASH,
        (outcome == RETAINED).alias("retained"),
        *map(category, (*FEATURES, DEALER)),
    )
    requests = materialize(labelled, "decided")
    is_training = col(PERIOD) < first_scored_period

    model = _fit(requests.where(is_training))
    predictions = model.transform(requests).withColumn(
        "log_odds", vector_to_array("margins")[1]
    )
    effects = materialize(
        _estimate_dealer_effects(predictions.where(is_training)), "dealer-effects"
    )
    log_odds = col("log_odds") + coalesce("effect", lit(0.0))
    return (
        predictions.where(~is_training)
        .join(effects, DEALER, "left")
        .select(
            PERIOD, RECORD_HASH, "retained", _sigmoid(log_odds).alias("probability")
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit(training: DataFrame) -> PipelineModel:
    """Fit the regression. The period feature controls for campaigns; unseen periods have no effect.

    A pseudo-count of 0.5 per class keeps the fit defined even for empty or single-class data.
    """
    input_cols = [*FEATURES, PERIOD]
    counts = training.groupBy(
        *input_cols, col("retained").cast("double").alias("label")
    ).count()
    prior = training.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), lit(0.5).alias("count")
    )
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        rawPredictionCol="margins",
        regParam=0.002,
        maxIter=25,
        tol=1e-4,
    )
    weighted_samples = counts.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=[hasher, regression]).fit(weighted_samples)


def _estimate_dealer_effects(predictions: DataFrame) -> DataFrame:
    """Estimate dealer effects with one penalised Newton step; low-volume dealers stay near zero."""
    probability = _sigmoid(col("log_odds"))
    residual_sum = F.sum(col("retained").cast("double") - probability)
    fisher_information = F.sum(probability * (1 - probability))
    return predictions.groupBy(DEALER).agg(
        (residual_sum / (fisher_information + DEALER_EFFECT_STDDEV**-2)).alias("effect")
    )
