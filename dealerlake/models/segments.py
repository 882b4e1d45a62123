"""Segment dealers by volume, retention, average ticket and data quality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
    upper,
)

from dealerlake.columns import DEALER, RETAINED
from dealerlake.functions.measures import money_sum, safe_divide
from dealerlake.functions.text import is_non_empty
from dealerlake.session import run_concurrently
from dealerlake.storage.scratch import materialize

NUM_SEGMENTS = 5
MIN_REQUESTS = 10

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_dealer_profiles(
    curated: DataFrame, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Compute the four clustering features for dealers with enough requests to be reliable."""
    request_count = count("*")
    return (
        curated.where(is_non_empty(DEALER))
        .groupBy(DEALER)
        .agg(
            request_count.alias("events"),
            safe_divide(count_if(upper("estado") == RETAINED), request_count).alias(
                "retained_share"
            ),
            safe_divide(money_sum("monto_total"), request_count).alias(
                "ticket_promedio"
            ),
            safe_divide(count_if("dq_key_ok"), request_count).alias("key_ok_share"),
        )
        .where(col("events") >= min_requests)
    )


def segment_dealers(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the standardised profiles. Segments are numbered from 0 by ascending volume."""
    profiles = materialize(profiles, "profiles")
    features = [
        log("events"),
        *map(col, ("retained_share", "ticket_promedio", "key_ok_share")),
    ]
    dealer_count, means, stddevs = profiles.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not dealer_count:
        return profiles.withColumn("segment", lit(0))

    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=1e-3)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction"))
    return best_model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
