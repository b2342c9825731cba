"""Customer segmentation by k-means clustering on recency, frequency and revenue (RFM).

K-means runs on all distinct feature vectors, each weighted by its customer count.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.runtime import run_concurrently
from tillstone.scratch import materialize

RFM_METRICS = ("recency_days", "frequency", "revenue")
SCALED_FEATURES = tuple(f"scaled_{name}" for name in RFM_METRICS)

_SEEDS = (1, 2, 3)
_KMEANS_PARAMS = {"solver": "row", "maxIter": 50, "tol": 1e-4}


def with_scaled_features(rfm: DataFrame) -> DataFrame:
    """Add :data:`SCALED_FEATURES`: log-transformed RFM metrics standardized to mean 0 and variance 1."""
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_METRICS
    ]
    moments = rfm.agg(
        *(F.struct(F.avg(metric), F.stddev_pop(metric)) for metric in log_metrics)
    ).first()
    return rfm.withColumns(
        {
            name: (metric - mean) / stddev if stddev else F.lit(0.0)
            for name, metric, (mean, stddev) in zip(
                SCALED_FEATURES, log_metrics, moments
            )
        }
    )


def fit_centroids(features: DataFrame, count: int = 5) -> list[list[float]]:
    """Return the centroids from the lowest-cost of several k-means runs, sorted by ascending revenue.

    No cluster is left empty. Fewer than ``count`` centroids are returned only if there are fewer
    than ``count`` distinct points.
    """
    weighted_points = features.groupBy(*SCALED_FEATURES).agg(
        F.count("*").alias("weight")
    )
    distinct_points = materialize(
        weighted_points.sortWithinPartitions(*SCALED_FEATURES)
    )
    if distinct_points.isEmpty():
        return [[0.0] * len(SCALED_FEATURES)]
    training_data = distinct_points.select(
        array_to_vector(F.array(*SCALED_FEATURES)).alias("features"), "weight"
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=count, seed=seed, weightCol="weight", **_KMEANS_PARAMS).fit(
            training_data
        )

    models = run_concurrently(features.sparkSession, fit, _SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    # K-means can produce empty clusters. Reseed each with the point farthest from its nearest centroid.
    while True:
        assignments = distinct_points.select(
            _nearest_centroid(centroids).alias("nearest"),
            F.array(*SCALED_FEATURES).alias("point"),
        )
        nonempty_clusters, (max_distance, farthest_point) = assignments.agg(
            F.collect_set("nearest.segment"),
            F.max(F.struct("nearest.distance", "point")),
        ).first()
        centroids = [centroids[index] for index in nonempty_clusters]
        if len(centroids) == count or max_distance == 0:
            return sorted(centroids, key=lambda centroid: centroid[::-1])
        centroids.append(farthest_point)


def with_segment(features: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid."""
    return features.withColumn("segment", _nearest_centroid(centroids)["segment"])


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count, centroid in scaled feature space and mean RFM metrics."""
    means = [
        F.avg(F.col(name).cast("double")).alias(name)
        for name in (*SCALED_FEATURES, *RFM_METRICS)
    ]
    return segmented.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(SCALED_FEATURES, centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))
