"""Segment requestors by behaviour using k-means on standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, expr, get, lit

from lastleg.sources.scratch import materialize

_BEHAVIOUR_COLUMNS = ("order_count", "cancel_share", "failure_share", "idle_days")
_FEATURES = ("ln(order_count)", "cancel_share", "failure_share", "idle_days")

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 3


def train(habits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit k-means and return each `segment` with its `centre`, `requestors` count and feature `means` and `scales`.

    `habits` is the output of `requestor_habits`. Duplicate points are common, so they form one weighted point.
    """
    stats = habits.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    means = [mean or 0.0 for mean, _ in stats]
    scales = [stddev or 1.0 for _, stddev in stats]
    points = materialize(
        habits.groupBy(_standardised_features(means, scales).alias("point")).count()
    )
    centroids = _fit_centroids(points, num_segments)
    sizes = points.groupBy(_nearest_centroid(centroids).alias("segment")).agg(
        F.sum("count").alias("requestors")
    )
    return sizes.withColumns(
        {
            "centre": get(lit(centroids), "segment"),
            "means": lit(means),
            "scales": lit(scales),
        }
    )


def score(habits: DataFrame, model: DataFrame) -> DataFrame:
    """Return each requestor's behaviour columns and nearest `segment`, which is null if the model is empty."""
    segments = model.collect()
    if not segments:
        return habits.select(
            "requestor_id", *_BEHAVIOUR_COLUMNS, lit(None).cast("int").alias("segment")
        )
    scaled = habits.withColumn(
        "point", _standardised_features(segments[0].means, segments[0].scales)
    )
    nearest = get(
        lit([row.segment for row in segments]),
        _nearest_centroid([row.centre for row in segments]),
    )
    return scaled.select("requestor_id", *_BEHAVIOUR_COLUMNS, nearest.alias("segment"))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return sorted(row.point for row in first_rows) or [[0.0] * len(_FEATURES)]
    vectors = points.select(array_to_vector("point").alias("features"), "count")
    models = (
        KMeans(k=k, weightCol="count", seed=seed, tol=0.02).fit(vectors)
        for seed in range(_KMEANS_RUNS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _standardised_features(means: list[float], scales: list[float]) -> Column:
    return array(
        *(
            (expr(feature) - mean) / scale
            for feature, mean, scale in zip(_FEATURES, means, scales)
        )
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the centroid closest to `point`."""
    distances = array(
        *(
            expr(
                " + ".join(f"pow(point[{i}] - {x}D, 2)" for i, x in enumerate(centroid))
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
