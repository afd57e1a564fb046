"""Weighted k-means with caller-supplied initial centroids.

MLlib's implementation uses random initialization, so its clusters depend on the partitioning, and
it fails when there are fewer distinct points than clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Squared distances below this are floating-point error from computing a mean.
_DISTANCE_EPSILON = 1e-18


def fit_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    initial_centroids: Centroids,
    k: int,
    tolerance: float = 0.01,
) -> Centroids:
    """Update the centroids until at most `tolerance` of the total weight would be reassigned.

    Each iteration is one aggregation that returns a row per cluster and never increases the sum of
    squared distances. While there are fewer than `k` clusters, the farthest point seeds a new one.
    """
    weight = F.col(weight_col)
    mean = F.array(
        *(F.sum(F.col(name) * weight) / F.sum(weight) for name in feature_cols)
    )
    previous, centroids = None, initial_centroids
    while True:
        cluster = nearest_centroid(feature_cols, centroids)
        is_reassigned = F.col("_cluster") != nearest_centroid(
            feature_cols, previous or centroids
        )
        stats = (
            points.withColumn("_cluster", cluster)
            .groupBy("_cluster")
            .agg(mean, F.sum(weight), F.sum(weight * is_reassigned.cast("int")))
        )
        _, means, weights, reassigned = map(
            list, zip(*sorted(stats.collect()), strict=True)
        )
        if len(means) < k and (
            outlier := _find_farthest_point(points, feature_cols, means)
        ):
            previous, centroids = None, [*means, outlier]
        elif previous and sum(reassigned) <= tolerance * sum(weights):
            return previous
        else:
            previous, centroids = centroids, means


def nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the 1-based index of each row's nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(feature_cols, centroids)
    return F.array_position(distances, F.array_min(distances))


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    distance = F.array_min(_squared_distances(feature_cols, centroids))
    max_distance, point = points.agg(
        F.max(F.struct(distance, F.array(*feature_cols)))
    ).first()[0]
    return point if max_distance > _DISTANCE_EPSILON else None


def _squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        terms = (
            f"pow(`{name}` - {x!r}D, 2)"
            for name, x in zip(feature_cols, centroid, strict=True)
        )
        return " + ".join(terms)

    return F.expr(f"array({', '.join(map(distance_sql, centroids))})")
