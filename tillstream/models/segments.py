"""Segment users by their views, purchases and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstream.functions.measures import is_purchase, is_view
from tillstream.functions.times import utc_date
from tillstream.workspace import materialize_with_metrics

_FEATURE_COLUMNS = ["views", "purchases", "active_days"]
_FEATURE_STATS = {"mean": avg, "spread": stddev_pop, "least": F.min, "most": F.max}
_MAX_ITERATIONS = 300


def segment_users(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's views, purchases, active days and ``segment`` (0 is the least active).

    Segments come from k-means on the standardised logarithms of the three counts. Many users share
    the same counts, so the model is fitted on the distinct points, weighted by user count.
    """
    stat_exprs = {
        f"{name}_{feature}": agg_func(log1p(feature))
        for name, agg_func in _FEATURE_STATS.items()
        for feature in _FEATURE_COLUMNS
    }
    users, stats = materialize_with_metrics(
        _build_user_features(events), "user-traits", **stat_exprs
    )

    def standardise(feature: str) -> Column:
        if stats[f"least_{feature}"] == stats[f"most_{feature}"]:
            return lit(0.0)
        return (log1p(feature) - stats[f"mean_{feature}"]) / stats[f"spread_{feature}"]

    points, metrics = materialize_with_metrics(
        users.groupBy(*_FEATURE_COLUMNS).count(), "user-points", points=count("*")
    )
    points = points.withColumn(
        "features", array_to_vector(array(*map(standardise, _FEATURE_COLUMNS)))
    )
    num_segments = min(num_segments, metrics["points"])
    if num_segments < 2:
        return users.withColumn("segment", lit(0))
    return users.join(_cluster_points(points, num_segments), _FEATURE_COLUMNS).select(
        "user_id", *_FEATURE_COLUMNS, "segment"
    )


def _build_user_features(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        count_if(is_view()).alias("views"),
        count_if(is_purchase()).alias("purchases"),
        count_distinct(utc_date("event_timestamp")).alias("active_days"),
    )


def _cluster_points(points: DataFrame, num_segments: int) -> DataFrame:
    """Assign each point to a segment, numbering segments by ascending centroid activity."""
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=_MAX_ITERATIONS, seed=0
    ).fit(points)
    points = points.withColumn("position", vector_to_array("features"))
    centroids = reseed_empty_segments(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.select(
        *_FEATURE_COLUMNS,
        _nearest_centroid(sorted(centroids, key=sum))["segment"].alias("segment"),
    )


def reseed_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Return centroids for ``num_segments`` non-empty clusters of ``position, count`` rows.

    Poor initialisation can leave a cluster empty. It is then reseeded at the point farthest from
    its nearest centroid, and the centroids are updated to their cluster means until convergence.
    """
    reseeded = False
    for _ in range(_MAX_ITERATIONS):
        assignments = points.withColumn("nearest", _nearest_centroid(centroids))
        coords = (col("position")[axis] for axis in range(len(centroids[0])))
        mean = array(
            *(F.round(F.sum(x * col("count")) / F.sum("count"), 9) for x in coords)
        )
        farthest = F.max(struct("nearest.distance", "position"))
        cluster_stats = sorted(
            assignments.groupBy("nearest.segment").agg(mean, farthest).collect()
        )
        means = [centroid for _, centroid, _ in cluster_stats]
        if len(cluster_stats) < num_segments:
            means.append(max(point for _, _, point in cluster_stats).position)
            reseeded = True
        elif not reseeded or means == centroids:
            break
        centroids = means
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``position``."""

    def distance_to(segment: int, centroid: list[float]) -> Column:
        distance = sum(
            (col("position")[axis] - x) ** 2 for axis, x in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(array(*(distance_to(*pair) for pair in enumerate(centroids))))
