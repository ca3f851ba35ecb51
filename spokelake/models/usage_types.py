"""K-means clustering of stations by their daily fill pattern."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    max_by,
    struct,
    transform,
    zip_with,
)

from spokelake.concurrency import run_concurrently
from spokelake.functions.availability import has_observed_fill, observed_fill
from spokelake.functions.times import utc_hour
from spokelake.marts.cities import with_local_time
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize

_HOURS = range(24)

DailyShape = Sequence[float]


def compute_daily_shapes(readings: DataFrame, service_cities: DataFrame) -> DataFrame:
    """Compute each station's daily `shape`: mean fill per local hour minus the mean of all hours.

    Hours without readings default to 0. `hours_seen` counts the hours with readings.
    """
    valid_readings = readings.filter(has_observed_fill())
    hourly = (
        with_local_time(valid_readings, service_cities, "ingestion_timestamp")
        .groupBy(*STATION_KEY, utc_hour("local_clock").cast("int").alias("hour"))
        .agg(avg(observed_fill()).alias("fill"))
    )
    stations = hourly.groupBy(*STATION_KEY).agg(
        count("*").alias("hours_seen"),
        avg("fill").alias("mean"),
        map_from_entries(collect_list(struct("hour", "fill"))).alias("fills"),
    )

    # Round so that identical shapes compare equal regardless of floating-point summation order.
    def deviation_from_mean(hour: Column) -> Column:
        return coalesce(F.round(col("fills")[hour] - col("mean"), 10), lit(0.0))

    shape = transform(lit(list(_HOURS)), deviation_from_mean)
    return stations.select(*STATION_KEY, "hours_seen", shape.alias("shape"))


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Add each station's zero-based `cluster`, using the best of several k-means runs.

    No cluster is empty, provided there are at least `num_clusters` distinct shapes.
    """
    shapes = materialize(shapes)
    distinct_sample = (
        shapes.select("shape").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_sample) <= num_clusters:
        centroids = [row.shape for row in distinct_sample] or [[0.0 for _ in _HOURS]]
    else:
        centroids = _reseed_empty_clusters(
            shapes, _best_centres(shapes, num_clusters, num_restarts), num_clusters
        )
    return shapes.withColumn("cluster", _nearest_centre(sorted(centroids))["cluster"])


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the number of `stations` and the `mean_shape` of each cluster."""
    mean_shape = array(*(avg(col("shape")[hour]) for hour in _HOURS))
    return clustered.groupBy("cluster").agg(
        count("*").alias("stations"), mean_shape.alias("mean_shape")
    )


def _best_centres(
    shapes: DataFrame, num_clusters: int, num_restarts: int
) -> list[DailyShape]:
    features_df = shapes.select(array_to_vector("shape").alias("features"))
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed).fit, features_df)
        for seed in range(num_restarts)
    ]
    best_model = min(
        run_concurrently(shapes.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    shapes: DataFrame, centroids: list[DailyShape], num_clusters: int
) -> list[DailyShape]:
    """Reseed empty clusters one at a time with the shape farthest from its nearest centroid."""
    while True:
        centroids = sorted(centroids)
        assignments = shapes.select("shape", inline(array(_nearest_centre(centroids))))
        nonempty_centroids = [
            row.mean_shape for row in summarize_clusters(assignments).collect()
        ]
        if len(nonempty_centroids) == num_clusters:
            return centroids
        centroids = [
            *nonempty_centroids,
            assignments.agg(max_by("shape", "distance")).first()[0],
        ]


def _nearest_centre(centroids: Sequence[DailyShape]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` index."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("shape", centroid, lambda x, y: (x - y) ** 2)
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.cast("long").alias("cluster"))

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), score_centroid)
    )
