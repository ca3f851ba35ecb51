import numpy as np
import pytest

from spokelake.models import queries, usage_types
from spokelake.sources.tables import read_readings, read_table
from tests.builders import at, reading, readings, collect_rows, table


def make_usage_shapes(spark, peak_hours):
    rows = [
        (str(i), [float(hour == peak) for hour in range(24)])
        for i, peak in enumerate(peak_hours)
    ]
    return table(spark, "station_id string, shape array<double>", rows)


def test_daily_shape_is_mean_centered_fill_by_local_hour(spark):
    rows = [reading(bikes=0)] * 3 + [
        reading(docks=0, when=at(60)),
        reading("offline", 0, 0),
    ]
    time_zones_df = table(
        spark, "city string, time_zone string", [("Alton", "Europe/Berlin")]
    )
    shapes_df = usage_types.compute_daily_shapes(readings(spark, *rows), time_zones_df)
    assert collect_rows(shapes_df) == [("Alton", "a", 2, [0, -0.5, 0.5] + [0] * 21)]


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([8, 8], 1), ([8] * 50 + [9, 17, 23], 4), ([8] * 50 + [1, 2, 3, 4], 4)],
)
def test_clusters_are_non_empty_and_identical_shapes_share_a_cluster(
    spark, hours, clusters
):
    clustered_df = usage_types.cluster_shapes(make_usage_shapes(spark, hours))
    assert collect_rows(clustered_df.select("cluster").distinct()) == [
        (i,) for i in range(clusters)
    ]
    assert clustered_df.select("shape", "cluster").distinct().count() == len(set(hours))


def test_replaces_centroids_of_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        usage_types, "_best_centres", lambda *_: [[0.0] * 24, [9.0] * 24]
    )
    clustered_df = usage_types.cluster_shapes(make_usage_shapes(spark, range(6)))
    profiles = collect_rows(
        usage_types.summarize_clusters(clustered_df), "cluster", "mean_shape"
    )
    assert [(cluster, round(sum(shape), 9)) for cluster, shape in profiles] == [
        (cluster, 1) for cluster in range(4)
    ]


def test_four_clusters_explain_most_of_the_variance(spark, medium_dir):
    time_zones_df = read_table(spark, medium_dir, "service_cities")
    shapes_df = usage_types.compute_daily_shapes(
        read_readings(spark, medium_dir), time_zones_df
    )
    clusters_df = queries.station_usage_clusters(spark, medium_dir)
    joined_df = shapes_df.join(
        clusters_df, ["city", "station_id", "hours_seen"], "full"
    )
    result = joined_df.toArrow().to_pandas()

    def inertia(group):
        points = np.stack(group)
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(result.cluster) == {0, 1, 2, 3}
    assert result.groupby("cluster")["shape"].agg(inertia).sum() <= 0.3 * inertia(
        result["shape"]
    )
