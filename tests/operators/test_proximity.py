from random import Random

import pytest

from spokelake.operators.proximity import (
    find_nearest_within_radius,
    find_pairs_within_radius,
)
from tests.builders import get_executed_plan, collect_rows, table
from tests.geometry import haversine_distance_m

POINT_SCHEMA = "number long, latitude double, longitude double"


@pytest.fixture(scope="module")
def points():
    """Points covering a town, a dense cluster in it, duplicates, the antimeridian and a pole."""
    rng = Random(4)

    def sample_near(latitude, longitude, degrees, count):
        return [
            (
                latitude + rng.uniform(-degrees, degrees),
                longitude + rng.uniform(0, degrees),
            )
            for _ in range(count)
        ]

    locations = (
        sample_near(50, 8, 0.02, 60)
        + sample_near(50, 8, 0.00003, 40)
        + [(50.001, 8.001)] * 5
    )
    locations += sample_near(-16, 179.997, 0.003, 8) + sample_near(-16, -180, 0.003, 8)
    locations += [(89.998, longitude) for longitude in range(-180, 180, 71)] + [
        (90.0, 0.0),
        (1, 1),
    ]
    return [
        (point_id, *map(float, location)) for point_id, location in enumerate(locations)
    ]


@pytest.mark.parametrize("targets_per_slice", [7, 1000])
def test_finds_each_pair_within_radius_once(spark, points, targets_per_slice):
    points_df = table(spark, POINT_SCHEMA, points)
    pairs_df = find_pairs_within_radius(
        points_df, points_df, 500, targets_per_slice=targets_per_slice
    )
    assert collect_rows(pairs_df, "origin.number", "target.number") == [
        (a[0], b[0])
        for a in points
        for b in points
        if haversine_distance_m(a[1:], b[1:]) <= 500
    ]
    assert "NestedLoop" not in get_executed_plan(
        pairs_df
    ) and "Cartesian" not in get_executed_plan(pairs_df)


@pytest.mark.parametrize("targets_per_slice", [30, 1000], ids=["widening", "at once"])
def test_nearest_within_radius_matches_brute_force(spark, points, targets_per_slice):
    points_df = table(spark, POINT_SCHEMA, points)
    nearest_df = find_nearest_within_radius(
        points_df.drop("number").distinct(), points_df, 3, 400, targets_per_slice
    )

    expected = []
    for origin in {point[1:] for point in points}:
        by_distance = sorted(
            (haversine_distance_m(origin, point[1:]), point[0]) for point in points
        )
        expected += [
            (*origin, point_id)
            for distance_m, point_id in by_distance[:3]
            if distance_m <= 400
        ]
    assert collect_rows(nearest_df, "latitude", "longitude", "target.number") == sorted(
        expected
    )
