from random import Random

from pytest import approx

from spokelake.operators.reach import find_amounts_within_radius, sum_within_radius
from tests.builders import collect_rows, table
from tests.geometry import haversine_distance_m, latitude_north_by

POINT_SCHEMA = "latitude double, longitude double"


def generate_random_points(spark, count, extent_m):
    rng = Random(count)
    points = [
        (
            latitude_north_by(rng.uniform(0, extent_m)),
            8 + rng.uniform(0, extent_m) / 71_500,
        )
        for _ in range(2 * count)
    ]
    origins = points[:count]
    targets = [(*point, 2, i) for i, point in enumerate(points[count:])]
    targets_df = table(spark, f"{POINT_SCHEMA}, amount long, label long", targets)
    return origins, targets, (table(spark, POINT_SCHEMA, origins), targets_df)


def test_totals_and_nearest_target_match_brute_force(spark):
    origins, targets, input_dfs = generate_random_points(spark, 700, 800)
    expected = []
    for origin in sorted(origins):
        candidates = [
            (haversine_distance_m(origin, target[:2]), target[3]) for target in targets
        ]
        in_radius = [candidate for candidate in candidates if candidate[0] <= 500]
        expected.append(
            (
                origin[0],
                2 * len(in_radius),
                approx(min(in_radius)[0]),
                min(in_radius)[1],
            )
        )
    result_df = sum_within_radius(*input_dfs, 500).select(
        "latitude", "amount", "nearest.*"
    )
    assert collect_rows(result_df) == expected


def test_rows_per_origin_stay_bounded_in_dense_cluster(spark):
    *_, input_dfs = generate_random_points(spark, 8000, 100)
    assert find_amounts_within_radius(*input_dfs, 500).count() < 50 * 8000
