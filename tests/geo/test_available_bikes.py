from functools import partial
from random import Random

import pytest
from pytest import approx

from spokelake.geo import neighbors
from spokelake.operators.reach import daily_totals_within
from tests.builders import at, reading, readings, collect_rows
from tests.costs import measure_cost, generate_readings
from tests.geometry import haversine_distance_m, latitude_north_by


def test_stations_are_paired_per_day_and_not_per_half_hour(spark):
    readings_df = generate_readings(spark, stations=200, polls=96)
    cost = measure_cost(
        spark, lambda: neighbors.nearest_available_bike(readings_df).toArrow()
    )
    assert cost.shuffled_rows < 200 * 96


@pytest.mark.parametrize("max_listed", [0, 14, 1000])
def test_dense_and_sparse_locations_match_brute_force(spark, monkeypatch, max_listed):
    patched_daily_totals = partial(daily_totals_within, max_listed=max_listed)
    monkeypatch.setattr(neighbors, "daily_totals_within", patched_daily_totals)
    rng = Random(7)
    coordinates = [(latitude_north_by(rng.uniform(0, 70) ** 2), 8.0) for _ in range(40)]
    positions = {f"s{i:02}": rng.choice(coordinates) for i in range(70)}
    times = [at(minute) for minute in (-30, 0, 30)]
    bikes = {
        (station, time): rng.choice([0, 0, 1, 4])
        for station in positions
        for time in times
    }

    expected = []
    for station, time in sorted(key for key, count in bikes.items() if count == 0):
        distances = sorted(
            (haversine_distance_m(positions[station], positions[other]), other)
            for other in positions
        )
        nearby = [
            (distance_m, other)
            for distance_m, other in distances
            if distance_m <= 500 and bikes[other, time]
        ]
        distance_m, nearest_id = nearby[0] if nearby else (None, None)
        bikes_nearby = sum(bikes[other, time] for _, other in nearby)
        expected.append((station, time, bikes_nearby, nearest_id, approx(distance_m)))
    rows = [
        reading(s, n, when=time, latitude=positions[s][0])
        for (s, time), n in bikes.items()
    ]
    result_df = neighbors.nearest_available_bike(readings(spark, *rows))
    assert collect_rows(result_df.drop("city", "neighbor_city")) == expected
