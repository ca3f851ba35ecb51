from random import Random

import pytest
from pytest import approx

from spokelake.geo import neighbors
from spokelake.geo.rebalancing import rebalancing_plan
from spokelake.geo.trips import trip_flow_estimate
from spokelake.geo.zones import walkable_zones
from spokelake.operators.proximity import choose_search_radii
from spokelake.sources.tables import read_readings
from spokelake.sql_definitions import sql_definition
from tests.builders import at, reading, readings, collect_rows
from tests.comparison import assert_matches_sql
from tests.geometry import haversine_distance_m, latitude_north_by


def test_nearest_stations_uses_latest_valid_position(spark):
    readings_df = readings(
        spark,
        reading("moved", when=at(0), latitude=latitude_north_by(5000)),
        reading("moved", when=at(30), latitude=latitude_north_by(999)),
        reading("moved", when=at(60), latitude=0.0, longitude=0.0),
        reading("fixed", city="Bray"),
        reading("far", latitude=latitude_north_by(-1001)),
    )
    assert collect_rows(
        neighbors.nearest_stations(readings_df),
        "station_id",
        "neighbor_id",
        "distance_m",
    ) == [
        ("fixed", "moved", approx(999)),
        ("moved", "fixed", approx(999)),
    ]


def test_many_colocated_stations_get_three_lowest_neighbor_ids(spark):
    station_ids = [f"{i:05}" for i in range(20_000)]
    nearest_df = neighbors.nearest_stations(readings(spark, *map(reading, station_ids)))
    assert collect_rows(nearest_df, "station_id", "place", "neighbor_id") == [
        (station_id, rank, other)
        for station_id in station_ids
        for rank, other in enumerate(
            [other for other in station_ids[:4] if other != station_id][:3], 1
        )
    ]


def test_alternatives_must_have_a_bike_in_the_same_half_hour(spark):
    readings_df = readings(
        spark,
        reading("empty", 0, when=at(0)),
        reading("empty", 0, when=at(30)),
        reading("near", 2, when=at(29), latitude=latitude_north_by(100), city="Bray"),
        reading("further", 3, when=at(0), latitude=latitude_north_by(499)),
        reading("too far", 9, when=at(30), latitude=latitude_north_by(501)),
    )
    result_df = neighbors.nearest_available_bike(readings_df)
    assert collect_rows(result_df, "slot_start", "bikes_nearby", "neighbor_id") == [
        (at(0), 5, "near"),
        (at(30), 0, None),
    ]


def test_correlation_is_null_for_constant_series(spark):
    series = {"a": [1, 2, 3, 4], "b": [8, 6, None, 2], "c": [7, 7, 7, 7], "d": [1, 2]}
    rows = [
        reading(station, bikes, when=at(30 * (slot - 2)))
        for station, counts in series.items()
        for slot, bikes in enumerate(counts)
    ]
    result_df = neighbors.neighbor_correlations(
        readings(spark, *rows), min_shared_slots=3
    )
    assert collect_rows(
        result_df, "station_a", "station_b", "shared_slots", "correlation"
    ) == [
        ("a", "b", 3, approx(-1)),
        ("a", "c", 4, None),
        ("b", "c", 3, None),
    ]


def test_colocated_stations_with_few_readings_are_not_paired(spark):
    colocated_df = readings(spark, *(reading(str(i)) for i in range(60_000)))
    assert collect_rows(neighbors.neighbor_correlations(colocated_df)) == []


def test_zones_match_brute_force_connected_components(spark):
    rng = Random(7)
    coordinates = [
        (latitude_north_by(rng.uniform(0, 4000)), 8 + rng.uniform(0, 0.06))
        for _ in range(120)
    ]
    coordinates += [
        (latitude_north_by(rng.uniform(0, 60)), 8.0) for _ in range(300)
    ] + coordinates[:5]
    coordinates += [(latitude_north_by(-399.9 * step), 9.0) for step in range(30)] + [
        (latitude_north_by(400.1), 9.0)
    ]
    positions = {f"{i:03}": point for i, point in enumerate(coordinates)}

    adjacency = {
        a: {
            b
            for b in positions
            if haversine_distance_m(positions[a], positions[b]) <= 400
        }
        for a in positions
    }
    zones = {}
    for station in positions:
        if station not in zones:
            zone, frontier = set(), {station}
            while frontier:
                zone |= frontier
                frontier = (
                    set().union(*(adjacency[member] for member in frontier)) - zone
                )
            zones |= dict.fromkeys(zone, zone)

    rows = [
        reading(station_id, latitude=point[0], longitude=point[1])
        for station_id, point in positions.items()
    ]
    result_df = walkable_zones(readings(spark, *rows))
    assert collect_rows(
        result_df, "station_id", "zone_station_id", "zone_size", "links"
    ) == [
        (
            station_id,
            min(zones[station_id]),
            len(zones[station_id]),
            len(adjacency[station_id]) - 1,
        )
        for station_id in positions
    ]


def plan_moves_brute_force(rows):
    def compute_surplus(row):
        return row["free_bikes"] - (row["free_bikes"] + row["empty_slots"]) // 2

    surplus = {r["station_id"]: compute_surplus(r) for r in rows}
    positions = {r["station_id"]: (r["latitude"], r["longitude"]) for r in rows}
    cities = {r["station_id"]: r["city"] for r in rows}
    pairs = [
        (haversine_distance_m(positions[source], positions[target]), source, target)
        for source in surplus
        for target in surplus
        if surplus[source] > 0 > surplus[target] and cities[source] == cities[target]
    ]
    moves = []
    for distance_m, source, target in sorted(
        (int(m), s, t) for m, s, t in pairs if m <= 1000
    ):
        if bikes := min(surplus[source], -surplus[target]):
            surplus[source] -= bikes
            surplus[target] += bikes
            moves.append((cities[source], source, target, bikes, distance_m))
    return sorted(moves)


@pytest.mark.parametrize(
    "max_rows_per_task", [30, 10_000], ids=["in passes", "by city"]
)
def test_rebalancing_plan_matches_sequential_greedy_matching(spark, max_rows_per_task):
    rng = Random(8)
    # One dense location, two equidistant ones, scattered stations and a small second city.
    locations = [("Alton", 0)] * 60 + [("Alton", 200.2), ("Alton", -200.4)] * 2
    locations += [("Alton", rng.uniform(1500, 9000)) for _ in range(30)] + [
        ("Bray", 0)
    ] * 4
    station_ids = rng.sample(range(1000), len(locations))
    rows = [
        reading(
            str(station_id),
            *rng.choices([0, 1, 4, 9, 150], k=2),
            city=city,
            latitude=latitude_north_by(offset_m),
        )
        for station_id, (city, offset_m) in zip(station_ids, locations)
    ]
    plan_df = rebalancing_plan(
        readings(spark, *rows), max_rows_per_task=max_rows_per_task
    )
    assert collect_rows(plan_df) == plan_moves_brute_force(rows)


def test_rebalancing_with_expanding_search_radii_matches_brute_force(spark):
    rng = Random(10)
    rows = [
        reading(
            str(station_id),
            *rng.choices(range(9), k=2),
            latitude=latitude_north_by(offset_m),
        )
        for station_id, offset_m in enumerate(rng.uniform(0, 1100) for _ in range(800))
    ]
    dense_df = readings(spark, *rows)
    assert (
        len(
            choose_search_radii(
                dense_df.filter("abs(free_bikes - empty_slots) > 1"), 1000
            )
        )
        > 1
    )
    assert collect_rows(rebalancing_plan(dense_df)) == plan_moves_brute_force(rows)


@pytest.mark.parametrize("max_rows_per_task", [0, 100], ids=["in passes", "by city"])
def test_rebalancing_breaks_distance_ties_by_station_id(spark, max_rows_per_task):
    target_offsets = {"t1": 100.2, "t2": -100.7, "t3": 100.2}
    rows = [
        reading(station_id, 0, 4, latitude=latitude_north_by(offset_m))
        for station_id, offset_m in target_offsets.items()
    ]
    plan_df = rebalancing_plan(
        readings(spark, reading("g", 10, 0), *rows), 1000, max_rows_per_task
    )
    assert collect_rows(plan_df, "to_station", "bikes") == [
        ("t1", 2),
        ("t2", 2),
        ("t3", 1),
    ]


def test_disconnected_components_of_large_city_skip_iterative_passes(
    spark, monkeypatch
):
    monkeypatch.delattr("spokelake.geo.rebalancing._serve_uncontested")
    rows = [
        reading(
            f"{component}-{n}",
            *counts,
            latitude=latitude_north_by(5000 * component + 10.3 * n * n),
        )
        for component in range(5)
        for n, counts in enumerate([(9, 0), (0, 6)] * 3)
    ]
    plan_df = rebalancing_plan(readings(spark, *rows), max_rows_per_task=20)
    assert collect_rows(plan_df) == plan_moves_brute_force(rows)


def test_pickups_are_allocated_in_proportion_to_nearby_returns(spark):
    stations = {
        "from": (0, 8, 0),
        "near": (100, 0, 1),
        "further": (1400, 0, 3),
        "far": (1501, 0, 9),
    }
    rows = [
        reading(
            station_id, bikes, when=at(30 * poll), latitude=latitude_north_by(offset_m)
        )
        for station_id, (offset_m, *counts) in stations.items()
        for poll, bikes in enumerate(counts)
    ]
    assert collect_rows(
        trip_flow_estimate(readings(spark, *rows)), "to_station", "trips"
    ) == [
        ("further", approx(6)),
        ("near", approx(2)),
    ]


def test_trip_flow_matches_sql_when_cities_exceed_task_limit(spark, small_dir):
    trips_df = trip_flow_estimate(
        read_readings(spark, small_dir), max_routes_per_task=6
    )
    assert_matches_sql(trips_df, sql_definition("trip_flow_estimate"), small_dir)
