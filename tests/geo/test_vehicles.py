from pytest import approx

from spokelake.geo.vehicles import stray_vehicles, vehicle_moves
from spokelake.ingestion.payloads import (
    decode_payloads,
    flatten_vehicles,
    extract_networks,
)
from tests.builders import (
    at,
    body,
    payload,
    payloads,
    collect_rows,
    make_station_entry,
    make_vehicle_entry,
)
from tests.geometry import latitude_north_by


def make_vehicle_at_distance(distance_m, vehicle_id="v1"):
    return make_vehicle_entry(id=vehicle_id, latitude=latitude_north_by(distance_m))


def decode(spark, *fetches):
    payload_rows = [
        payload(n, body(**fields), at(minute))
        for n, (minute, fields) in enumerate(fetches)
    ]
    return decode_payloads(payloads(spark, *payload_rows))


def test_vehicle_moves_ignores_gps_drift_and_invalid_positions(spark):
    decoded_df = decode(
        spark,
        (0, {"vehicles": [make_vehicle_at_distance(0)]}),
        (
            30,
            {"vehicles": [make_vehicle_at_distance(900), make_vehicle_at_distance(99)]},
        ),
        (60, {"vehicles": [make_vehicle_entry(latitude=0, longitude=0)]}),
        (5000, {"vehicles": [make_vehicle_at_distance(200)]}),
    )
    moves_df = vehicle_moves(flatten_vehicles(decoded_df))
    assert collect_rows(moves_df, "left_at", "arrived_at", "distance_m") == [
        (at(30), at(5000), approx(101))
    ]


def test_stray_detection_uses_stations_from_same_payload(spark):
    decoded_df = decode(
        spark,
        (0, {"vehicles": [make_vehicle_at_distance(5000, "superseded")]}),
        (
            0,
            {
                "vehicles": [
                    make_vehicle_at_distance(99),
                    make_vehicle_at_distance(99),
                    make_vehicle_at_distance(101, "v2"),
                    make_vehicle_at_distance(0, "v3"),
                ]
            },
        ),
        (30, {"vehicles": [make_vehicle_at_distance(0)], "stations": []}),
    )
    assert collect_rows(stray_vehicles(extract_networks(decoded_df)).drop("date")) == [
        ("net", 5, 2, 3, 2)
    ]


def test_stray_detection_avoids_all_pairs_comparison_on_dense_input(spark):
    offsets = [i / 1000 for i in range(10_000)]
    stations = [
        make_station_entry(latitude=latitude_north_by(offset)) for offset in offsets
    ]
    vehicles = [
        make_vehicle_at_distance(start + offset)
        for start in (0, 80, 120)
        for offset in offsets
    ]
    decoded_df = decode(spark, (0, {"stations": stations, "vehicles": vehicles}))
    assert collect_rows(
        stray_vehicles(extract_networks(decoded_df)), "stray_sightings"
    ) == [(10_000,)]
