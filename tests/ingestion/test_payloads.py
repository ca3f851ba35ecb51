"""Tests for payload decoding. The documents are synthetic and many are deliberately invalid."""

from spokelake.ingestion.payloads import (
    decode_payloads,
    flatten_vehicles,
    ingest_summary,
    extract_networks,
)
from tests.builders import (
    MISSING,
    at,
    body,
    payload,
    payloads,
    get_executed_plan,
    collect_rows,
    make_station_entry,
    make_vehicle_entry,
)


def decode(spark, *bodies):
    return decode_payloads(
        payloads(spark, *(payload(n, raw_body) for n, raw_body in enumerate(bodies)))
    )


def make_body_with_valid_station(**overrides):
    return body(stations=[make_station_entry(), make_station_entry(**overrides)])


def test_rejects_whole_payload_with_first_applicable_reason(spark):
    cases = {
        body(): None,
        body(stations=[], vehicles=None, unknown={"key": 1}): None,
        make_body_with_valid_station(
            free_bikes=-1, latitude=999, timestamp="soon"
        ): None,
        None: "fetch",
        "<html>": "json",
        body()[:-1]: "json",
        body() + body(): "json",
        body().replace('"href"', '"name"'): "json",
        "[]": "network",
        '{"network": null}': "network",
        body(stations=MISSING): "network",
        body(company=["A", None]): "network",
        body(vehicles={}): "network",
        body(city=None, stations=[None]): "network",
        body(stations=[None], vehicles=[None]): "station",
        make_body_with_valid_station(free_bikes=10.5): "station",
        make_body_with_valid_station(free_bikes=MISSING): "station",
        make_body_with_valid_station(extra={"uid": 5}): "station",
        make_body_with_valid_station(extra={"rental_uris": []}): "station",
        body(vehicles=[make_vehicle_entry(id=MISSING)]): "vehicle",
    }
    assert dict(collect_rows(decode(spark, *cases), "body", "reject_reason")) == cases


def test_failed_fetch_is_rejected_regardless_of_body(spark):
    decoded_df = decode_payloads(payloads(spark, payload(1, body(), error="http_500")))
    assert collect_rows(decoded_df, "accepted", "reject_reason") == [(False, "fetch")]


def test_accepted_payloads_decode_to_typed_nested_columns(spark):
    station = make_station_entry(
        free_bikes="4", extra={"payment": ["key"], "has_ebikes": 0}
    )
    networks_df = extract_networks(
        decode(spark, body(stations=[station], ebikes="true"), "junk")
    )
    columns = [
        "company",
        "city",
        "ebikes",
        "stations.free_bikes",
        "stations.extra.payment",
    ]
    assert collect_rows(
        networks_df, *columns, "stations.extra.has_ebikes", "vehicles.id"
    ) == [(["Wheels Ltd"], "Alton", True, [4], [["key"]], [False], None)]


def test_flatten_vehicles_preserves_source_entries(spark):
    entries = [
        make_vehicle_entry(),
        make_vehicle_entry(timestamp="+00:00Z", kind="ebike", extra={"n": [None]}),
    ]
    vehicles_df = flatten_vehicles(
        decode(spark, body(vehicles=entries), body(vehicles=[]))
    )
    assert collect_rows(
        vehicles_df, "entry_no", "vehicle_id", "timestamp", "kind", "extra"
    ) == [
        (0, "v1", "2024-01-01T00:00:00Z", None, None),
        (1, "v1", "+00:00Z", "ebike", '{"n":[null]}'),
    ]


def test_summary_counts_network_without_stations_as_success(spark):
    payloads_df = payloads(
        spark,
        payload(1, make_body_with_valid_station(), at(29), "a"),
        payload(2, body(stations=[]), at(30), "a"),
        payload(3, make_body_with_valid_station(id=None), at(31), "b"),
    )
    assert collect_rows(ingest_summary(decode_payloads(payloads_df))) == [
        ("network", "a", 2, 0, 2),
        ("network", "b", 0, 1, 0),
        ("run", "2024-01-01 00:00", 1, 0, 2),
        ("run", "2024-01-01 00:30", 1, 1, 0),
        ("total", "all", 2, 1, 2),
    ]


def test_each_body_is_parsed_once_in_the_jvm_without_a_shuffle(spark):
    plan = get_executed_plan(flatten_vehicles(decode(spark, body())))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan
