from datetime import UTC, date, datetime

from pytest import approx

from spokelake.ingestion.payloads import decode_payloads, extract_networks
from spokelake.marts import rankings, services, trends
from spokelake.marts.staging import stage_readings
from tests.builders import (
    at,
    body,
    payload,
    payloads,
    reading,
    readings,
    collect_rows,
    table,
)


def test_most_and_least_used_stations_include_ties_beyond_limit(spark):
    bikes_by_station = {"a": 0, "b": 0, "c": 9}
    readings_df = readings(
        spark,
        *(reading(*pair) for pair in bikes_by_station.items()),
        reading("unrated", 0, 0),
    )
    ranking_df = rankings.most_and_least_used_stations(readings_df, places=1)
    assert collect_rows(ranking_df, "side", "station_id") == [
        ("least_used", "c"),
        ("most_used", "a"),
        ("most_used", "b"),
    ]


def test_latest_duplicate_fetch_supersedes_earlier_even_without_stations(spark):
    payload_rows = [
        payload(1, body()),
        payload(2, body(stations=[])),
        payload(3, body(), network="b"),
    ]
    networks_df = extract_networks(decode_payloads(payloads(spark, *payload_rows)))
    ranking_df = rankings.network_station_ranking(networks_df)
    assert collect_rows(ranking_df.drop("date")) == [("b", "s1", 1, 10 / 15, 1)]


def test_week_over_week_compares_only_consecutive_weeks(spark):
    rows = [
        reading(bikes=b, when=at(weeks=week)) for week, b in ((0, 5), (1, 15), (3, 5))
    ]
    comparison_df = rankings.week_over_week(readings(spark, *rows))
    assert collect_rows(
        comparison_df, "week_start", "rate_ratio", "station_change"
    ) == [
        (date(2024, 1, 1), None, None),
        (date(2024, 1, 8), 1.5, 0),
        (date(2024, 1, 22), None, None),
    ]


def test_local_hours_follow_daylight_saving_and_fall_back_to_utc(spark):
    time_zones_df = table(
        spark, "city string, time_zone string", [("A", "Europe/Berlin"), ("B", "Mars")]
    )
    friday_nights = [datetime(2024, month, 5, 22, 30, tzinfo=UTC) for month in (1, 7)]
    rows = [reading(city=city, when=night) for city in "ABC" for night in friday_nights]
    profile_df = trends.weekday_weekend_profile(
        stage_readings(readings(spark, *rows)), time_zones_df
    )
    assert collect_rows(profile_df, "city", "is_weekend", "local_hour", "readings") == [
        ("A", False, 23, 1),
        ("A", True, 0, 1),
        ("B", False, 22, 2),
        ("C", False, 22, 2),
    ]


def test_rolling_availability_counts_distinct_stations_in_seven_day_window(spark):
    station_days = [("a", 0), ("b", 0), ("a", 1), ("a", 6), ("a", 7), ("c", 20)]
    readings_df = readings(
        spark,
        *(reading(station_id, when=at(days=day)) for station_id, day in station_days),
    )
    rolling_df = trends.rolling_city_availability(readings_df).selectExpr(
        "day(date)", "days_seen", "readings", "active_stations"
    )
    expected = [(1, 1, 2, 2), (2, 2, 3, 2), (7, 3, 4, 2), (8, 3, 3, 1), (21, 1, 1, 1)]
    assert collect_rows(rolling_df) == expected


def test_busiest_hour_has_fewest_bikes_and_breaks_ties_by_earliest_hour(spark):
    counts = [(7, 1), (7, 3), (8, 2), (12, 9), (13, 9), (14, None)]
    rows = [reading(bikes=bikes, when=at(hours=hour)) for hour, bikes in counts]
    staged_df = stage_readings(
        readings(spark, *rows, reading(bikes=0, timestamp="soon"))
    )
    assert collect_rows(trends.rush_hours(staged_df)) == [("Alton", 1, 7, 2, 12, 9, 4)]


def test_rollup_counts_distinct_stations_per_period_and_city(spark):
    readings_df = readings(
        spark, reading(bikes=0), reading(when=at(days=7)), reading(city="Bray")
    )
    countries_df = table(spark, "city string, country string", [("Alton", "XX")])
    totals = {
        row[:3]: row[3:]
        for row in collect_rows(trends.availability_rollup(readings_df, countries_df))
    }
    assert len(totals) == 13
    assert totals["all", "all", "all"] == (3, 2, approx(0.4), 1 / 3)
    assert totals["all", "all", "2024-01-01"] == (2, 2, 1 / 3, 0.5)
    assert (
        totals["country", "XX", "all"]
        == totals["city", "Alton", "all"]
        == (2, 1, 1 / 3, 0.5)
    )
    assert totals["country", "unknown", "all"] == (1, 1, 0.5, 0)


def test_map_cells_floor_coordinates_and_aggregate_across_cities(spark):
    readings_df = readings(
        spark,
        reading(bikes=0, latitude=-0.001, longitude=8.005),
        reading(latitude=-0.009, longitude=8.001, city="Bray"),
        reading(latitude=0.0, longitude=0.0),
    )
    assert collect_rows(trends.availability_map_cells(readings_df)) == [
        (-1, 800, 0, 2, 2, 1 / 3, 0.5)
    ]


def test_service_status_treats_malformed_json_as_unknown(spark):
    # These JSON strings are intentionally malformed.
    malformed_json = [
        "{'renting': 0}",
        '{"renting": 0, "a": "\n"}',
        '{"renting": 0, "_end": 1} junk}',
    ]
    readings_df = readings(
        spark,
        *(
            reading(bikes=100, extra=text)
            for text in [*malformed_json, None, '{"renting": false}']
        ),
        reading(bikes=3, extra='{"renting": "+0", "returning": 0, "ebikes": 1}'),
        reading(bikes=5, extra='{"renting": 1, "ebikes": "3"}'),
        reading(bikes=None, extra='{"renting": 0, "ebikes": 9}'),
    )
    status_df = services.ebike_and_service_status(readings_df).drop("city", "date")
    assert collect_rows(status_df) == [(8, 3, 2, 1, 3, 0.5)]


def test_payment_coverage_uses_all_rows_from_latest_poll_per_station(spark):
    readings_df = readings(
        spark,
        reading("a", when=at(0), extra='{"payment": ["coin"]}'),
        reading("a", when=at(30), extra='{"payment": [" Card", "card", ""]}'),
        reading("a", when=at(30), extra='{"payment": ["key", 5]}'),
        reading("b", when=at(0), extra='{"payment": "card"}'),
    )
    assert collect_rows(
        services.payment_coverage(readings_df), "method", "stations", "share"
    ) == [
        ("card", 1, 0.5),
        ("key", 1, 0.5),
    ]
