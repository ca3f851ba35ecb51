"""Boundary tests for the activity rules, using hand-calculated histories of one station."""

from datetime import date

from pytest import approx

from spokelake.activity import anomalies, daily, fleet, spells, timeline
from tests.builders import at, reading, readings, collect_rows

EVE, MONDAY = date(2023, 12, 31), date(2024, 1, 1)


def polls(spark, *rows):
    """Build readings from `(minute, bikes)` or `(minute, bikes, docks)` tuples."""
    return readings(
        spark, *(reading("a", *counts, when=at(minute)) for minute, *counts in rows)
    )


def collect_without_station_key(df):
    return collect_rows(df.drop("city", "station_id"))


def test_deduplicates_readings_and_drops_invalid_counts(spark):
    df = polls(
        spark, (0, 1, 9), (0, 2, 0), (0, 2, 1), (0, 9, -1), (10, 0, 3), (20, None, 3)
    )
    assert collect_without_station_key(timeline.deduplicate_poll_readings(df)) == [
        (at(0), 2, 1),
        (at(10), 0, 3),
    ]
    assert collect_rows(timeline.slot_readings(df), "free_bikes") == [(0,)]


def test_flows_span_midnight_but_not_missed_polls(spark):
    df = polls(spark, (-75, 5), (-45, 8), (0, 2), (30, 3), (76, 9))
    assert collect_without_station_key(daily.station_flows(df)) == [
        (EVE, 1, 0, 3, 3),
        (MONDAY, 2, 6, 1, 6),
    ]


def test_lost_demand_uses_typical_pickup_rate_for_the_hour(spark):
    tuesday = 24 * 60
    df = polls(
        spark, (0, 9), (30, 3), (tuesday, 0), (tuesday + 45, 0), (tuesday + 60, 1)
    )
    assert collect_without_station_key(daily.lost_demand(df)) == [
        (date(2024, 1, 2), 0, 3600, 900, approx(9))
    ]


def test_reading_duration_is_capped_and_split_at_midnight(spark):
    df = polls(spark, (-10, 0), (5, 4, 0), (24 * 60 - 45, 8))
    assert collect_without_station_key(daily.time_weighted_service(df)) == [
        (EVE, 600, 600, 0, 0),
        (MONDAY, 300 + 2700 + 2700, 300, 2700, (4 + 8) * 2700 / 5700),
    ]


def test_missed_poll_closes_spell_with_null_end_time(spark):
    df = polls(spark, (-30, 0), (15, 0), (61, 0), (90, 0, 0), (120, 3, 0))
    assert collect_without_station_key(spells.empty_and_full_spells(df)) == [
        (at(-30), "empty", at(15), None, 2),
        (at(61), "empty", at(61), at(90), 1),
        (at(120), "full", at(120), None, 1),
    ]


def test_stuck_station_requires_full_day_and_ten_readings(spark):
    at_threshold = [(160 * step, 1) for step in range(10)]
    too_short = [(2000 + step, 2) for step in range(30)]
    too_few = [(3000 + 1000 * step, 1) for step in range(9)]
    stuck = spells.stuck_stations(polls(spark, *at_threshold, *too_short, *too_few))
    assert collect_without_station_key(stuck) == [(at(0), at(days=1), 10, 1, 5, False)]


def test_reverting_to_previous_name_creates_new_version(spark):
    names_by_day = {0: "Mill", 1: "Mill", 9: "Mill", 10: "mill", 11: "Mill"}
    rows = [
        reading(name=name, slots=9, when=at(days=day))
        for day, name in names_by_day.items()
    ]
    versions = spells.station_versions(
        readings(spark, *rows, reading(name="No capacity"))
    )
    assert collect_rows(
        versions, "version", "name", "valid_from", "valid_to", "readings"
    ) == [
        (1, "Mill", at(days=0), at(days=10), 3),
        (2, "mill", at(days=10), at(days=11), 1),
        (3, "Mill", at(days=11), None, 1),
    ]


def test_resampling_forward_fills_counts_for_two_hours(spark):
    df = polls(spark, (-40, 1), (-35, 2), (0, 3), (180, 4))
    assert collect_rows(
        timeline.resample_half_hours(df), "instant", "observed_at", "free_bikes"
    ) == [
        (at(-30), at(-35), 2),
        *((at(minute), at(0), 3) for minute in (0, 30, 60, 90, 120)),
        (at(150), at(0), None),
        (at(180), at(180), 4),
    ]


def test_bikes_in_use_is_null_when_a_station_is_missing(spark):
    other_station = readings(
        spark, reading("b", 5, when=at(0)), reading("b", 1, when=at(30))
    )
    df = polls(spark, (0, 5), (30, 6), (60, 2)).union(other_station)
    assert collect_rows(fleet.bikes_in_use(df), "slot_start", "bikes_in_use") == [
        (at(0), 0),
        (at(30), 3),
        (at(60), None),
    ]


def test_anomaly_must_be_strictly_beyond_three_times_iqr(spark):
    bikes = [10] * 12 + [13, 14, 7, 6]
    result = anomalies.availability_anomalies(
        polls(spark, *enumerate(bikes), (60, 200))
    )
    assert collect_rows(result, "free_bikes", "q1", "q3", "direction") == [
        (6, 10, 10, "low"),
        (14, 10, 10, "high"),
    ]
