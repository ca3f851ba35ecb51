"""Test the five core marts against hand-calculated results for one day of readings."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, unix_seconds
from pytest import approx

from spokelake.marts import core, queries
from spokelake.marts.conventions import CLOUD_CONVENTIONS, LOCAL_CONVENTIONS
from spokelake.marts.definitions import MARTS
from spokelake.marts.staging import stage_readings
from spokelake.marts.summary import summarize_readings
from tests.builders import at, reading, readings, collect_rows
from tests.comparison import assert_same_rows

NOON = at(days=6, hours=12)
SUNDAY = date(2024, 1, 7)


@pytest.fixture(scope="module")
def staged(spark):
    counts = [
        ("a", 2, 8, 10),
        ("a", 6, 2, None),
        ("b", 4, 5, 20),
        ("c", 0, 5, 5),
        ("d", 0, 0, 0),
        ("e", 6, 0, 4),
    ]
    rows = [
        reading(station_id, bikes, docks, NOON, slots=slots)
        for station_id, bikes, docks, slots in counts
    ]
    return stage_readings(readings(spark, *rows))


def test_station_utilization_is_mean_of_ratios(staged):
    mart_df = core.station_utilization(staged)
    assert collect_rows(
        mart_df, "station_id", "avg_total_slots", "avg_utilization_rate"
    ) == [
        ("a", 9, approx(0.475)),
        ("b", 20, 0.2),
        ("c", 5, 0),
        ("d", 0, None),
        ("e", 4, 1.5),
    ]


def test_city_comparison(staged):
    assert collect_rows(core.city_comparison(staged)) == [
        (
            "Alton",
            SUNDAY,
            5,
            3,
            approx(10 / 3),
            approx(9 / 19),
            approx(1 / 3),
            approx(1 / 3),
        )
    ]


@pytest.mark.parametrize(
    ("conventions", "weekday", "week_start", "ranks"),
    [
        (LOCAL_CONVENTIONS, 0, date(2024, 1, 1), [2, 2, 1, 5, 4]),
        (CLOUD_CONVENTIONS, 1, SUNDAY, [3, 3, 2, 1, 5]),
    ],
    ids=["local", "cloud"],
)
def test_marts_apply_weekday_week_start_and_ranking_conventions(
    staged, conventions, weekday, week_start, ranks
):
    assert collect_rows(
        core.city_hourly_trends(summarize_readings(staged), conventions)
    ) == [("Alton", SUNDAY, 12, weekday, 3, approx(10 / 3), 18, 5)]
    assert collect_rows(core.weekly_trends(staged, conventions)) == [
        ("Alton", week_start, 3, approx(9 / 19), 5)
    ]
    assert conventions.week_of(SUNDAY)[0] == week_start
    ranking_df = core.station_ranking(staged, conventions)
    assert collect_rows(ranking_df, "station_id", "utilization_rank") == list(
        zip("abcde", ranks)
    )


def test_hourly_trends_use_feed_hour_and_ingestion_date(spark):
    late_reading = reading(when=at(10), timestamp="2023-12-31T23:50:00Z")
    readings_df = readings(
        spark,
        late_reading,
        late_reading | {"name": "Renamed"},
        reading("untimed", timestamp="soon"),
    )
    hourly_df = core.city_hourly_trends(summarize_readings(stage_readings(readings_df)))
    assert collect_rows(
        hourly_df, "date", "hour_of_day", "total_free_bikes", "active_stations"
    ) == [(date(2024, 1, 1), 23, 10, 1)]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_from_summary_matches_mart_from_readings(spark, odd_dir, mart):
    mart_df = mart.build(
        summarize_readings(queries.stage_readings(spark, odd_dir)), LOCAL_CONVENTIONS
    )
    assert mart_df.schema.simpleString() == mart.schema.simpleString()
    assert_same_rows(mart_df, getattr(queries, mart.name)(spark, odd_dir))


def test_marts_do_not_overflow_on_max_long_counts(spark):
    extreme_reading = reading(bikes=2**63 - 1, docks=2**63 - 1)
    summary_df = summarize_readings(
        stage_readings(readings(spark, extreme_reading, extreme_reading))
    )
    for mart in MARTS:
        assert (
            mart.build(summary_df, LOCAL_CONVENTIONS).first().avg_free_bikes == 2.0**63
        )


def test_strict_staging_rejects_unparseable_timestamps_but_allows_nulls(spark):
    valid_df = readings(spark, reading(), reading(timestamp=None))
    assert collect_rows(stage_readings(valid_df, strict=True), "station_timestamp") == [
        (None,),
        (at(0),),
    ]
    with pytest.raises(PySparkException, match="Unparseable station time: 2024"):
        stage_readings(
            readings(spark, reading(timestamp="2024")), strict=True
        ).collect()


def test_nanoseconds_round_to_nearest_second_with_ties_to_later_second(spark):
    cases = {499_999_999: 0, 500_000_000: 1, -500_000_000: 0, -500_000_001: -1}
    cases[1_743_881_712_499_999_999] = 1_743_881_712
    readings_df = readings(spark, *(reading(slots=nanos) for nanos in cases))
    staged_df = stage_readings(
        readings_df.withColumn("ingestion_timestamp", col("slots"))
    )
    assert (
        dict(
            collect_rows(staged_df.select("slots", unix_seconds("ingestion_timestamp")))
        )
        == cases
    )
