from spokelake.ingestion.payloads import decode_payloads
from spokelake.marts.staging import stage_readings
from spokelake.marts.summary import get_station_day_rows, summarize_readings
from spokelake.quality import feeds, history
from spokelake.quality.not_null import (
    build_checks_from_counts,
    not_null_checks,
    report_checks,
)
from tests.builders import (
    at,
    body,
    payload,
    payloads,
    reading,
    readings,
    collect_rows,
    make_station_entry,
)


def test_not_null_checks_match_for_readings_and_summary(spark):
    rows = [
        reading(station="", name=None),
        reading(timestamp="2024"),
        reading(None, city=None),
    ]
    staged_df = stage_readings(readings(spark, *rows))
    for checks_df in (
        not_null_checks(staged_df),
        build_checks_from_counts(get_station_day_rows(summarize_readings(staged_df))),
    ):
        report = report_checks(checks_df)
        failure_counts = {
            column: count for column, count in report.failures.items() if count
        }
        assert failure_counts == {"station_id": 1, "station_timestamp": 1, "city": 1}
        assert not report.passed


def test_empty_input_passes_all_not_null_checks(spark):
    report = report_checks(not_null_checks(stage_readings(readings(spark))))
    assert report.passed and len(report.failures) == 9


def test_poll_gap_is_ongoing_when_only_other_cities_have_later_polls(spark):
    polls = [("Alton", -31), ("Alton", 59), ("Bray", 90), ("Bray", 149)]
    readings_df = readings(
        spark, *(reading(city=city, when=at(minute)) for city, minute in polls)
    )
    assert collect_rows(history.poll_gaps(readings_df)) == [
        ("Alton", at(-30), at(30), 2, False),
        ("Alton", at(60), at(150), 3, True),
    ]


def test_freshness_lag_is_floored_to_whole_seconds(spark):
    timestamps = [
        at(seconds=-lag_s).isoformat() for lag_s in (-0.5, 3600.9, 3601, 10**9)
    ] + [None]
    rows = [reading(timestamp=ts) for ts in timestamps] + [
        reading(city="Bray", timestamp="")
    ]
    freshness_df = history.feed_freshness(stage_readings(readings(spark, *rows)))
    assert collect_rows(freshness_df.drop("date")) == [
        ("Alton", 4, 1, 2, 3600, 10**9, 10**9),
        ("Bray", 0, 1, 0, None, None, None),
    ]


def test_station_churn_compares_against_previous_day_with_data(spark):
    stations_by_day = {0: "ab", 1: "bc", 5: "abd", 6: "e"}
    rows = [
        reading(station, when=at(days=day))
        for day in stations_by_day
        for station in stations_by_day[day]
    ]
    churn_df = history.station_churn(readings(spark, *rows, rows[0]))
    assert [row[2:] for row in collect_rows(churn_df)] == [
        (2, 2, 0, 0),
        (2, 1, 0, 1),
        (3, 1, 1, 1),
        (1, 1, 0, 3),
    ]


def test_fetch_counts_as_successful_if_any_of_its_payloads_is_accepted(spark):
    fetches = [
        (-30, None),
        (0, "junk"),
        (30, None),
        (30, body(stations=[])),
        (9000, None),
    ]
    payload_rows = [
        payload(-i, text, at(minute)) for i, (minute, text) in enumerate(fetches)
    ]
    assert collect_rows(
        feeds.feed_outages(decode_payloads(payloads(spark, *payload_rows)))
    ) == [
        ("net", at(-30), at(0), 2, at(30)),
        ("net", at(9000), at(9000), 1, None),
    ]


def test_schema_drift_reports_fields_that_ingestion_drops_or_rejects(spark):
    stations = [
        make_station_entry(extra={"uid": 5, "Zone": None}),
        make_station_entry(extra=[1]),
        None,
    ]
    drift_df = feeds.feed_schema_drift(
        payloads(spark, payload(1, body(stations=stations)))
    )
    assert collect_rows(drift_df, "extra_key", "json_kind", "declared") == [
        ("Zone", "null", False),
        ("uid", "number", True),
    ]


def test_reading_can_fail_multiple_range_checks(spark):
    readings_df = readings(
        spark,
        *[reading("over", 6, slots=5)] * 2,
        reading("full", 5, slots=5),
        reading("broken", 1, -1, slots=0, latitude=0.0, longitude=0.0),
        reading("ahead", timestamp=at(1).isoformat(), latitude=91.0),
        reading("unknown", None, None, latitude=None, timestamp=None),
    )
    checks_df = history.reading_range_checks(stage_readings(readings_df)).drop(
        "city", "date"
    )
    assert collect_rows(checks_df) == [(6, 1, 1, 2, 2, 1, 1)]
