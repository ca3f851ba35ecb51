from datetime import datetime, timedelta

import pytest

from spokelake.ingestion.networks import networks_from_setting
from spokelake.plans.backfill import (
    TimeGrid,
    backfill_from_profile,
    backfill_history,
    backfill_poll_gaps,
    expand_snapshot,
    build_feed_snapshot,
    get_backfilled_batches_table,
)
from spokelake.plans.ingest import extract
from spokelake.sources.raw_folder import RawFolder
from tests.builders import (
    at,
    body,
    payload,
    payloads,
    reading,
    readings,
    collect_rows,
    make_station_entry,
    table,
)


@pytest.fixture
def raw(spark, tmp_path):
    return RawFolder(spark, str(tmp_path / "raw"))


def backfill(spark, raw, grid, *payload_rows):
    networks_df = networks_from_setting(spark, "net")
    major_cities_df = table(spark, "city string", [])
    return backfill_history(
        payloads(spark, *payload_rows), networks_df, major_cities_df, grid, raw
    )


def test_default_range_is_midnight_a_week_ago_until_now():
    now = at(61, days=7)
    assert TimeGrid.resolve(now) == TimeGrid(at(0), now)
    assert len(TimeGrid.resolve(now)) == 7 * 48 + 3


def test_naive_bounds_are_utc_and_future_start_is_clamped_to_now():
    grid = TimeGrid.resolve(at(5), start=datetime(2024, 1, 2), end=datetime(2024, 1, 3))
    assert grid == TimeGrid(at(5), at(days=2))


@pytest.mark.parametrize(
    "choices",
    [
        {"start": at(0)},
        {"start": at(-5), "end": at(-6)},
        {"step": timedelta(0)},
        {"days_back": -1},
    ],
    ids=str,
)
def test_rejects_empty_range_or_zero_step(choices):
    with pytest.raises(ValueError):
        TimeGrid.resolve(at(0), **choices)


@pytest.mark.parametrize(("end", "step"), [(60, 30), (61, 30), (4000, 7), (9000, 2000)])
def test_expand_snapshot_repeats_each_row_for_every_instant_before_end(
    spark, end, step
):
    grid = TimeGrid(at(0), at(end), timedelta(minutes=step))
    expanded_df = expand_snapshot(readings(spark, reading(), reading()), grid)
    assert collect_rows(expanded_df, "instant") == sorted(
        [(at(m),) for m in range(0, end, step)] * 2
    )


def test_backfill_uses_latest_valid_payload(spark, raw):
    saturday = at(days=5)
    observed_row = reading("observed", when=at(1, days=5))
    raw.append(readings(spark, observed_row))
    payload_rows = [
        payload(3, body(stations=[make_station_entry(id="outdated")]), at(0)),
        payload(1, body(stations=[make_station_entry(extra={"slots": 20})]), at(30)),
        payload(2, "junk", at(60)),
    ]
    for _ in range(2):
        grid = TimeGrid(saturday, at(days=6), timedelta(hours=12))
        assert collect_rows(backfill(spark, raw, grid, *payload_rows)) == [
            (saturday.date(), "Alton", 2)
        ]
        # At midnight, 20 * (0.7 + 0.1) is just under 16 in double precision, giving 15 bikes.
        assert collect_rows(
            raw.read(), "timestamp", "station_id", "free_bikes", "empty_slots"
        ) == [
            ("2024-01-06T00:00:00+00:00", "s1", 15, 5),
            ("2024-01-06T00:01:00+00:00", "observed", 5, 5),
            ("2024-01-06T12:00:00+00:00", "s1", 6, 14),
        ]


def test_gaps_are_backfilled_in_place_with_stations_from_preceding_poll(spark, raw):
    observed_rows = [
        reading(name, when=at(m))
        for name, m in (("closed", -61), ("a", -31), ("b", 31))
    ]
    raw.append(
        readings(spark, *observed_rows, reading(city="Still silent", when=at(-61)))
    )
    major_cities_df = table(spark, "city string", [])

    manifest_df = backfill_poll_gaps(raw.read(), major_cities_df, raw).manifest
    assert collect_rows(manifest_df, "rows_written") == [(1,), (1,)]
    backfilled_df = (
        raw.read().filter("city = 'Alton'").exceptAll(readings(spark, *observed_rows))
    )
    assert collect_rows(backfilled_df, "station_id", "ingestion_timestamp") == [
        ("a", at(-30)),
        ("a", at(0)),
    ]
    assert backfill_poll_gaps(raw.read(), major_cities_df, raw).manifest.isEmpty()
    assert collect_rows(
        get_backfilled_batches_table(raw).read(), "ingestion_timestamp"
    ) == [(at(-30),), (at(0),)]


def test_every_closed_gap_is_filled_or_reported(spark, raw):
    fillable_rows = [
        reading(when=at(0)),
        reading(bikes=None, when=at(30)),
        reading(when=at(150)),
    ]
    unfillable_rows = [
        reading(bikes=None, city="Bray"),
        reading(city="Bray", when=at(150)),
    ]
    report = backfill_poll_gaps(
        readings(spark, *fillable_rows, *unfillable_rows),
        table(spark, "city string", []),
        raw,
    )
    backfilled_rows = collect_rows(raw.read(), "city", "ingestion_timestamp")
    assert backfilled_rows == [("Alton", at(minute)) for minute in (60, 90, 120)]
    assert collect_rows(report.unfilled) == [("Bray", at(30), at(150), 4)]


def test_older_payloads_are_decoded_only_when_newer_ones_are_rejected(
    spark, monkeypatch
):
    healthy_feed = [payload(i, body(), at(i)) for i in range(30)]
    broken_feed = [
        payload(100 + i, "junk" if i else body(city="Bray"), at(i), "b")
        for i in range(20)
    ]
    decoded_ids = []

    def spy_extract(payloads_df):
        decoded_ids.extend(
            payload_id for (payload_id,) in collect_rows(payloads_df, "payload_id")
        )
        return extract(payloads_df)

    monkeypatch.setattr("spokelake.plans.backfill.extract", spy_extract)
    networks_df = networks_from_setting(spark, "net,b")
    snapshot_df = build_feed_snapshot(
        payloads(spark, *healthy_feed, *broken_feed), networks_df
    )
    assert collect_rows(snapshot_df, "city", "ingestion_timestamp") == [
        ("Alton", at(29)),
        ("Bray", at(0)),
    ]
    assert sorted(decoded_ids) == [29, *range(100, 120)]


def test_raises_on_empty_snapshot(spark, raw):
    payload_rows = [payload(1, body()), payload(2, body(stations=[]), at(30))]
    with pytest.raises(ValueError, match="No listed network"):
        backfill(spark, raw, TimeGrid(at(0), at(60)), *payload_rows)


def test_custom_factors_are_clamped_and_zero_capacity_is_treated_as_missing(spark, raw):
    history_df = readings(
        spark, reading("a", 3, 7, slots=0, extra="{}"), reading("b", -1, 0)
    )
    factors = [
        (at(0), -1.0),
        (at(1), 0.1),
        (at(1), 0.59),
        (at(2), 1e300),
        (at(3), None),
    ]
    schema = "city string, instant timestamp, factor double"
    backfill_from_profile(
        history_df, table(spark, schema, [("Alton", *f) for f in factors]), raw
    )
    assert collect_rows(
        raw.read(), "station_id", "free_bikes", "empty_slots", "slots", "extra"
    ) == [
        *(("a", bikes, 10 - bikes, 0, "{}") for bikes in (0, 5, 10)),
        *[("b", -1, 0, None, None)] * 3,
    ]
