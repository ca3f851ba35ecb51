from functools import partial
from itertools import accumulate, pairwise
from random import Random

import pytest

from spokelake.ingestion.payloads import decode_payloads
from spokelake.ingestion.stations import normalize_stations
from spokelake.streaming.alerts import SilenceAlerts, StatusAlerts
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
from tests.costs import measure_cost, generate_readings


def test_station_state_persists_across_micro_batches(spark, tmp_path, deliver):
    alerts = StatusAlerts(spark, str(tmp_path / "alerts"))
    deliver(alerts.start, readings(spark, reading(when=at(-30)), reading(when=at(30))))
    assert alerts.read().isEmpty()

    counts_by_minute = {0: (0, 0), 60: (1, 1), 90: (0, 1), 120: (-1, 1), 9000: (1, 0)}
    second_batch = [
        reading("a", *counts, when=at(minute))
        for minute, counts in counts_by_minute.items()
    ]
    deliver(alerts.start, readings(spark, *second_batch), twice=True)
    assert collect_rows(alerts.read().drop("city", "station_id")) == [
        (at(90), "normal", "empty", at(-30)),
        (at(9000), "empty", "full", at(90)),
    ]


@pytest.mark.parametrize("job", [StatusAlerts, SilenceAlerts])
def test_late_readings_are_counted(spark, tmp_path, deliver, job):
    late_counts = []
    start_query = partial(
        job(spark, str(tmp_path / "alerts")).start, on_late=late_counts.append
    )
    deliver(start_query, readings(spark, reading(when=at(30))))
    deliver(
        start_query,
        readings(spark, *(reading(when=at(m)) for m in (0, 30, 60)), reading("new")),
    )
    assert late_counts == [0, 2]


def test_alerts_can_run_directly_on_payload_stream(spark, tmp_path, deliver):
    alerts = StatusAlerts(spark, str(tmp_path / "alerts"))

    def start_query(payloads_df, checkpoint_dir):
        return alerts.start(
            normalize_stations(decode_payloads(payloads_df)), checkpoint_dir
        )

    empty_station_body = body(stations=[make_station_entry(free_bikes=0)])
    deliver(
        start_query,
        payloads(spark, payload(1, body()), payload(2, empty_station_body, at(30))),
    )
    assert collect_rows(alerts.read(), "changed_at", "new_state") == [(at(30), "empty")]


def test_silence_alert_opens_as_event_time_advances_and_closes_on_next_reading(
    spark, tmp_path, deliver
):
    alerts = SilenceAlerts(spark, str(tmp_path / "alerts"))

    def process_and_collect(*rows, twice=False):
        deliver(alerts.start, readings(spark, *rows), twice)
        return collect_rows(alerts.read().drop("city"))

    assert (
        process_and_collect(reading("quiet", None, None), reading("busy", when=at(120)))
        == []
    )
    assert process_and_collect(reading("busy", when=at(120, microseconds=1))) == [
        ("quiet", at(0), None)
    ]
    assert process_and_collect(reading("quiet", when=at(200)), twice=True) == [
        ("quiet", at(0), at(200))
    ]


def test_regular_polls_are_pre_aggregated_before_shuffle(spark, tmp_path, deliver):
    alerts = SilenceAlerts(spark, str(tmp_path / "alerts"))
    cost = measure_cost(
        spark,
        lambda: deliver(alerts.start, generate_readings(spark, stations=100, polls=96)),
    )
    assert cost.shuffled_rows < 100 * 96 / 4
    assert alerts.read().isEmpty()


def test_detects_every_gap_over_threshold_regardless_of_start_time(
    spark, tmp_path, deliver
):
    alerts = SilenceAlerts(spark, str(tmp_path / "alerts"))
    minutes = list(
        accumulate(Random(3).choices([1, 30, 119, 120, 121, 239, 1500], k=200))
    )
    deliver(alerts.start, readings(spark, *(reading(when=at(m)) for m in minutes[:90])))
    deliver(alerts.start, readings(spark, *(reading(when=at(m)) for m in minutes[70:])))
    assert collect_rows(alerts.read(), "last_seen", "back_at") == [
        (at(gap_start), at(gap_end))
        for gap_start, gap_end in pairwise(minutes)
        if gap_end - gap_start > 120
    ]
