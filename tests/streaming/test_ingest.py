import time
from datetime import timedelta
from functools import partial

from spokelake.ingestion.networks import networks_from_setting
from spokelake.ingestion.quarantine import Quarantine
from spokelake.schemas import REPLIES_SCHEMA
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.transports import RecordedTransport
from spokelake.streaming.ingest import start_ingestion
from spokelake.streaming.polling import start_polling
from tests.builders import (
    at,
    body,
    make_df,
    payload,
    payloads,
    reading,
    readings,
    collect_rows,
    make_station_entry,
)


def make_body_with_station(station_id):
    return body(stations=[make_station_entry(id=station_id)])


def test_replays_and_late_payloads_do_not_lose_or_duplicate_rows(
    spark, tmp_path, deliver
):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    networks_df = networks_from_setting(spark, "net")
    start_query = partial(
        start_ingestion, networks=networks_df, raw=raw, quarantine=quarantine
    )

    deliver(
        start_query,
        payloads(
            spark,
            payload(2, make_body_with_station("stays")),
            payload(3, make_body_with_station("old"), at(30)),
        ),
    )
    raw.append(readings(spark, reading("from a batch job", when=at(15))))
    second_batch_df = payloads(
        spark,
        payload(1, make_body_with_station("overtaken")),
        payload(4, body(stations=[])),
        payload(5, "junk"),
        payload(6, make_body_with_station("replacement"), at(30)),
        payload(7, make_body_with_station("a year late"), at(days=-365)),
    )
    deliver(start_query, second_batch_df, twice=True)

    station_ids = [
        station_id for (station_id,) in collect_rows(raw.read(), "station_id")
    ]
    assert station_ids == ["a year late", "from a batch job", "replacement", "stays"]
    assert collect_rows(quarantine.read(), "payload_id", "reject_reason") == [
        (5, "json")
    ]


def test_path_unsafe_city_names_do_not_break_ingestion_or_replay(
    spark, tmp_path, deliver
):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    networks_df = networks_from_setting(spark, "net")
    start_query = partial(
        start_ingestion, networks=networks_df, raw=raw, quarantine=quarantine
    )

    cities = ["", "Alton", "a\0b", "x" * 300]
    payloads_df = payloads(
        spark, *(payload(i, body(city=city)) for i, city in enumerate(cities))
    )
    deliver(start_query, payloads_df, twice=True)
    assert collect_rows(raw.read(), "city") == [(city,) for city in cities]


def test_restarted_poller_polls_once_and_reloads_network_list(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    network_settings = iter(["a", "b", "c"])
    start_poller = partial(
        start_polling,
        spark,
        lambda: networks_from_setting(spark, next(network_settings)),
        RecordedTransport(make_df(spark, [], REPLIES_SCHEMA)),
        landing_dir,
        str(tmp_path / "checkpoint"),
    )
    outcomes = []
    for _ in range(2):
        start_poller(every=None, on_poll=outcomes.append).awaitTermination()
    assert [outcome.failed for outcome in outcomes] == [True, True]

    periodic_query = start_poller(every=timedelta(days=365))
    deadline = time.monotonic() + 120
    while (
        periodic_query.isActive
        and not periodic_query.lastProgress
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    periodic_query.stop()
    assert collect_rows(spark.read.parquet(landing_dir), "network_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
