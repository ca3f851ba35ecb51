from datetime import date

import pytest

from spokelake.ingestion.networks import networks_from_setting
from spokelake.ingestion.quarantine import Quarantine
from spokelake.marts.definitions import MARTS
from spokelake.plans.ingest import ingest_payloads
from spokelake.plans.scheduled_run import ingest_and_publish
from spokelake.plans.warehouse import Warehouse
from spokelake.sources.partitioned_table import StorageError
from spokelake.sources.raw_folder import RawFolder
from tests.builders import (
    at,
    body,
    list_data_files,
    payload,
    payloads,
    reading,
    readings,
    collect_rows,
    make_station_entry,
)


@pytest.fixture
def raw(spark, tmp_path):
    return RawFolder(spark, str(tmp_path / "raw"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def networks(spark):
    return networks_from_setting(spark, "net,other")


def make_body_with_stations(*station_ids, **overrides):
    return body(
        stations=[
            make_station_entry(id=station_id, **overrides) for station_id in station_ids
        ]
    )


def test_keeps_latest_valid_payload_with_stations_per_batch(
    spark, networks, raw, quarantine
):
    payloads_df = payloads(
        spark,
        payload(1, make_body_with_stations("superseded")),
        payload(2, make_body_with_stations("a", "a"), network="other"),
        payload(3, make_body_with_stations()),
        payload(4, make_body_with_stations("sound", None)),
        payload(5, make_body_with_stations("unlisted"), network="unlisted"),
        payload(6, make_body_with_stations("b"), at(30)),
    )
    for expected_manifest in ([(date(2024, 1, 1), "Alton", 3)], []):
        assert (
            collect_rows(ingest_payloads(payloads_df, networks, raw, quarantine))
            == expected_manifest
        )
        assert collect_rows(raw.read(), "station_id") == [("a",), ("a",), ("b",)]
        assert collect_rows(
            quarantine.read(), "payload_id", "reject_reason", "body"
        ) == [(4, "station", make_body_with_stations("sound", None))]


def test_rerun_decodes_only_new_payloads(spark, tmp_path, networks, raw, quarantine):
    initial_rows = [
        payload(2, make_body_with_stations("replaced")),
        payload(3, make_body_with_stations("old"), at(days=1)),
    ]
    ingest_payloads(payloads(spark, *initial_rows), networks, raw, quarantine)
    untouched_files = {
        file for file in list_data_files(tmp_path / "raw") if "2024-01-02" in str(file)
    }

    # Corrupt the already ingested payloads so that decoding them again would quarantine them.
    corrupted_rows = [row | {"body": "junk"} for row in initial_rows]
    new_rows = [
        payload(1, make_body_with_stations("outdated"), at(days=1)),
        payload(4, make_body_with_stations("new")),
    ]
    manifest_df = ingest_payloads(
        payloads(spark, *corrupted_rows, *new_rows), networks, raw, quarantine
    )
    assert collect_rows(manifest_df) == [(date(2024, 1, 1), "Alton", 1)]
    assert collect_rows(raw.read(), "station_id") == [("new",), ("old",)]
    assert (
        untouched_files <= list_data_files(tmp_path / "raw")
        and quarantine.read().isEmpty()
    )


def test_raw_table_is_not_created_without_stations(
    spark, tmp_path, networks, raw, quarantine
):
    payloads_df = payloads(
        spark, payload(1, make_body_with_stations()), payload(2, None, error="timeout")
    )
    assert ingest_payloads(payloads_df, networks, raw, quarantine).isEmpty()
    assert not (tmp_path / "raw").exists()


def test_failed_checks_are_reported_and_marts_remain_published(
    spark, tmp_path, networks, raw, quarantine
):
    raw.append(readings(spark, reading("replaced"), reading("stored", when=at(-30))))
    payloads_df = payloads(
        spark, payload(1, make_body_with_stations("new", timestamp="soon"))
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "checked")

    mart_snapshots = []
    for _ in range(2):
        report = ingest_and_publish(payloads_df, networks, raw, quarantine, warehouse)
        assert (
            report.checks.failures["station_timestamp"] == 1
            and not report.checks.passed
        )
        mart_snapshots.append(
            [collect_rows(warehouse.mart(mart.name)) for mart in MARTS]
        )
    assert mart_snapshots[0] == mart_snapshots[1]
    assert collect_rows(warehouse.mart("station_ranking"), "station_id") == [
        ("new",),
        ("stored",),
    ]


def test_failed_ingestion_publishes_nothing(spark, tmp_path, networks, quarantine):
    unwritable_raw = RawFolder(spark, "unknown-scheme://bucket/raw")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "unbuilt")
    with pytest.raises(StorageError):
        ingest_and_publish(
            payloads(spark, payload(1, body())),
            networks,
            unwritable_raw,
            quarantine,
            warehouse,
        )
    assert not spark.catalog.databaseExists("unbuilt_marts")
