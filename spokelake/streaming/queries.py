"""Queries that replay a data directory through a streaming job in batches and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from spokelake.activity.timeline import POLL_TIME_COLUMN
from spokelake.ingestion.inputs import read_listed_networks
from spokelake.ingestion.quarantine import Quarantine
from spokelake.marts.audit import compute_control_totals
from spokelake.operators.rows import create_empty_df
from spokelake.schemas import (
    BATCH_KEY,
    BOOLEAN,
    LONG,
    STATION_KEY,
    STRING,
    TIMESTAMP,
    schema,
)
from spokelake.scratch import materialize, new_scratch_location, scratch_scope
from spokelake.sources.feeds import poll_networks
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.tables import read_payloads, read_readings, read_table
from spokelake.sources.transports import RecordedTransport
from spokelake.streaming.alerts import SilenceAlerts, StatusAlerts
from spokelake.streaming.ingest import start_ingestion
from spokelake.streaming.live_marts import LiveMarts
from spokelake.streaming.live_tables import (
    CityWindowsTable,
    CurrentStateTable,
    ObservationsTable,
)
from spokelake.streaming.replay import (
    split_oldest_last,
    split_in_order,
    replay_deliveries,
)

_POLL_LOG_SCHEMA = schema(
    poll_at=TIMESTAMP,
    network_id=STRING,
    request_id=LONG,
    attempts=LONG,
    fetched_at=TIMESTAMP,
    body=STRING,
    fetch_error=STRING,
    poll_failed=BOOLEAN,
)


def poll_live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the listed networks in each half-hour of the recording, and once after it ends."""
    transport = RecordedTransport(read_table(spark, data_dir, "feed_replies"))
    landing = new_scratch_location(spark, "landing")
    log_location = new_scratch_location(spark, "polls")
    create_empty_df(spark, _POLL_LOG_SCHEMA).write.parquet(log_location)
    for polled_at, networks in transport.polls(
        materialize(read_listed_networks(spark, data_dir))
    ):
        with scratch_scope():
            poll = poll_networks(networks, transport, landing, polled_at)
            poll_columns = {"poll_at": lit(polled_at), "poll_failed": lit(poll.failed)}
            poll.results.withColumns(poll_columns).write.mode("append").parquet(
                log_location
            )
    return spark.read.schema(_POLL_LOG_SCHEMA).parquet(log_location)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payloads in arrival order and return totals for each batch in the raw table."""
    raw = RawFolder(spark, new_scratch_location(spark, "raw"))
    start_query = partial(
        start_ingestion,
        networks=read_listed_networks(spark, data_dir),
        raw=raw,
        quarantine=Quarantine(spark, new_scratch_location(spark, "quarantine")),
    )
    replay_deliveries(
        split_in_order(read_payloads(spark, data_dir), "payload_id"), start_query
    )
    return (
        raw.read()
        .groupBy(*BATCH_KEY, "date")
        .agg(
            count("*").alias("readings"),
            count_distinct("station_id").alias("stations"),
            F.sum("free_bikes").alias("total_free_bikes"),
            F.sum("empty_slots").alias("total_empty_slots"),
            F.sum("slots").alias("total_slots"),
        )
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts after each batch and return their control totals per city and day."""
    marts = LiveMarts(spark, new_scratch_location(spark, "marts"))
    replay_deliveries(
        split_oldest_last(
            read_readings(spark, data_dir).drop("extra"), POLL_TIME_COLUMN
        ),
        marts.start,
    )
    return compute_control_totals(marts.mart, "city", "day").drop(
        "first_day", "last_day"
    )


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    table = CurrentStateTable(spark, new_scratch_location(spark, "current-state"))
    readings = _read_station_columns(
        spark, data_dir, "name", "free_bikes", "empty_slots", "slots"
    )
    replay_deliveries(split_oldest_last(readings, POLL_TIME_COLUMN), table.start)
    return table.read()


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability per city in two-hour sliding windows."""
    table = CityWindowsTable(spark, new_scratch_location(spark, "city-windows"))
    readings = _read_station_columns(
        spark, data_dir, "timestamp", "free_bikes", "empty_slots"
    )
    replay_deliveries(split_oldest_last(readings, POLL_TIME_COLUMN), table.start)
    return table.read()


def stream_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated station observations."""
    table = ObservationsTable(spark, new_scratch_location(spark, "observations"))
    readings = _read_station_columns(
        spark, data_dir, "timestamp", "free_bikes", "empty_slots"
    )
    replay_deliveries(split_oldest_last(readings, POLL_TIME_COLUMN), table.start)
    return table.read()


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's state transitions between empty, full, offline and normal."""
    alerts = StatusAlerts(spark, new_scratch_location(spark, "status-alerts"))
    readings = _read_station_columns(spark, data_dir, "free_bikes", "empty_slots")
    replay_deliveries(split_in_order(readings, POLL_TIME_COLUMN), alerts.start)
    return alerts.read()


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of over two hours in a station's readings, with its end time if closed."""
    alerts = SilenceAlerts(spark, new_scratch_location(spark, "silence-alerts"))
    replay_deliveries(
        split_in_order(_read_station_columns(spark, data_dir), POLL_TIME_COLUMN),
        alerts.start,
    )
    return alerts.read()


def _read_station_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_readings(spark, data_dir).select(
        *STATION_KEY, POLL_TIME_COLUMN, *columns
    )
