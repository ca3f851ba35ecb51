"""Helpers to measure execution cost from Spark task metrics and generate synthetic readings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    md5,
    pmod,
    sha1,
    timestamp_seconds,
    xxhash64,
)

from spokelake.functions.times import format_iso_time, utc_date
from spokelake.schemas import RAW_COLUMNS
from tests.builders import MONDAY


@dataclass(frozen=True)
class ExecutionCost:
    shuffled_rows: int
    shuffled_bytes: int
    stage_memory: int
    tasks: int


def measure_cost(spark: SparkSession, action: Callable[[], object]) -> ExecutionCost:
    """Run `action` and return its shuffle writes, task count and highest per-stage peak memory."""
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()

    def iter_stages_newest_first():
        scala_sc.listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stages = (
            scala_sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    shuffled_rows = shuffled_bytes = peak_memory = task_count = 0
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        shuffled_rows += stage.shuffleWriteRecords()
        shuffled_bytes += stage.shuffleWriteBytes()
        peak_memory = max(peak_memory, stage.peakExecutionMemory())
        task_count += stage.numCompleteTasks()
    return ExecutionCost(shuffled_rows, shuffled_bytes, peak_memory, task_count)


def generate_readings(spark: SparkSession, stations: int, polls: int) -> DataFrame:
    """Generate half-hourly readings, in poll order, for a grid of stations about 300 m apart."""
    station_index = col("id") % stations
    poll_index = floor(col("id") / stations)
    polled_at = timestamp_seconds(int(MONDAY.timestamp()) + 1800 * poll_index)
    free_bikes = pmod(xxhash64("id"), lit(8))
    columns = {
        "station_id": md5(station_index.cast("string")),
        "name": format_string("Station %d", station_index),
        "latitude": 50 + station_index % 20 / 370,
        "longitude": 8 + floor(station_index / 20) / 240,
        "free_bikes": free_bikes,
        "empty_slots": 8 - free_bikes,
        "slots": lit(8).cast("long"),
        "extra": format_string('{"uid": "%s"}', sha1(station_index.cast("string"))),
        "timestamp": format_iso_time(polled_at),
        "ingestion_timestamp": polled_at,
        "city": lit("Alton"),
        "date": utc_date(polled_at),
    }
    return (
        spark.range(0, stations * polls, 1, 1).withColumns(columns).select(*RAW_COLUMNS)
    )
