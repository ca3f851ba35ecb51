"""Gaps-and-islands analyses: intervals of unchanged station state, counts or attributes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spokelake.activity.timeline import (
    COUNT_COLUMNS,
    MAX_POLL_GAP,
    POLL_TIME_COLUMN,
    deduplicate_poll_readings,
)
from spokelake.functions.availability import service_state
from spokelake.functions.times import DAY, to_micros, micros_between, period_number
from spokelake.operators.ranking import with_running_count
from spokelake.operators.rows import get_max_per_key
from spokelake.operators.sequences import runs
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize


def empty_and_full_spells(
    readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Return each contiguous interval in which a station had no bikes or no free docks.

    A missed poll closes the interval with a null `ended_at`, since its end was not observed.
    """
    states = deduplicate_poll_readings(readings).withColumn("state", service_state())
    is_end_observed = micros_between("last_at", "next_at") <= to_micros(max_gap)
    is_empty_or_full = col("state").isin("empty", "full")
    return runs(
        states,
        STATION_KEY,
        POLL_TIME_COLUMN,
        ["state"],
        max_gap,
        wanted=is_empty_or_full,
    ).select(
        *STATION_KEY,
        col("first_at").alias("started_at"),
        "state",
        col("last_at").alias("last_seen_at"),
        when(is_end_observed, col("next_at")).alias("ended_at"),
        col("length").alias("readings"),
    )


def stuck_stations(
    readings: DataFrame, min_duration: timedelta = DAY, min_readings: int = 10
) -> DataFrame:
    """Return long intervals of unchanged station counts, which suggest a sensor failure."""
    is_stuck = (col("length") >= min_readings) & (
        micros_between("first_at", "last_at") >= to_micros(min_duration)
    )
    return runs(
        deduplicate_poll_readings(readings),
        STATION_KEY,
        POLL_TIME_COLUMN,
        COUNT_COLUMNS,
        wanted=is_stuck,
    ).select(
        *STATION_KEY,
        col("first_at").alias("stuck_from"),
        col("last_at").alias("stuck_to"),
        col("length").alias("readings"),
        *COUNT_COLUMNS,
        col("next_at").isNull().alias("ongoing"),
    )


def station_versions(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 station dimension, versioned by name, position and capacity.

    Reverting to earlier values creates a new version; a gap in the feed does not. The current
    version has a null `valid_to`.
    """
    tracked_columns = ["name", "latitude", "longitude", "slots"]
    complete_readings = readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in tracked_columns)
    )
    polls = get_max_per_key(
        complete_readings, [*STATION_KEY, POLL_TIME_COLUMN], tracked_columns
    )
    periods = materialize(runs(polls, STATION_KEY, POLL_TIME_COLUMN, tracked_columns))
    numbered_periods = with_running_count(
        periods,
        STATION_KEY,
        "first_at",
        band=period_number("first_at", DAY),
        weight=lit(1),
    )
    return numbered_periods.select(
        *STATION_KEY,
        (col("count_before") + 1).alias("version"),
        *tracked_columns,
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("length").alias("readings"),
    )
