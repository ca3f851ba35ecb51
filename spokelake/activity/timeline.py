"""Deduplicate and resample station history to one valid reading per poll or half-hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    sequence,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from spokelake.functions.availability import has_usable_counts
from spokelake.functions.times import (
    DAY,
    SLOT_DURATION,
    floor_div,
    to_micros,
    micros_between,
    period_number,
    slot_number,
    slot_start,
)
from spokelake.operators.rows import get_max_per_key, get_latest_values
from spokelake.operators.sequences import with_next_row
from spokelake.schemas import STATION_KEY

POLL_TIME_COLUMN = "ingestion_timestamp"
COUNT_COLUMNS = ("free_bikes", "empty_slots")

# A longer gap between consecutive readings indicates a missed poll.
MAX_POLL_GAP = timedelta(minutes=45)


def deduplicate_poll_readings(readings: DataFrame) -> DataFrame:
    """Return one valid reading per station and poll, keeping the highest counts on conflict."""
    return get_max_per_key(
        readings.filter(has_usable_counts()),
        [*STATION_KEY, POLL_TIME_COLUMN],
        COUNT_COLUMNS,
    )


def slot_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid counts per station and half-hour `slot` index."""
    return group_slots_by_day(readings).select(*STATION_KEY, inline("slots"))


def group_slots_by_day(readings: DataFrame) -> DataFrame:
    """Return `slot_readings` as one row per station and `day` index, with a sorted `slots` array.

    The station key (city and id) is larger than the counts, so shuffling it only once per day
    reduces shuffle size.
    """
    polls = col("polls")
    poll = struct(
        slot_number(POLL_TIME_COLUMN).alias("slot"), POLL_TIME_COLUMN, *COUNT_COLUMNS
    )
    latest_per_slot = F.filter(
        polls, lambda x, i: ~x["slot"].eqNullSafe(get(polls, i + 1)["slot"])
    )
    slots = transform(latest_per_slot, lambda x: x.dropFields(POLL_TIME_COLUMN))
    return (
        readings.filter(has_usable_counts())
        .groupBy(*STATION_KEY, period_number(POLL_TIME_COLUMN, DAY).alias("day"))
        .agg(sort_array(collect_set(poll)).alias("polls"))
        .select(*STATION_KEY, "day", slots.alias("slots"))
    )


def get_latest_counts(readings: DataFrame) -> DataFrame:
    """Return each station's latest valid counts, regardless of age."""
    return get_latest_values(
        readings.filter(has_usable_counts()),
        STATION_KEY,
        POLL_TIME_COLUMN,
        COUNT_COLUMNS,
    )


def resample_half_hours(
    readings: DataFrame, max_age: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Forward-fill each station's counts at every half-hour between its first and last reading.

    Each `instant` uses the latest reading at or before it, whose timestamp is `observed_at`. The
    counts are null once that reading is older than `max_age`.
    """
    # Explode each reading into the slots up to the next reading to avoid joining a time grid.
    start_micros = unix_micros(POLL_TIME_COLUMN)
    end_micros = coalesce(unix_micros(f"next.{POLL_TIME_COLUMN}") - 1, start_micros)
    slot_ranges = with_next_row(
        deduplicate_poll_readings(readings), STATION_KEY, POLL_TIME_COLUMN
    ).withColumns(
        {
            "first": floor_div(start_micros - 1, to_micros(SLOT_DURATION)) + 1,
            "last": floor_div(end_micros, to_micros(SLOT_DURATION)),
        }
    )
    slots = when(col("first") <= col("last"), sequence("first", "last"))
    is_recent = micros_between(POLL_TIME_COLUMN, "instant") <= to_micros(max_age)
    return (
        slot_ranges.withColumn("slot", explode(slots))
        .withColumn("instant", slot_start(col("slot")))
        .select(
            *STATION_KEY,
            "instant",
            col(POLL_TIME_COLUMN).alias("observed_at"),
            *(when(is_recent, col(name)).alias(name) for name in COUNT_COLUMNS),
        )
    )
