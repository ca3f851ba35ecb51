"""Daily station metrics that depend on the order of readings and the intervals between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from spokelake.activity.timeline import (
    MAX_POLL_GAP,
    POLL_TIME_COLUMN,
    deduplicate_poll_readings,
)
from spokelake.functions.times import (
    DAY,
    is_weekend,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from spokelake.schemas import STATION_KEY


def station_flows(readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Infer pickups and returns per station and day from deltas between consecutive polls.

    Intervals longer than `max_gap` are ignored. Each interval is attributed to the day it ends on.
    """
    return (
        _with_poll_deltas(readings, max_gap)
        .groupBy(*STATION_KEY, "date")
        .agg(
            count("*").alias("steps"),
            F.sum("pickups").alias("pickups"),
            F.sum("returns").alias("returns"),
            F.max(greatest("pickups", "returns")).alias("largest_change"),
        )
    )


def lost_demand(readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Estimate missed pickups for each station and day on which the station was empty.

    Empty time is multiplied by the station's pickup rate while it had bikes, for the same UTC hour
    and day type (weekday or weekend). `unrated_seconds` is empty time with no such rate, because
    the station never had bikes in that hour.
    """
    group_keys = [*STATION_KEY, "is_weekend", "hour"]
    was_empty = col("bikes_before") == 0
    poll_gap = col("pause")
    hourly_totals = (
        _with_poll_deltas(readings, max_gap)
        .withColumns(
            {
                "is_weekend": is_weekend(POLL_TIME_COLUMN),
                "hour": utc_hour(POLL_TIME_COLUMN),
            }
        )
        .groupBy(*group_keys, "date")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(when(was_empty, poll_gap).otherwise(0)).alias("empty"),
            F.sum(when(~was_empty, poll_gap)).alias("stocked"),
        )
    )
    # Each window partition has only one row per day.
    group_window = Window.partitionBy(*group_keys)
    pickup_rate = col("rate")
    empty_micros = col("empty")
    return (
        hourly_totals.withColumn(
            "rate",
            F.sum("pickups").over(group_window) / F.sum("stocked").over(group_window),
        )
        .groupBy(*STATION_KEY, "date")
        .agg(
            F.sum("pickups").alias("pickups"),
            (F.sum(empty_micros) / 1e6).alias("empty_seconds"),
            (F.sum(when(pickup_rate.isNull(), empty_micros).otherwise(0)) / 1e6).alias(
                "unrated_seconds"
            ),
            F.sum(coalesce(pickup_rate * empty_micros, lit(0.0))).alias("lost_pickups"),
        )
        .filter(col("empty_seconds") > 0)
    )


def time_weighted_service(
    readings: DataFrame, max_age: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Compute covered, empty and full seconds and time-weighted mean bikes per station and day.

    Each reading is valid until the next one, for at most `max_age`, so more frequent polling does
    not bias the result. Validity intervals are split at midnight.
    """
    day_start = unix_date("date").cast("long") * to_micros(DAY)
    polled_at = unix_micros(POLL_TIME_COLUMN)
    valid_until = least(
        lead(polled_at).over(_station_day_window()),
        polled_at + to_micros(max_age),
        day_start + to_micros(DAY),
    )
    duration = col("held")
    weighted_bikes_sum = F.sum(duration.cast("double") * col("free_bikes"))

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(when(condition, duration).otherwise(0)) / 1e6

    return (
        _with_previous_day_overlap(readings, max_age)
        .withColumn("held", valid_until - greatest(polled_at, day_start))
        .filter(duration > 0)
        .groupBy(*STATION_KEY, "date")
        .agg(
            sum_seconds_where(lit(True)).alias("covered_seconds"),
            sum_seconds_where(col("free_bikes") == 0).alias("empty_seconds"),
            sum_seconds_where(col("empty_slots") == 0).alias("full_seconds"),
            (weighted_bikes_sum / F.sum(duration)).alias("avg_free_bikes"),
        )
    )


def _with_poll_deltas(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Add the time since the previous poll (`pause`) and the inferred `pickups` and `returns`."""
    bike_delta = col("free_bikes") - col("bikes_before")
    lag_columns = {
        "pause": micros_between(
            lag(POLL_TIME_COLUMN).over(_station_day_window()), POLL_TIME_COLUMN
        ),
        "bikes_before": lag("free_bikes").over(_station_day_window()),
    }
    return (
        _with_previous_day_overlap(readings, max_gap)
        .withColumns(lag_columns)
        .filter(
            (col("pause") <= to_micros(max_gap))
            & (utc_date(POLL_TIME_COLUMN) == col("date"))
        )
        .withColumn("pickups", greatest(-bike_delta, lit(0)))
        .withColumn("returns", greatest(bike_delta, lit(0)))
    )


def _with_previous_day_overlap(readings: DataFrame, overlap: timedelta) -> DataFrame:
    """Explode each reading to its own `date` and any later date that starts within `overlap`.

    Each day then includes the rows it needs from the previous day, which limits window partitions
    to one day plus the overlap.
    """
    last_date = utc_date(
        timestamp_micros(unix_micros(POLL_TIME_COLUMN) + to_micros(overlap))
    )
    epoch_days = sequence(unix_date(utc_date(POLL_TIME_COLUMN)), unix_date(last_date))
    return (
        deduplicate_poll_readings(readings)
        .withColumn("date", explode(epoch_days))
        .withColumn("date", date_from_unix_date("date"))
    )


def _station_day_window() -> WindowSpec:
    return Window.partitionBy(*STATION_KEY, "date").orderBy(POLL_TIME_COLUMN)
