"""The five marts. Readings are not deduplicated, strings match exactly, and nothing is rounded.

`readings` may be staged readings or the station-day rows of their summary; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, col, count, explode, lit, sequence

from spokelake.functions.availability import (
    availability_rate,
    mean,
    share_empty,
    share_full,
    with_availability_measures,
    totals,
)
from spokelake.functions.times import utc_hour
from spokelake.marts.conventions import LOCAL_CONVENTIONS, MartConventions
from spokelake.operators.ranking import with_rate_rank
from spokelake.operators.rows import with_column_no_pushdown
from spokelake.schemas import STATION_KEY


def station_utilization(readings: DataFrame) -> DataFrame:
    """Compute mean counts, mean fill ratio and latest timestamps per station, name and day."""
    keys = ["station_id", "name", "city", "date"]
    latest_timestamps = [
        F.max(c).alias(f"latest_{c}")
        for c in ("station_timestamp", "ingestion_timestamp")
    ]
    return (
        with_availability_measures(readings)
        .groupBy(*keys)
        .agg(*totals(), *latest_timestamps)
        .select(
            *keys,
            col("readings").alias("readings_count"),
            mean("bikes").alias("avg_free_bikes"),
            mean("docks").alias("avg_empty_slots"),
            mean("capacity").alias("avg_total_slots"),
            mean("fill").alias("avg_utilization_rate"),
            "latest_station_timestamp",
            "latest_ingestion_timestamp",
        )
    )


def city_comparison(readings: DataFrame) -> DataFrame:
    """Compute station count, mean counts, availability and empty/full shares per city and day."""
    return aggregate_with_station_count(readings, "city", "date").select(
        "city",
        "date",
        col("stations").alias("total_stations"),
        mean("bikes").alias("avg_free_bikes"),
        mean("docks").alias("avg_empty_slots"),
        availability_rate().alias("avg_availability_rate"),
        share_empty().alias("pct_empty_readings"),
        share_full().alias("pct_full_readings"),
    )


def city_hourly_trends(
    readings: DataFrame, conventions: MartConventions = LOCAL_CONVENTIONS
) -> DataFrame:
    """Compute counts and active stations per city, ingestion date and station timestamp hour.

    A reading from 23:50 that was ingested at 00:10 falls in hour 23 of the new day. Readings
    without a station timestamp are excluded. When built from a summary, this mart needs the full
    summary, not just its station-day rows.
    """
    keys = ["city", "date", "hour_of_day"]
    if "is_station_day" in readings.columns:
        # A station that was renamed during the day has two rows but must be counted once.
        hours_seen = bit_or("hours_seen").alias("hours_seen")
        hourly = (
            readings.groupBy(*keys, "is_station_day", "station_id")
            .agg(*totals(where=~col("is_station_day")), hours_seen)
            .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
            .filter(bit_get("hours_seen", "hour_of_day") == 1)
            .groupBy(*keys)
            .agg(*totals(), count("station_id").alias("stations"))
        )
    else:
        with_hour = with_column_no_pushdown(
            readings, "hour_of_day", utc_hour("station_timestamp")
        )
        hourly = aggregate_with_station_count(
            with_hour.filter(col("hour_of_day").isNotNull()), *keys
        )
    return hourly.select(
        "city",
        "date",
        col("hour_of_day").cast("long"),
        conventions.day_of_week("date").alias("day_of_week"),
        mean("bikes").alias("avg_free_bikes"),
        mean("docks").alias("avg_empty_slots"),
        col("bikes_sum").try_cast("long").alias("total_free_bikes"),
        col("stations").alias("active_stations"),
    )


def weekly_trends(
    readings: DataFrame, conventions: MartConventions = LOCAL_CONVENTIONS
) -> DataFrame:
    """Compute mean free bikes per reading, availability and active stations per city and week."""
    with_week = readings.withColumn("week_start", conventions.week_start("date"))
    return aggregate_with_station_count(with_week, "city", "week_start").select(
        "city",
        "week_start",
        mean("bikes").alias("avg_free_bikes"),
        availability_rate().alias("avg_availability_rate"),
        col("stations").alias("active_stations"),
    )


def station_ranking(
    readings: DataFrame, conventions: MartConventions = LOCAL_CONVENTIONS
) -> DataFrame:
    """Rank the rows of `station_availability` within each city and day, emptiest first."""
    return with_rate_rank(
        station_availability(readings),
        keys=["city", "date"],
        rate="avg_availability_rate",
        name="utilization_rank",
        nulls_first=conventions.null_rates_first,
    )


def station_availability(readings: DataFrame) -> DataFrame:
    """Compute mean counts, availability and the reading count per station, name and day."""
    keys = ["city", "station_id", "name", "date"]
    return (
        with_availability_measures(readings)
        .groupBy(*keys)
        .agg(*totals())
        .select(
            *keys,
            mean("bikes").alias("avg_free_bikes"),
            mean("docks").alias("avg_empty_slots"),
            availability_rate().alias("avg_availability_rate"),
            col("readings").alias("reading_count"),
        )
    )


def aggregate_with_station_count(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the measure totals by `keys`, with an exact distinct count of `stations`."""
    per_station = (
        with_availability_measures(readings)
        .groupBy(*dict.fromkeys([*keys, *STATION_KEY]))
        .agg(*totals())
    )
    return per_station.groupBy(*keys).agg(
        *totals(), count("station_id").alias("stations")
    )
