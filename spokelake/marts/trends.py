"""Availability by time of day, over rolling windows and by geographic area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from spokelake.functions.availability import (
    availability_rate,
    mean,
    share_empty,
    with_availability_measures,
    totals,
)
from spokelake.functions.sphere import has_valid_position
from spokelake.functions.times import is_weekend, utc_hour
from spokelake.marts.cities import with_country, with_local_time
from spokelake.marts.conventions import LOCAL_CONVENTIONS
from spokelake.marts.core import aggregate_with_station_count
from spokelake.operators.rows import explode_key_values
from spokelake.schemas import STATION_KEY


def weekday_weekend_profile(staged: DataFrame, service_cities: DataFrame) -> DataFrame:
    """Aggregate availability by city, weekend flag and local hour of `station_timestamp`."""
    localized = with_local_time(staged, service_cities, "station_timestamp")
    return (
        with_availability_measures(localized)
        .groupBy(
            "city",
            is_weekend("local_clock").alias("is_weekend"),
            utc_hour("local_clock").alias("local_hour"),
        )
        # Drop null timestamps after aggregating, since a row filter would parse each one twice.
        .agg(*totals(), count("local_clock").alias("timed"))
        .filter(col("timed") > 0)
        .select(
            "city",
            "is_weekend",
            "local_hour",
            "readings",
            mean("bikes").alias("avg_free_bikes"),
            *_availability_aggregates(),
        )
    )


def rush_hours(staged: DataFrame) -> DataFrame:
    """Find the busiest and quietest UTC hours per city and day of week.

    The busiest hour has the fewest free bikes on average. Ties resolve to the earliest hour.
    """
    hourly = staged.groupBy(
        "city",
        LOCAL_CONVENTIONS.day_of_week("date").alias("day_of_week"),
        utc_hour("station_timestamp").alias("hour"),
    ).agg(
        avg(when(col("station_timestamp").isNotNull(), col("free_bikes"))).alias(
            "bikes"
        )
    )
    return (
        hourly.filter(col("bikes").isNotNull())
        .groupBy("city", "day_of_week")
        .agg(
            min_by("hour", struct("bikes", "hour")).alias("busiest_hour"),
            F.min("bikes").alias("busiest_avg_bikes"),
            max_by("hour", struct("bikes", -col("hour"))).alias("quietest_hour"),
            F.max("bikes").alias("quietest_avg_bikes"),
            count("*").alias("hours_seen"),
        )
    )


def rolling_city_availability(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute trailing-window availability and exact distinct station counts per city and date.

    Each station is counted once per window, on the last day it appears in that window. This only
    requires daily station counts grouped by the number of days until their next appearance.
    """
    next_date = lead("date").over(Window.partitionBy(*STATION_KEY).orderBy("date"))
    cohorts = (
        with_availability_measures(readings)
        .groupBy(*STATION_KEY, "date")
        .agg(*totals())
        .withColumn(
            "days_to_next", least(datediff(next_date, "date"), lit(window_days))
        )
        .groupBy("city", "date", "days_to_next")
        .agg(*totals(), count("*").alias("stations"))
    )
    age = col("age")
    return (
        cohorts.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("city", date_add("date", age).alias("date"))
        .agg(
            *totals(),
            F.min(age).alias("least_age"),
            count_distinct(age).alias("days_seen"),
            F.sum(when(age < col("days_to_next"), col("stations"))).alias(
                "active_stations"
            ),
        )
        .filter(col("least_age") == 0)
        .select(
            "city",
            "date",
            "days_seen",
            "readings",
            "active_stations",
            availability_rate().alias("avg_availability_rate"),
        )
    )


def availability_rollup(readings: DataFrame, service_cities: DataFrame) -> DataFrame:
    """Roll up availability at the global, country and city levels, by week and for all time.

    A station belongs to one city, so distinct station counts are additive across cities.
    """
    station_weeks = (
        with_availability_measures(readings)
        .groupBy(*STATION_KEY, LOCAL_CONVENTIONS.week_start("date").alias("week"))
        .agg(*totals())
    )
    city_totals = aggregate_with_station_count(
        station_weeks.withColumn("period", explode_week_and_all_time(col("week"))),
        "city",
        "period",
    )
    area_by_level = {"all": lit("all"), "country": col("country"), "city": col("city")}
    return (
        with_country(city_totals, service_cities)
        .select("*", explode_key_values(area_by_level, "level", "area"))
        .groupBy("level", "area", "period")
        .agg(*totals(), F.sum("stations").alias("stations"))
        .select(
            "level",
            "area",
            "period",
            "readings",
            "stations",
            *_availability_aggregates(),
        )
    )


def availability_map_cells(
    readings: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate availability across cities by grid cell and UTC ingestion hour, for heat maps."""
    group_keys = {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
        "hour_of_day": utc_hour("ingestion_timestamp"),
    }
    binned = readings.filter(has_valid_position()).withColumns(group_keys)
    return aggregate_with_station_count(binned, *group_keys).select(
        *group_keys, "readings", "stations", *_availability_aggregates()
    )


def explode_week_and_all_time(week_start: Column) -> Column:
    """Explode a row into its two reporting periods: its week start as a string, and `all`."""
    return explode(array(week_start.cast("string"), lit("all")))


def _availability_aggregates() -> list[Column]:
    return [
        availability_rate().alias("avg_availability_rate"),
        share_empty().alias("pct_empty_readings"),
    ]
