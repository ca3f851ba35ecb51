"""The default heuristic profile of expected station fill, and its error against observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sin, when

from spokelake.functions.availability import has_observed_fill, observed_fill
from spokelake.functions.times import is_weekend, utc_hour, utc_minute

# Major cities to use when no city configuration is provided.
DEFAULT_MAJOR_CITIES = ("Berlin", "Hamburg", "München", "Köln", "Frankfurt")


def default_fill_factor(timestamp: Column | str, is_major: Column) -> Column:
    """Return the expected ratio of free bikes to station capacity, from 0.25 to 0.85.

    The factor is highest at night and lowest in commuting peaks, on weekend afternoons and in
    major cities. Hours and weekdays are UTC. Backfills floor capacity times this factor, so
    reordering the floating-point operations would change their bike counts.
    """
    hour = utc_hour(timestamp)
    weekday_factor = (
        when(hour <= 4, 0.7 + hour / 20)
        .when(hour.between(7, 8), 0.3 + (hour - 7) / 10)
        .when(hour.between(16, 18), 0.35 + (hour - 16) / 15)
        .otherwise(0.5 + F.abs(hour - 12) / 48)
    )
    day_factor = (
        when(~is_weekend(timestamp), weekday_factor)
        .when(hour.between(12, 17), greatest(weekday_factor - 0.2, lit(0.3)))
        .otherwise(least(weekday_factor + 0.1, lit(0.8)))
    )
    city_factor = when(is_major, greatest(day_factor - 0.1, lit(0.25))).otherwise(
        day_factor
    )
    minute_variation = sin(utc_minute(timestamp) * 0.1047) * 0.05
    return greatest(least(city_factor + minute_variation, lit(0.85)), lit(0.25))


def with_default_fill_factor(
    df: DataFrame, major_cities: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the default fill `factor` for each row's `city` and `timestamp_col`."""
    major_flags = major_cities.select("city", lit(True).alias("_major")).distinct()
    factor = default_fill_factor(timestamp_col, col("_major"))
    return df.join(major_flags, "city", "left").select(
        *df.columns, factor.alias("factor")
    )


def profile_error(readings: DataFrame, major_cities: DataFrame) -> DataFrame:
    """Compute the default factor's mean absolute error per city, weekend flag and UTC hour."""
    observed = readings.filter(has_observed_fill()).withColumn("fill", observed_fill())
    return (
        with_default_fill_factor(observed, major_cities, "ingestion_timestamp")
        .groupBy(
            "city",
            is_weekend("ingestion_timestamp").alias("is_weekend"),
            utc_hour("ingestion_timestamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("readings"),
            avg("fill").alias("avg_fill"),
            avg("factor").alias("avg_factor"),
            avg(F.abs(col("fill") - col("factor"))).alias("mean_abs_error"),
        )
    )
