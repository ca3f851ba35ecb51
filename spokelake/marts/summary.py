"""Single-pass pre-aggregation of staged readings for the five marts and the null checks.

The summary has two grains: one row per station, name and day, and one row per city, day and hour.
Both benefit from partial aggregation before the shuffle. A distinct station count per hour would
not, so each station-day row instead stores the hours it was seen in as a 24-bit bitmask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, grouping

from spokelake.functions.availability import with_availability_measures, totals
from spokelake.functions.times import utc_hour
from spokelake.quality.not_null import null_count_aggregates, null_count_sum_aggregates


def summarize_readings(staged: DataFrame) -> DataFrame:
    """Aggregate staged readings into a summary. `is_station_day` identifies each row's grain."""
    day_keys = ["city", "date"]
    station_keys = ["station_id", "name"]
    readings = (
        with_availability_measures(staged)
        .withColumn("hour_of_day", utc_hour("station_timestamp"))
        .withColumn("hours_seen", expr("shiftleft(1, int(hour_of_day))"))
    )
    return readings.groupingSets(
        [[*day_keys, *station_keys], [*day_keys, "hour_of_day"]],
        *day_keys,
        *station_keys,
        "hour_of_day",
    ).agg(
        (grouping("hour_of_day") == 1).alias("is_station_day"),
        *totals(),
        *null_count_aggregates(),
        *_time_aggregates(),
    )


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two summaries into the summary of their combined readings."""
    keys = ["city", "date", "station_id", "name", "hour_of_day", "is_station_day"]
    combined = left.unionByName(right)
    return combined.groupBy(*keys).agg(
        *totals(), *null_count_sum_aggregates(), *_time_aggregates()
    )


def get_station_day_rows(summary: DataFrame) -> DataFrame:
    """Return the summary's station-day rows, which the daily marts accept in place of readings."""
    return summary.filter("is_station_day")


def _time_aggregates() -> list[Column]:
    return [
        bit_or("hours_seen").alias("hours_seen"),
        F.max("station_timestamp").alias("station_timestamp"),
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
    ]
