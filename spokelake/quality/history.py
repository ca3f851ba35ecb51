"""Validity, completeness and freshness checks for the stored history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    shiftright,
    struct,
    when,
)

from spokelake.functions.sphere import has_valid_position
from spokelake.functions.times import (
    HOUR,
    floor_div,
    micros_between,
    slot_number,
    slot_start,
)
from spokelake.operators.ranking import exact_quantile, with_running_count
from spokelake.schemas import STATION_KEY

# Distinct lags are sorted within buckets of 2^16 seconds, about 18 hours.
_LAG_BUCKET_BITS = 16


def reading_range_checks(staged_df: DataFrame) -> DataFrame:
    """Count range check violations and duplicate reading keys per city and day."""
    bikes = col("free_bikes")
    docks = col("empty_slots")
    slots = col("slots")
    violations = {
        "negative_counts": (bikes < 0) | (docks < 0),
        "zero_capacity": slots == 0,
        "over_capacity": (slots > 0) & (bikes > slots),
        "bad_position": ~has_valid_position(),
        "future_time": col("station_timestamp") > col("ingestion_timestamp"),
    }
    duplicate_count = count("*") - count_distinct("station_id", "ingestion_timestamp")
    return staged_df.groupBy("city", "date").agg(
        count("*").alias("readings"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        duplicate_count.alias("repeated_keys"),
    )


def poll_gaps(readings: DataFrame) -> DataFrame:
    """Find the ranges of consecutive half-hour slots in which a city has no readings.

    A gap is `ongoing` if it extends to the latest slot stored for any city. Each city's window
    partition holds at most 48 rows per day, regardless of the number of readings.
    """
    covered_slots = readings.select(
        "city", slot_number("ingestion_timestamp").alias("slot")
    ).distinct()
    end_slot = readings.agg(slot_number(F.max("ingestion_timestamp")) + 1).scalar()
    next_slot = lead("slot").over(Window.partitionBy("city").orderBy("slot"))
    return (
        covered_slots.select(
            "city", (col("slot") + 1).alias("start"), next_slot.alias("resumed")
        )
        .withColumn("end", coalesce("resumed", end_slot))
        .filter(col("end") > col("start"))
        .select(
            "city",
            slot_start(col("start")).alias("gap_start"),
            slot_start(col("end")).alias("gap_end"),
            (col("end") - col("start")).alias("missed_slots"),
            col("resumed").isNull().alias("ongoing"),
        )
    )


def feed_freshness(staged_df: DataFrame, stale_after: timedelta = HOUR) -> DataFrame:
    """Summarize the ingestion lag of readings, in whole seconds, per city and day.

    The median and 95th percentile are exact, computed from a histogram of distinct lags.
    """
    group_keys = ["city", "date"]
    lag = floor_div(
        micros_between("station_timestamp", "ingestion_timestamp"), 1_000_000
    )
    histogram = staged_df.groupBy(*group_keys, lag.alias("lag")).count()

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    timed_count = count_where(col("lag").isNotNull())
    stale_count = count_where(col("lag") > stale_after.total_seconds())
    return (
        with_running_count(
            histogram,
            group_keys,
            "lag",
            shiftright("lag", _LAG_BUCKET_BITS),
            timed_count,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(timed_count).alias("timed_readings"),
            F.sum(count_where(col("lag").isNull())).alias("untimed_readings"),
            F.sum(stale_count).alias("stale_readings"),
            exact_quantile("lag", 1, 2).alias("median_lag"),
            exact_quantile("lag", 95, 100).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def station_churn(readings: DataFrame) -> DataFrame:
    """Count new, returning and churned stations per city and day.

    Each day is compared with the city's previous day with data. The partitions of both windows
    hold one row per day.
    """
    previous_date = F.lag("date").over(Window.partitionBy(*STATION_KEY).orderBy("date"))
    cohorts = (
        readings.select(*STATION_KEY, "date")
        .distinct()
        .withColumn("seen_before", previous_date)
        .groupBy("city", "date", "seen_before")
        .count()
    )
    daily_counts = cohorts.groupBy("city", "date").agg(
        F.sum("count").alias("stations"),
        F.sum(when(col("seen_before").isNull(), col("count")).otherwise(0)).alias(
            "new"
        ),
        F.max(struct("seen_before", "count")).alias("most_recent"),
    )
    city_window = Window.partitionBy("city").orderBy("date")
    retained_count = when(
        col("most_recent.seen_before") == F.lag("date").over(city_window),
        col("most_recent.count"),
    ).otherwise(0)
    return daily_counts.select(
        "city",
        "date",
        "stations",
        col("new").alias("new_stations"),
        (col("stations") - col("new") - retained_count).alias("returned_stations"),
        (F.lag("stations", default=0).over(city_window) - retained_count).alias(
            "gone_stations"
        ),
    )
