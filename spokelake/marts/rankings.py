"""Station and city rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    lag,
    rank,
    struct,
    try_divide,
    when,
)

from spokelake.functions.availability import pooled_fill_ratio
from spokelake.functions.times import utc_date
from spokelake.ingestion.payloads import deduplicate_fetches
from spokelake.ingestion.stations import default_empty_slots
from spokelake.marts.core import station_availability, weekly_trends
from spokelake.operators.ranking import with_rate_rank
from spokelake.operators.rows import explode_key_values


def most_and_least_used_stations(readings: DataFrame, places: int = 3) -> DataFrame:
    """Return the emptiest (`most_used`) and fullest (`least_used`) stations per city and day.

    Ties share a rank (`place`), so a `side` may have more than `places` rows. Spark applies the
    rank limit within each task before the shuffle.
    """
    rate = col("avg_availability_rate")
    side_scores = explode_key_values(
        {"most_used": rate, "least_used": -rate}, "side", "score"
    )
    rank_window = Window.partitionBy("city", "date", "side").orderBy("score")
    return (
        station_availability(readings)
        .filter(rate.isNotNull())
        .select("*", side_scores)
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "city",
            "date",
            "side",
            "station_id",
            "name",
            col("place").cast("long"),
            rate,
            "reading_count",
        )
    )


def network_station_ranking(networks: DataFrame) -> DataFrame:
    """Compute each station's daily availability and rank within its network, emptiest first.

    The raw history combines all networks of a city, so this reads typed payloads instead.
    Duplicate fetches are removed, keeping the latest copy.
    """
    station = col("station")
    fetches = deduplicate_fetches(
        networks, stations=["id", "free_bikes", "empty_slots"]
    )
    readings = fetches.withColumn("station", explode("stations")).select(
        "network_id",
        utc_date("fetched_at").alias("date"),
        station["id"].alias("station_id"),
        "station.free_bikes",
        default_empty_slots(station).alias("empty_slots"),
    )
    daily = readings.groupBy("network_id", "date", "station_id").agg(
        count("*").alias("reading_count"),
        pooled_fill_ratio().alias("availability_rate"),
    )
    return with_rate_rank(
        daily, ["network_id", "date"], "availability_rate", "utilization_rank"
    )


def week_over_week(readings: DataFrame) -> DataFrame:
    """Compare each city's weekly availability and rank among cities with the previous week."""
    rate_col = "avg_availability_rate"
    weekly = with_rate_rank(
        weekly_trends(readings), ["week_start"], rate_col, "city_rank"
    )
    previous_row = lag(
        struct("week_start", rate_col, "city_rank", "active_stations")
    ).over(Window.partitionBy("city").orderBy("week_start"))
    previous_week = when(
        previous_row["week_start"] == date_sub("week_start", 7), previous_row
    )
    return weekly.withColumn("previous", previous_week).select(
        "city",
        "week_start",
        rate_col,
        "city_rank",
        col(f"previous.{rate_col}").alias("previous_rate"),
        col("previous.city_rank").alias("previous_rank"),
        try_divide(rate_col, f"previous.{rate_col}").alias("rate_ratio"),
        (col("active_stations") - col("previous.active_stations")).alias(
            "station_change"
        ),
    )
