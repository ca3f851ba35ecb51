"""Outlier detection for station bike counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from spokelake.activity.timeline import POLL_TIME_COLUMN, deduplicate_poll_readings
from spokelake.functions.times import is_weekend, utc_hour
from spokelake.operators.ranking import exact_quantile
from spokelake.schemas import STATION_KEY


def availability_anomalies(readings: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return readings more than `iqr_multiplier` IQRs below their group's Q1 or above its Q3.

    Readings are grouped by station, UTC hour and day type (weekday or weekend). The interquartile
    range (IQR) has a minimum of one bike. Quartiles are exact and are computed from a histogram
    with one row per distinct bike count.
    """
    group_keys = [*STATION_KEY, "is_weekend", "hour"]
    polls = deduplicate_poll_readings(readings).withColumns(
        {"is_weekend": is_weekend(POLL_TIME_COLUMN), "hour": utc_hour(POLL_TIME_COLUMN)}
    )
    group_window = Window.partitionBy(*group_keys)
    count_sum = F.sum("count")
    margin = iqr_multiplier * greatest(col("q3") - col("q1"), lit(1))
    lower_bound = col("q1") - margin
    upper_bound = col("q3") + margin
    groups_with_outliers = (
        polls.groupBy(*group_keys, "free_bikes")
        .count()
        .withColumns(
            {
                "count_before": count_sum.over(group_window.orderBy("free_bikes"))
                - col("count"),
                "count_total": count_sum.over(group_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            exact_quantile("free_bikes", 1, 4).alias("q1"),
            exact_quantile("free_bikes", 3, 4).alias("q3"),
            F.min("free_bikes").alias("fewest"),
            F.max("free_bikes").alias("most"),
        )
        .filter((col("fewest") < lower_bound) | (col("most") > upper_bound))
    )
    direction = when(col("free_bikes") > upper_bound, "high").when(
        col("free_bikes") < lower_bound, "low"
    )
    return (
        polls.join(groups_with_outliers, group_keys)
        .select(
            *STATION_KEY,
            POLL_TIME_COLUMN,
            "free_bikes",
            "q1",
            "q3",
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )
