"""Fleet utilization per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spokelake.activity.timeline import slot_readings
from spokelake.functions.times import slot_start, utc_date


def bikes_in_use(readings: DataFrame) -> DataFrame:
    """Estimate bikes in use per city and half-hour as fleet size minus parked bikes.

    The daily peak of parked bikes is a proxy for fleet size. The estimate is null unless the slot
    is `complete`, since bikes at stations missing from a poll would be counted as in use.
    """
    slot_totals = (
        slot_readings(readings)
        .groupBy("city", slot_start(col("slot")).alias("slot_start"))
        .agg(count("*").alias("stations"), F.sum("free_bikes").alias("parked_bikes"))
    )
    city_day_window = Window.partitionBy("city", utc_date("slot_start"))
    return slot_totals.withColumns(
        {
            "fleet_size": F.max("parked_bikes").over(city_day_window),
            "complete": col("stations") == F.max("stations").over(city_day_window),
        }
    ).withColumn(
        "bikes_in_use", when(col("complete"), col("fleet_size") - col("parked_bikes"))
    )
