"""Reports on the operational fields in the readings' `extra` JSON column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    lower,
    trim,
    try_divide,
    when,
)

from spokelake.activity.timeline import POLL_TIME_COLUMN
from spokelake.functions.json_types import (
    Field,
    Record,
    decode_document,
    entries,
    text,
    with_integer_members,
)
from spokelake.operators.rows import get_latest_rows
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize


def ebike_and_service_status(readings: DataFrame) -> DataFrame:
    """Report closed stations, the bikes locked in them and the e-bike share per city and day.

    A flag or count is treated as null unless the feed sent an integer or a string of digits.
    """
    status = with_integer_members(readings, "extra", "renting", "returning", "ebikes")
    is_closed = col("renting") == 0
    has_both_counts = col("ebikes").isNotNull() & col("free_bikes").isNotNull()
    return status.groupBy("city", "date").agg(
        count("*").alias("readings"),
        count("renting").alias("status_readings"),
        count_if(is_closed).alias("not_renting"),
        count_if(col("returning") == 0).alias("not_returning"),
        coalesce(F.sum(when(is_closed, col("free_bikes"))), lit(0)).alias(
            "locked_bikes"
        ),
        try_divide(
            F.sum(when(has_both_counts, col("ebikes"))),
            F.sum(when(has_both_counts, col("free_bikes"))),
        ).alias("ebike_share"),
    )


def payment_coverage(readings: DataFrame) -> DataFrame:
    """Compute the count and share of stations per city and payment method, by latest poll."""
    parsed_extra = decode_document(
        col("extra"), Record(Field("payment", entries(text))).sound
    )
    station_methods = materialize(
        get_latest_rows(
            readings.select(*STATION_KEY, POLL_TIME_COLUMN, "extra"),
            STATION_KEY,
            POLL_TIME_COLUMN,
        )
        .select(
            *STATION_KEY,
            explode_outer(parsed_extra["value"]["payment"]).alias("listed"),
        )
        .select(*STATION_KEY, lower(trim("listed")).alias("method"))
        .distinct()
    )
    station_counts = station_methods.groupBy("city").agg(
        count_distinct("station_id").alias("city_stations")
    )
    return (
        station_methods.filter(col("method") != "")
        .groupBy("city", "method")
        .agg(count("*").alias("stations"))
        .join(station_counts, "city")
        .selectExpr("city", "method", "stations", "stations / city_stations AS share")
    )
