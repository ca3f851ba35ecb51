"""Enrich rows with attributes from the city configuration.

The join is an exact match on `city`. Rows for unconfigured cities are kept with a default value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, from_utc_timestamp, lit


def with_local_time(
    df: DataFrame, service_cities: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add `local_clock`: `timestamp_col` shifted so its UTC fields show the city's local time.

    Daylight saving time is applied. An unknown city or time zone falls back to UTC.
    """
    zone_probe = concat(lit("2000-01-01 00:00:00 "), "time_zone").try_cast(
        "timestamp_ltz"
    )
    is_valid_zone = col("time_zone").rlike(r"^[A-Za-z]\S*\z") & zone_probe.isNotNull()
    zones = service_cities.filter(is_valid_zone).select("city", "time_zone")
    local_clock = from_utc_timestamp(timestamp_col, coalesce("time_zone", lit("UTC")))
    return df.join(zones, "city", "left").select(
        *df.columns, local_clock.alias("local_clock")
    )


def with_country(df: DataFrame, service_cities: DataFrame) -> DataFrame:
    """Add the city's `country`, defaulting to `unknown`."""
    countries = service_cities.select("city", "country")
    return df.join(countries, "city", "left").fillna("unknown", "country")
