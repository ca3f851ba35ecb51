"""Staging layer: raw readings with parsed timestamps. Rows are not filtered or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from spokelake.functions.times import parse_iso_time_sql
from spokelake.schemas import RAW_COLUMNS

# Round epoch nanoseconds to the nearest second, with ties going to the later second.
_ROUND_TO_SECOND_SQL = """timestamp_seconds(
    (ingestion_timestamp - pmod(ingestion_timestamp, 1000000000)) DIV 1000000000
    + if(pmod(ingestion_timestamp, 1000000000) >= 500000000, 1, 0))"""


def stage_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the feed's `timestamp` string with a parsed `station_timestamp`.

    Unparseable values become null, or fail the job if `strict`. An ingestion timestamp in epoch
    nanoseconds (the cloud store's format) is rounded to the nearest second.
    """
    return raw.selectExpr(*staging_columns_sql(raw.schema, strict))


def staging_columns_sql(raw_schema: StructType, strict: bool = False) -> list[str]:
    """Return the SQL select list shared by `stage_readings` and the staging view."""
    station_time_sql = parse_iso_time_sql("timestamp")
    if strict:
        error_sql = "raise_error(concat('Unparseable station time: ', `timestamp`))"
        station_time_sql = (
            f"if(`timestamp` IS NULL, NULL, coalesce({station_time_sql}, {error_sql}))"
        )
    overrides = {"timestamp": f"{station_time_sql} AS station_timestamp"}
    if raw_schema["ingestion_timestamp"].dataType == LongType():
        overrides["ingestion_timestamp"] = (
            f"{_ROUND_TO_SECOND_SQL} AS ingestion_timestamp"
        )
    return [overrides.get(name, f"`{name}`") for name in RAW_COLUMNS]
