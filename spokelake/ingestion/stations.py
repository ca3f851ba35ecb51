"""Normalize the station entries of decoded payloads into raw table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    struct,
    to_json,
    try_add,
    when,
)

from spokelake.functions.times import parse_iso_time, utc_date

_PADDED_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"


def default_empty_slots(station: Column) -> Column:
    """Return the number of free docks, defaulting to 0 if it is missing."""
    return coalesce(station["empty_slots"], lit(0))


def declared_capacity(station: Column) -> Column:
    """Parse the declared capacity from a number or numeric string; null for text such as `n/a`."""
    slots_text = station["extra"]["slots"].try_cast("string")
    return regexp_extract(slots_text, _PADDED_INTEGER_PATTERN, 1).try_cast("long")


def resolve_capacity(station: Column) -> Column:
    """Return the declared capacity, even if it is 0, falling back to bikes plus free docks."""
    derived_capacity = try_add(station["free_bikes"], default_empty_slots(station))
    return coalesce(declared_capacity(station), derived_capacity)


def repair_timestamp(timestamp: Column) -> Column:
    """Drop the `Z` that some feeds put after an offset, as in `+00:00Z`."""
    has_redundant_z = timestamp.endswith("Z") & timestamp.contains("+")
    return when(has_redundant_z, left(timestamp, length(timestamp) - 1)).otherwise(
        timestamp
    )


def encode_extra(extra: Column) -> Column:
    """Serialize the `extra` struct to JSON with all ten declared keys, including nulls."""
    return to_json(extra, {"ignoreNullFields": "false"})


def flatten_stations(decoded: DataFrame) -> DataFrame:
    """Return one row per station entry with its `entry_no`, typed `station` and `bad_field`."""
    return decoded.select(
        "payload_id",
        "network_id",
        col("network.location.city").alias("city"),
        col("fetched_at").alias("ingestion_timestamp"),
        posexplode("network.stations").alias("entry_no", "entry"),
    ).select(
        "payload_id",
        col("entry_no").cast("long"),
        "network_id",
        "city",
        "ingestion_timestamp",
        col("entry.fields").alias("station"),
        "entry.bad_field",
    )


def to_reading_struct(station: Column) -> Column:
    """Build a struct of the raw table columns derived from a station entry."""
    return struct(
        station["id"].alias("station_id"),
        *(
            station[name].alias(name)
            for name in ("name", "latitude", "longitude", "free_bikes")
        ),
        default_empty_slots(station).alias("empty_slots"),
        resolve_capacity(station).alias("slots"),
        encode_extra(station["extra"]).alias("extra"),
        repair_timestamp(station["timestamp"]).alias("timestamp"),
    )


def normalize_stations(decoded: DataFrame) -> DataFrame:
    """Return raw rows for accepted payloads, with `payload_id`, `network_id` and `entry_no`."""
    return _to_raw_rows(flatten_stations(decoded.filter("accepted"))).drop("bad_field")


def salvage_stations(decoded: DataFrame) -> DataFrame:
    """Return the station entries of payloads rejected for an invalid station or vehicle.

    A valid entry becomes a complete raw row with a null `bad_field`. For an invalid entry,
    `bad_field` is its first invalid field and only the payload-level columns are populated.
    """
    salvageable = decoded.filter(col("reject_reason").isin("station", "vehicle"))
    return _to_raw_rows(flatten_stations(salvageable))


def normalization_audit(decoded: DataFrame) -> DataFrame:
    """Count accepted station entries with defaulted or repaired values, per network and day.

    The marts cannot distinguish these from reported values. For example, a station whose free
    docks were defaulted is counted as full.
    """
    station = col("station")
    entries = flatten_stations(decoded.filter("accepted")).withColumn(
        "stored_time", repair_timestamp(station["timestamp"])
    )
    return entries.groupBy(
        "network_id", utc_date("ingestion_timestamp").alias("date")
    ).agg(
        count("*").alias("entries"),
        count_if(station["empty_slots"].isNull()).alias("defaulted_docks"),
        count_if(declared_capacity(station).isNull()).alias("derived_capacities"),
        count_if(col("stored_time") != station["timestamp"]).alias("repaired_times"),
        count_if(parse_iso_time("stored_time").isNull()).alias("unusable_times"),
        count_if(station["extra"].isNull()).alias("without_extra"),
    )


def _to_raw_rows(entries: DataFrame) -> DataFrame:
    reading = when(col("bad_field").isNull(), to_reading_struct(col("station")))
    return entries.withColumn("reading", reading).select(
        "payload_id",
        "entry_no",
        "network_id",
        "bad_field",
        "reading.*",
        "ingestion_timestamp",
        "city",
        utc_date("ingestion_timestamp").alias("date"),
    )
