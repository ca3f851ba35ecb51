"""Explicit schemas for the stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Short station ids are reused across feeds, so a station needs this composite key.
STATION_KEY = ("city", "station_id")

# Identifies a batch: the rows from one fetch of one city, which are replaced as a unit.
BATCH_KEY = ("city", "ingestion_timestamp")

_READING_FIELDS = {
    "station_id": STRING,
    "name": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "free_bikes": LONG,
    "empty_slots": LONG,
    "slots": LONG,
    "extra": STRING,
    "timestamp": STRING,
    "ingestion_timestamp": TIMESTAMP,
    "city": STRING,
    "date": DATE,
}

RAW_COLUMNS = tuple(_READING_FIELDS)
RAW_READINGS_SCHEMA = schema(**_READING_FIELDS)

# The cloud store represents the ingestion timestamp as nanoseconds since the Unix epoch.
EPOCH_READINGS_SCHEMA = schema(**{**_READING_FIELDS, "ingestion_timestamp": LONG})

RESENT_READINGS_SCHEMA = schema(delivery_id=LONG, **_READING_FIELDS)

PAYLOADS_SCHEMA = schema(
    payload_id=LONG,
    network_id=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
    fetch_error=STRING,
)

REPLIES_SCHEMA = schema(
    request_id=LONG,
    attempt=INT,
    network_id=STRING,
    replied_at=TIMESTAMP,
    outcome=STRING,
    http_status=INT,
    body=STRING,
)

FLAT_RECORDS_SCHEMA = schema(record_id=LONG, line=STRING)
CATALOGS_SCHEMA = schema(catalog_id=LONG, fetched_at=TIMESTAMP, body=STRING)
NETWORK_LISTS_SCHEMA = schema(list_id=LONG, network_ids=STRING)
SERVICE_CITIES_SCHEMA = schema(
    city=STRING, country=STRING, time_zone=STRING, is_major=BOOLEAN
)
FILL_PROFILES_SCHEMA = schema(city=STRING, instant=TIMESTAMP, factor=DOUBLE)
