"""Schemas for validating feed documents. Fields are checked in the order listed."""

from __future__ import annotations

from spokelake.functions.json_types import (
    Field,
    Record,
    any_object,
    boolean,
    entries,
    integer,
    integer_or_text,
    list_of,
    number,
    text,
    text_or_texts,
)

LOCATION = Record(
    Field("city", text),
    Field("country", text),
    Field("latitude", number),
    Field("longitude", number),
)

NETWORK_SUMMARY = Record(
    Field("id", text),
    Field("name", text),
    Field("href", text),
    Field("company", text_or_texts),
    Field("location", LOCATION.sound),
    Field("gbfs_href", text, optional=True),
    Field("ebikes", boolean, optional=True),
)

EXTRA = Record(
    Field("uid", text, optional=True),
    Field("renting", integer_or_text, optional=True),
    Field("returning", integer_or_text, optional=True),
    Field("last_updated", integer_or_text, optional=True),
    Field("has_ebikes", boolean, optional=True),
    Field("ebikes", integer_or_text, optional=True),
    Field("payment", list_of(text), optional=True),
    Field("payment_terminal", boolean, optional=True, preferred_key="payment-terminal"),
    Field("slots", integer_or_text, optional=True),
    Field("rental_uris", any_object, optional=True),
)

STATION_ENTRY = Record(
    Field("id", text),
    Field("name", text),
    Field("latitude", number),
    Field("longitude", number),
    Field("timestamp", text),
    Field("free_bikes", integer),
    Field("empty_slots", integer, optional=True),
    Field("extra", EXTRA.sound, optional=True),
)

VEHICLE_ENTRY = Record(
    Field("id", text),
    Field("latitude", number),
    Field("longitude", number),
    Field("timestamp", text),
    Field("extra", any_object, optional=True),
    Field("kind", text, optional=True),
)

# Each station and vehicle records its first invalid field, so rejections can be diagnosed.
NETWORK = Record(
    *NETWORK_SUMMARY.fields,
    Field("stations", entries(STATION_ENTRY.inspected)),
    Field("vehicles", entries(VEHICLE_ENTRY.inspected), optional=True),
)

PAYLOAD = Record(Field("network", NETWORK.sound))

CATALOG = Record(Field("networks", list_of(NETWORK_SUMMARY.sound)))

FLAT_READING = Record(
    Field("station_id", text, preferred_key="id"),
    Field("name", text),
    Field("latitude", number),
    Field("longitude", number),
    Field("free_bikes", integer),
    Field("empty_slots", integer),
    Field("slots", integer, optional=True),
    Field("timestamp", text),
    Field("ingestion_timestamp", text),
    Field("city", text),
    Field("extra", any_object, optional=True),
)
