"""Validation and decoding of feed payloads. A payload is accepted or rejected as a whole.

`decode_payloads` is a row-wise transformation with no shuffle, and supports both batch and
streaming DataFrames. The other transformations operate on its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    exists,
    lit,
    posexplode,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from spokelake.functions.json_types import decode_document
from spokelake.functions.times import slot_number, slot_start, format_utc_time
from spokelake.ingestion.feed_schema import PAYLOAD
from spokelake.operators.rows import explode_key_values, with_column_no_pushdown
from spokelake.scratch import materialize


def was_fetched() -> Column:
    """Return whether the payload's fetch succeeded with a non-null body."""
    return col("fetch_error").isNull() & col("body").isNotNull()


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add the typed `network`, `reject_reason` and `accepted` columns to each payload.

    The reason is the first failed check, in order: `fetch`, `json`, `network` (a schema violation
    outside the list entries), `station` and `vehicle`. For the last two, `network` is still
    populated and each list entry has its own `bad_field`.
    """
    decoded = with_column_no_pushdown(payloads, "document", _decode_body())
    network = col("document.value.network")
    reject_reason = (
        when(~was_fetched(), "fetch")
        .when(~col("document.is_json"), "json")
        .when(network.isNull(), "network")
        .when(_has_invalid_entry(network["stations"]), "station")
        .when(_has_invalid_entry(network["vehicles"]), "vehicle")
    )
    return decoded.select(
        *payloads.columns,
        network.alias("network"),
        reject_reason.alias("reject_reason"),
    ).withColumn("accepted", col("reject_reason").isNull())


def extract_networks(decoded: DataFrame) -> DataFrame:
    """Return one row per accepted payload with its network fields, `stations` and `vehicles`."""
    return decoded.filter("accepted").select(
        "payload_id",
        "network_id",
        "fetched_at",
        "network.id",
        *summary_columns(col("network")),
        col("network.stations.fields").alias("stations"),
        col("network.vehicles.fields").alias("vehicles"),
    )


def summary_columns(summary: Column) -> list[Column]:
    """Return a network's descriptive columns, with its location flattened."""
    location_fields = ("city", "country", "latitude", "longitude")
    return [
        *(summary[name].alias(name) for name in ("name", "href", "company")),
        *(summary["location"][name].alias(name) for name in location_fields),
        *(summary[name].alias(name) for name in ("gbfs_href", "ebikes")),
    ]


def deduplicate_fetches(
    networks: DataFrame, **entry_fields: Sequence[str]
) -> DataFrame:
    """Deduplicate the output of `extract_networks`, keeping the highest `payload_id` per fetch.

    Only the array columns and nested fields in `entry_fields` are kept. The projection is
    materialized before deduplication so that no payload is decoded twice.
    """

    def select_fields(column: str, fields: Sequence[str]) -> Column:
        return transform(
            column, lambda entry: struct(*(entry[f].alias(f) for f in fields))
        )

    fetch_key = ["network_id", "fetched_at"]
    arrays = [
        select_fields(column, fields).alias(column)
        for column, fields in entry_fields.items()
    ]
    projected = materialize(networks.select("payload_id", *fetch_key, *arrays))
    latest_ids = projected.groupBy(*fetch_key).agg(
        F.max("payload_id").alias("payload_id")
    )
    return projected.join(latest_ids, "payload_id", "left_semi")


def flatten_vehicles(decoded: DataFrame) -> DataFrame:
    """Return one row per free-floating vehicle of each accepted payload, without normalization."""
    return (
        extract_networks(decoded)
        .select("*", posexplode("vehicles").alias("entry_no", "vehicle"))
        .select(
            "payload_id",
            col("entry_no").cast("long"),
            "network_id",
            "city",
            "fetched_at",
            col("vehicle.id").alias("vehicle_id"),
            "vehicle.latitude",
            "vehicle.longitude",
            "vehicle.timestamp",
            "vehicle.kind",
            to_json("vehicle.extra").alias("extra"),
        )
    )


def ingest_summary(decoded: DataFrame) -> DataFrame:
    """Count successful fetches, failed fetches and extracted stations at three `level`s.

    `item` is the network id for `network`, the start of the half-hour slot for `run`, and `all`
    for `total`. A valid payload with no stations counts as a success.
    """
    run_start = substring(format_utc_time(slot_start(slot_number("fetched_at"))), 1, 16)
    level_items = {"network": col("network_id"), "run": run_start, "total": lit("all")}
    outcomes = decoded.select(
        "network_id",
        "fetched_at",
        "accepted",
        when(col("accepted"), array_size("network.stations"))
        .otherwise(0)
        .alias("stations"),
    )
    by_level = outcomes.select(
        explode_key_values(level_items, "level", "item"), "accepted", "stations"
    )
    # This placeholder affects no counts, but ensures a total row even when there are no payloads.
    placeholder_total = decoded.sparkSession.sql(
        "SELECT 'total', 'all', boolean(NULL), 0"
    )
    return (
        by_level.union(placeholder_total)
        .groupBy("level", "item")
        .agg(
            count_if("accepted").alias("succeeded"),
            count_if(~col("accepted")).alias("failed"),
            F.sum("stations").alias("stations"),
        )
    )


@cache
def _decode_body() -> Column:
    return decode_document(when(was_fetched(), col("body")), PAYLOAD.sound)


def _has_invalid_entry(entries: Column) -> Column:
    return exists(entries, lambda entry: entry["bad_field"].isNotNull())
