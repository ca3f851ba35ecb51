"""Feed health checks, computed from fetched payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode

from spokelake.functions.json_types import decode_document, json_kind, unchecked_type
from spokelake.ingestion.feed_schema import EXTRA
from spokelake.ingestion.payloads import was_fetched
from spokelake.operators.sequences import runs


def feed_outages(decoded_payloads: DataFrame) -> DataFrame:
    """Return each network's runs of consecutive failed or invalid fetches, with recovery times.

    A fetch with duplicate payloads counts as successful if any of them was accepted.
    """
    fetches = decoded_payloads.groupBy("network_id", "fetched_at").agg(
        bool_or("accepted").alias("good")
    )
    return (
        runs(fetches, ["network_id"], "fetched_at", ["good"])
        .filter(~col("good"))
        .select(
            "network_id",
            col("first_at").alias("first_failed_at"),
            col("last_at").alias("last_failed_at"),
            col("length").alias("failed_fetches"),
            col("next_at").alias("recovered_at"),
        )
    )


def feed_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return the keys and JSON types in each network's station `extra`, and when they were seen.

    Payloads that fail schema validation are included, since drift appears there first.
    """
    extras_type = unchecked_type(
        "struct<network:struct<stations:array<struct<extra:map<string,variant>>>>>"
    )
    stations = decode_document(col("body"), extras_type)["value"]["network"]["stations"]
    return (
        payloads.filter(was_fetched())
        .select("network_id", "fetched_at", explode(stations).alias("station"))
        .select(
            "network_id",
            "fetched_at",
            explode("station.extra").alias("extra_key", "value"),
        )
        .groupBy("network_id", "extra_key", json_kind(col("value")).alias("json_kind"))
        .agg(
            count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("declared", col("extra_key").isin(*EXTRA.keys))
    )
