"""Ingestion steps, each exposed as a query over a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    is_variant_null,
    lit,
    map_values,
    nullif,
    parse_json,
    to_json,
    try_add,
)

from spokelake.ingestion import flat_records, networks, payloads, stations
from spokelake.ingestion.inputs import read_decoded_payloads, read_listed_networks
from spokelake.ingestion.quarantine import Quarantine, body_if_rejected
from spokelake.operators.rows import with_column_no_pushdown
from spokelake.scratch import materialize, new_scratch_location
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def select_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads of listed networks, whether or not they are valid."""
    listed_networks = read_listed_networks(spark, data_dir)
    selected = networks.select_networks(
        read_table(spark, data_dir, "feed_payloads"), listed_networks
    )
    return selected.select("payload_id", "network_id", "fetched_at")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation result and write rejected payloads to a quarantine table."""
    decoded = read_decoded_payloads(spark, data_dir)
    validated = materialize(
        decoded.drop("network").withColumn("body", body_if_rejected())
    )
    Quarantine(spark, new_scratch_location(spark, "quarantine")).keep_rejects(validated)
    return validated.select("payload_id", "network_id", "accepted", "reject_reason")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network of each accepted payload, with station, bike and vehicle counts."""
    total_bikes = aggregate(
        "stations.free_bikes", lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    return (
        payloads.extract_networks(read_decoded_payloads(spark, data_dir))
        .withColumns(
            {
                "station_count": array_size("stations").cast("long"),
                "total_free_bikes": total_bikes,
                "vehicle_count": array_size("vehicles").cast("long"),
            }
        )
        .drop("network_id", "fetched_at", "stations", "vehicles")
    )


def normalize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per station and accepted payload, normalizing docks, capacity and time."""
    readings = stations.normalize_stations(read_decoded_payloads(spark, data_dir))
    return readings.drop("network_id", "extra")


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station entries that needed a default or a repair, per network and day."""
    return stations.normalization_audit(read_decoded_payloads(spark, data_dir))


def encode_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's serialized `extra` JSON alongside the values parsed back from it."""
    readings = stations.normalize_stations(read_decoded_payloads(spark, data_dir))
    extra_map = col("stored")
    return with_column_no_pushdown(
        readings, "stored", parse_json("extra").cast("map<string,variant>")
    ).select(
        "payload_id",
        "entry_no",
        "extra",
        extra_map["uid"].cast("string").alias("uid"),
        extra_map["payment_terminal"].cast("boolean").alias("payment_terminal"),
        nullif(to_json(extra_map["renting"]), lit("null")).alias("renting_json"),
        nullif(to_json(extra_map["slots"]), lit("null")).alias("slots_json"),
        array_size(
            F.filter(map_values(extra_map), lambda value: is_variant_null(value))
        )
        .cast("long")
        .alias("null_keys"),
    )


def flatten_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-floating vehicles of all accepted payloads."""
    return payloads.flatten_vehicles(read_decoded_payloads(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and stations per network, per half-hourly run and in total."""
    return payloads.ingest_summary(read_decoded_payloads(spark, data_dir))


def salvage_rejected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stations of rejected payloads, appending valid ones to a new raw table."""
    entries = materialize(
        stations.salvage_stations(read_decoded_payloads(spark, data_dir))
    )
    salvaged_table = RawFolder(spark, new_scratch_location(spark, "salvaged"))
    salvaged_table.append(flat_records.filter_valid_readings(entries))
    return entries.select(
        "payload_id",
        "entry_no",
        "bad_field",
        "city",
        "ingestion_timestamp",
        "station_id",
        "free_bikes",
        "empty_slots",
        "slots",
    )


def reject_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate flat records, writing valid ones to a raw table and the rest to a reject table."""
    records = read_table(spark, data_dir, "flat_records")
    validated = materialize(flat_records.validate_flat_records(records))
    RawFolder(spark, new_scratch_location(spark, "raw")).append(
        flat_records.filter_valid_readings(validated)
    )
    rejected = flat_records.rejected_records(validated)
    write_table(rejected, new_scratch_location(spark, "output"), "rejected_records")
    return validated.drop("line", "extra", "date")


def network_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network entries of all valid catalogs. Invalid catalogs are saved and logged."""
    decoded = materialize(
        networks.decode_catalogs(read_table(spark, data_dir, "network_catalogs"))
    )
    invalid = networks.invalid_catalogs(decoded)
    if invalid_count := invalid.count():
        output_dir = new_scratch_location(spark, "output")
        write_table(invalid, output_dir, "invalid_catalogs")
        log.warning("%d catalog bodies are invalid; see %s", invalid_count, output_dir)
    return networks.explode_catalog_entries(decoded)


def network_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per network, showing whether it is cataloged, listed and polled."""
    catalogs = networks.decode_catalogs(read_table(spark, data_dir, "network_catalogs"))
    return networks.network_directory(
        networks.explode_catalog_entries(catalogs),
        read_listed_networks(spark, data_dir),
        read_table(spark, data_dir, "feed_payloads"),
    )
