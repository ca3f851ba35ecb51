"""Readers that load and parse the feed tables of a data directory for use by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.ingestion.networks import parse_network_lists
from spokelake.ingestion.payloads import decode_payloads
from spokelake.sources.tables import read_payloads, read_table


def read_decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed payloads with their decoded content or rejection reason."""
    return decode_payloads(read_payloads(spark, data_dir))


def read_listed_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct network ids from all users' network lists."""
    return parse_network_lists(read_table(spark, data_dir, "network_lists"))
