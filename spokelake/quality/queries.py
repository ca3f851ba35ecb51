"""Data quality checks, each exposed as a query over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.ingestion.inputs import read_decoded_payloads
from spokelake.marts.queries import stage_readings
from spokelake.quality import feeds, history, not_null
from spokelake.scratch import materialize
from spokelake.sources.tables import read_payloads, read_readings


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine not-null checks on staging and log the overall outcome."""
    checks = materialize(not_null.not_null_checks(stage_readings(spark, data_dir)))
    not_null.report_checks(checks)
    return checks


def reading_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range and duplicate readings per city and day."""
    return history.reading_range_checks(stage_readings(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's gaps in the half-hourly polling history."""
    return history.poll_gaps(read_readings(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag of readings per city and day."""
    return history.feed_freshness(stage_readings(spark, data_dir))


def station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned stations per city and day."""
    return history.station_churn(read_readings(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's runs of consecutive failed or invalid fetches."""
    return feeds.feed_outages(read_decoded_payloads(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types that each network sends in station extras."""
    return feeds.feed_schema_drift(read_payloads(spark, data_dir))
