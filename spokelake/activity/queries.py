"""Query entry points that run the station activity analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.activity import anomalies, daily, fleet, spells, timeline
from spokelake.scratch import new_scratch_location
from spokelake.sources.tables import read_readings, write_table


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and returns per station and day."""
    return daily.station_flows(read_readings(spark, data_dir))


def lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily pickups each station missed while it was empty."""
    return daily.lost_demand(read_readings(spark, data_dir))


def time_weighted_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each station spent empty and full per day."""
    return daily.time_weighted_service(read_readings(spark, data_dir))


def empty_and_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a station had no bikes or no free docks."""
    return spells.empty_and_full_spells(read_readings(spark, data_dir))


def stuck_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose counts were unchanged for at least a day."""
    return spells.stuck_stations(read_readings(spark, data_dir))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station dimension table and return it."""
    versions = spells.station_versions(read_readings(spark, data_dir))
    return write_table(
        versions, new_scratch_location(spark, "output"), "station_versions"
    )


def resample_half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to half-hour intervals."""
    return timeline.resample_half_hours(read_readings(spark, data_dir))


def bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bikes in use per city and half-hour."""
    return fleet.bikes_in_use(read_readings(spark, data_dir))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose bike count is an outlier for the station and time of day."""
    return anomalies.availability_anomalies(read_readings(spark, data_dir))
