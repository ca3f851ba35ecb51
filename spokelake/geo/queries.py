"""Query entry points that run the geospatial analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.geo import neighbors, rebalancing, trips, vehicles, zones
from spokelake.ingestion.inputs import read_decoded_payloads
from spokelake.ingestion.payloads import extract_networks
from spokelake.ingestion.queries import flatten_vehicles
from spokelake.sources.tables import read_readings


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours within a kilometre."""
    return neighbors.nearest_stations(read_readings(spark, data_dir))


def nearest_available_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with an available bike for each half-hour a station was empty."""
    return neighbors.nearest_available_bike(read_readings(spark, data_dir))


def neighbor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of bike counts between stations within 500 metres of each other."""
    return neighbors.neighbor_correlations(read_readings(spark, data_dir))


def walkable_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones connected by walks of at most 400 metres."""
    return zones.walkable_zones(read_readings(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short van moves that bring stations towards half full, nearest pairs first."""
    return rebalancing.rebalancing_plan(read_readings(spark, data_dir))


def trip_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips between nearby stations from their pickups and returns."""
    return trips.trip_flow_estimate(read_readings(spark, data_dir))


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer trips of free-floating vehicles from their positions in consecutive polls."""
    return vehicles.vehicle_moves(flatten_vehicles(spark, data_dir))


def stray_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free-floating vehicles parked away from their network's stations."""
    return vehicles.stray_vehicles(
        extract_networks(read_decoded_payloads(spark, data_dir))
    )
