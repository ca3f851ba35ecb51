"""Query entry points that run staging, the marts and the dashboard reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.ingestion.inputs import read_decoded_payloads
from spokelake.ingestion.payloads import extract_networks
from spokelake.marts import core, estimates, rankings, services, staging, trends
from spokelake.scratch import new_scratch_location
from spokelake.sources.tables import read_readings, read_table, write_table


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw readings, parsing station timestamps."""
    return staging.stage_readings(read_readings(spark, data_dir))


def stage_epoch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cloud readings, parsing station timestamps and rounding ingestion times to seconds."""
    return staging.stage_readings(read_table(spark, data_dir, "bucket_readings"))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart per station."""
    return core.station_utilization(stage_readings(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart per city."""
    return core.city_comparison(stage_readings(spark, data_dir))


def city_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart per city and day."""
    return core.city_hourly_trends(stage_readings(spark, data_dir))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly mart per city."""
    return core.weekly_trends(stage_readings(spark, data_dir))


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's stations per day, from emptiest to fullest."""
    return core.station_ranking(stage_readings(spark, data_dir))


def most_and_least_used_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used and three least used stations per city and day."""
    return rankings.most_and_least_used_stations(read_readings(spark, data_dir))


def network_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each network's stations per day, using the latest accepted copy of each fetch."""
    return rankings.network_station_ranking(
        extract_networks(read_decoded_payloads(spark, data_dir))
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's weekly metrics with its previous week and with the other cities."""
    return rankings.week_over_week(read_readings(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend availability by local hour for each city."""
    service_cities = read_table(spark, data_dir, "service_cities")
    return trends.weekday_weekend_profile(
        stage_readings(spark, data_dir), service_cities
    )


def rush_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's busiest and quietest hour for every day of the week."""
    return trends.rush_hours(stage_readings(spark, data_dir))


def rolling_city_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's availability and station count over a trailing seven-day window."""
    return trends.rolling_city_availability(read_readings(spark, data_dir))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals overall, per country and per city, both weekly and all-time."""
    service_cities = read_table(spark, data_dir, "service_cities")
    return trends.availability_rollup(read_readings(spark, data_dir), service_cities)


def availability_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability by hour on a 0.01-degree grid."""
    return trends.availability_map_cells(read_readings(spark, data_dir))


def ebike_and_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closed stations, locked bikes and e-bikes per city and day."""
    return services.ebike_and_service_status(read_readings(spark, data_dir))


def payment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each city's stations that currently accept each payment method."""
    return services.payment_coverage(read_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per city and day, then estimate distinct stations from the sketches alone."""
    sketches = estimates.build_daily_station_sketches(read_readings(spark, data_dir))
    stored_sketches = write_table(
        sketches, new_scratch_location(spark, "output"), "station_sketches"
    )
    return estimates.approx_active_stations(stored_sketches)


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station fill ratio quantiles per city and week."""
    return estimates.approx_fill_quantiles(read_readings(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 readings per city and day, with sampling weights."""
    return estimates.dashboard_sample(read_readings(spark, data_dir))
