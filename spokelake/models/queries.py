"""Model queries over a data directory. Trained models are evaluated on holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from spokelake.activity.timeline import slot_readings
from spokelake.models import (
    default_profile,
    fill_profile,
    forecasts,
    imputation,
    usage_types,
)
from spokelake.models.rhythm import get_trailing_window_start_slot
from spokelake.operators.shuffles import repartition_by_count
from spokelake.schemas import BATCH_KEY, STATION_KEY
from spokelake.scratch import materialize, new_scratch_location
from spokelake.sources.tables import (
    read_major_cities,
    read_readings,
    read_table,
    write_table,
)

# Number of most recent days held out as the test set. Training uses only earlier days.
TEST_DAYS = 7


def availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default fill factor for every city and ingestion timestamp in the readings."""
    batches = read_readings(spark, data_dir).select(*BATCH_KEY).distinct()
    major_cities = read_major_cities(spark, data_dir)
    return default_profile.with_default_fill_factor(
        batches, major_cities, "ingestion_timestamp"
    )


def profile_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the default fill factor against the observed fill."""
    major_cities = read_major_cities(spark, data_dir)
    return default_profile.profile_error(read_readings(spark, data_dir), major_cities)


def learn_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each city's fill profile, write it for backfills, and compare it with the test week."""
    readings = read_readings(spark, data_dir)
    first_slot = get_trailing_window_start_slot(readings, TEST_DAYS)
    learned_factors = materialize(
        fill_profile.learn_fill_profile(readings, first_slot, TEST_DAYS)
    )
    profile = fill_profile.to_fill_profile(learned_factors)
    write_table(profile, new_scratch_location(spark, "output"), "fill_profiles")
    return learned_factors


def forecast_free_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour-ahead bike forecasts and actual counts per station for the test week."""
    readings = read_readings(spark, data_dir)
    first_slot = get_trailing_window_start_slot(readings, TEST_DAYS)
    slots = slot_readings(repartition_by_count(readings, STATION_KEY))
    return forecasts.forecast_free_bikes(slots, first_slot)


def predict_empty_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour-ahead empty-station probabilities and actual outcomes for the test week."""
    readings = read_readings(spark, data_dir)
    first_slot = get_trailing_window_start_slot(readings, TEST_DAYS)
    slots = slot_readings(repartition_by_count(readings, STATION_KEY))
    return forecasts.predict_empty_station(slots, first_slot)


def impute_missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing half-hour slots, plus a holdout of two in every eleven slots."""
    is_holdout = pmod("slot", lit(11)) < 2
    return imputation.impute_with_holdout(
        slot_readings(read_readings(spark, data_dir)), is_holdout
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station a usage cluster (0 to 3) and write the mean shapes to `usage_types`."""
    service_cities = read_table(spark, data_dir, "service_cities")
    shapes = usage_types.compute_daily_shapes(
        read_readings(spark, data_dir), service_cities
    )
    clustered = usage_types.cluster_shapes(shapes)
    cluster_summary = usage_types.summarize_clusters(clustered)
    write_table(cluster_summary, new_scratch_location(spark, "output"), "usage_types")
    return clustered.drop("shape")
