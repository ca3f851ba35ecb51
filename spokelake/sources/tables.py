"""Read and write the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spokelake import schemas
from spokelake.scratch import new_scratch_location
from spokelake.sources.raw_folder import RawFolder

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "station_readings": schemas.RAW_READINGS_SCHEMA,
    "bucket_readings": schemas.EPOCH_READINGS_SCHEMA,
    "resent_readings": schemas.RESENT_READINGS_SCHEMA,
    "feed_payloads": schemas.PAYLOADS_SCHEMA,
    "feed_replies": schemas.REPLIES_SCHEMA,
    "flat_records": schemas.FLAT_RECORDS_SCHEMA,
    "network_catalogs": schemas.CATALOGS_SCHEMA,
    "network_lists": schemas.NETWORK_LISTS_SCHEMA,
    "service_cities": schemas.SERVICE_CITIES_SCHEMA,
    "fill_profiles": schemas.FILL_PROFILES_SCHEMA,
}


def get_table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_location(data_dir, name)
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write `df` as a new table in a data directory and return the table read back from storage."""
    location = get_table_location(data_dir, name)
    df.write.parquet(location)
    log.info("Stored %s", location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history of station readings."""
    return read_table(spark, data_dir, "station_readings")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed feed payloads, one row per network fetch, for jobs that decode them.

    Bodies compress so well that a few small files can take minutes to decode. If the scan would
    leave most cores idle, the payloads are repartitioned first.
    """
    payloads = read_table(spark, data_dir, "feed_payloads")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        payloads.repartition(num_cores)
        if 2 * payloads.rdd.getNumPartitions() < num_cores
        else payloads
    )


def read_major_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `city` column of the configured cities flagged as major."""
    return (
        read_table(spark, data_dir, "service_cities").filter("is_major").select("city")
    )


def create_scratch_raw_table(spark: SparkSession, data_dir: str) -> RawFolder:
    """Create a raw table in a new scratch location and load all readings from `data_dir`."""
    raw_table = RawFolder(spark, new_scratch_location(spark, "raw"))
    raw_table.append(read_readings(spark, data_dir))
    return raw_table
