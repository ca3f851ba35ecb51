"""Storage and fetch jobs over a data directory. Each writes to a new scratch location."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spokelake.functions.times import utc_hour
from spokelake.scratch import materialize, new_scratch_location
from spokelake.sources import feeds, stores
from spokelake.sources.raw_folder import (
    PARTITION_COLUMNS,
    RawFolder,
    get_latest_per_batch,
    build_write_manifest,
)
from spokelake.sources.tables import (
    read_major_cities,
    read_readings,
    read_table,
    create_scratch_raw_table,
)
from spokelake.sources.transports import RecordedTransport


def feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded request, with retries, and land the results as payloads."""
    transport = RecordedTransport(read_table(spark, data_dir, "feed_replies"))
    fetched = feeds.fetch(transport.requests(), transport)
    payloads = feeds.to_payloads(fetched, datetime.now(UTC))
    feeds.land_payloads(payloads, new_scratch_location(spark, "payloads"))
    return fetched


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the morning polls, then the rest, and join each manifest to the stored row counts."""
    readings = read_readings(spark, data_dir)
    raw_table = RawFolder(spark, new_scratch_location(spark, "raw"))
    before_noon = utc_hour("ingestion_timestamp") < 12

    def append_batch(write_no: int, batch: DataFrame) -> DataFrame:
        raw_table.append(batch)
        return build_write_manifest(batch).withColumn(
            "write_no", lit(write_no).cast("long")
        )

    manifests = append_batch(1, readings.filter(before_noon)).unionByName(
        append_batch(2, readings.filter(~before_noon))
    )
    stored_counts = (
        raw_table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("rows_stored"))
    )
    return manifests.join(stored_counts, list(PARTITION_COLUMNS), "left").select(
        "write_no", *PARTITION_COLUMNS, "rows_written", "rows_stored"
    )


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, then read only the major cities' partitions for its last seven days."""
    raw_table = create_scratch_raw_table(spark, data_dir)
    dates = raw_table.dates()
    if not dates:
        return raw_table.read()
    return raw_table.scan(
        dates[-1] - timedelta(days=6), dates[-1], read_major_cities(spark, data_dir)
    )


def replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each re-sent poll and return the updated history."""
    raw_table = create_scratch_raw_table(spark, data_dir)
    resent = read_table(spark, data_dir, "resent_readings")
    raw_table.replace_batches(materialize(get_latest_per_batch(resent, "delivery_id")))
    return raw_table.read()


def external_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw external table by partition, before and after appending the last day."""
    readings = read_readings(spark, data_dir)
    on_last_day = col("date") == lit(readings.agg(F.max("date")).first()[0])
    raw_table = RawFolder(spark, new_scratch_location(spark, "raw"))
    view_name = f"raw_readings_{uuid.uuid4().hex}"

    def append_and_register(batch: DataFrame) -> GroupedData:
        raw_table.append(batch)
        raw_table.register(view_name)
        return spark.table(view_name).groupBy(*PARTITION_COLUMNS)

    before = materialize(
        append_and_register(readings.filter(~on_last_day)).agg(
            count("*").alias("rows_before")
        )
    )
    after = append_and_register(readings.filter(on_last_day)).agg(
        count("*").alias("rows_after"), F.sum("free_bikes").alias("total_free_bikes")
    )
    return (
        after.join(before, list(PARTITION_COLUMNS), "left")
        .fillna(0, "rows_before")
        .select(*PARTITION_COLUMNS, "rows_before", "rows_after", "total_free_bikes")
    )


def combine_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the local and cloud histories, deduplicating polls that are in both."""
    bucket_df = read_table(spark, data_dir, "bucket_readings")
    return stores.combine_stores(read_readings(spark, data_dir), bucket_df)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the local and cloud stores hold the same readings, per date and city."""
    bucket_df = read_table(spark, data_dir, "bucket_readings")
    return stores.reconcile_stores(read_readings(spark, data_dir), bucket_df)
