"""Merge and reconcile the local history with its copy in the cloud bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from spokelake.functions.times import from_epoch_nanos
from spokelake.schemas import BATCH_KEY, RAW_COLUMNS
from spokelake.scratch import materialize
from spokelake.sources.raw_folder import PARTITION_COLUMNS


def with_microsecond_timestamps(epoch_readings: DataFrame) -> DataFrame:
    """Convert `ingestion_timestamp` from epoch nanoseconds to the raw schema's timestamp type."""
    return epoch_readings.withColumn(
        "ingestion_timestamp", from_epoch_nanos(col("ingestion_timestamp"))
    )


def combine_stores(local_df: DataFrame, bucket_df: DataFrame) -> DataFrame:
    """Union all local readings with the bucket-only batches, tagging each row with its `store`.

    A batch present in both stores is taken from the local store only, so no poll is counted twice.
    """
    local_batches = local_df.select(*BATCH_KEY).distinct()
    bucket_only_df = with_microsecond_timestamps(bucket_df).join(
        local_batches, list(BATCH_KEY), "left_anti"
    )
    return _union_stores(local_df, bucket_only_df)


def reconcile_stores(local_df: DataFrame, bucket_df: DataFrame) -> DataFrame:
    """Count the rows in each store, and the rows that match, per date and city.

    Rows match if all columns are equal. A duplicated row counts as many matches as the smaller of
    its two counts. Full rows are compared only for dates that the stores have in common.
    """
    combined_df = _union_stores(local_df, with_microsecond_timestamps(bucket_df))
    store_counts = [
        count_if(col("store") == store).alias(f"{store}_rows")
        for store in ("local", "bucket")
    ]
    min_count = least("local_rows", "bucket_rows")
    partition_counts = materialize(
        combined_df.groupBy(*PARTITION_COLUMNS).agg(*store_counts)
    )
    shared_dates = (
        partition_counts.filter(min_count > 0).select("date").distinct().collect()
    )
    match_counts = (
        combined_df.filter(col("date").isin([row.date for row in shared_dates]))
        .groupBy(*RAW_COLUMNS)
        .agg(*store_counts)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum(min_count).alias("matched_rows"))
    )
    return (
        partition_counts.join(match_counts, list(PARTITION_COLUMNS), "left")
        .fillna(0, "matched_rows")
        .withColumn("only_local", col("local_rows") - col("matched_rows"))
        .withColumn("only_bucket", col("bucket_rows") - col("matched_rows"))
        .withColumn("in_sync", (col("only_local") == 0) & (col("only_bucket") == 0))
    )


def _union_stores(local_df: DataFrame, bucket_df: DataFrame) -> DataFrame:
    return local_df.select(*RAW_COLUMNS, lit("local").alias("store")).unionByName(
        bucket_df.select(*RAW_COLUMNS, lit("bucket").alias("store"))
    )
