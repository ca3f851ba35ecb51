"""Migration of the Parquet files written by the legacy pandas-based loader.

Each file holds one poll of one city, with a schema inferred from its contents. Timestamps are in
nanoseconds, dates are strings, counts with missing values are doubles, and all-null columns have
the null type. Spark's reader applies one schema to all files, so they are decoded with Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokelake.schemas import EPOCH_READINGS_SCHEMA
from spokelake.scratch import materialize, scratch_scope
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.stores import with_microsecond_timestamps


def migrate_legacy_files(legacy_location: str, raw: RawFolder) -> None:
    """Copy all readings under `legacy_location` into a raw table, leaving the source unchanged.

    The migration is idempotent: a rerun replaces the batches written by the previous run.
    """
    with scratch_scope():
        raw.replace_batches(materialize(read_legacy_files(raw.spark, legacy_location)))


def read_legacy_files(spark: SparkSession, location: str) -> DataFrame:
    """Read all legacy files under `location` as raw rows, truncating timestamps to microseconds.

    City and date come from the file contents, as legacy partition paths did not escape slashes.
    """
    target_schema = to_arrow_schema(EPOCH_READINGS_SCHEMA)

    def decode_files(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_batch in file_batches:
            for content in file_batch["content"]:
                for batch in pq.ParquetFile(content.as_buffer()).iter_batches(
                    use_threads=False
                ):
                    timestamps = batch["ingestion_timestamp"].cast(
                        pa.timestamp("ns", "UTC")
                    )
                    columns = dict(
                        zip(batch.column_names, batch.columns),
                        ingestion_timestamp=timestamps,
                    )
                    yield pa.record_batch(columns).select(target_schema.names).cast(
                        target_schema
                    )

    files_df = spark.read.load(
        location,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    return with_microsecond_timestamps(
        files_df.select("content").mapInArrow(decode_files, EPOCH_READINGS_SCHEMA)
    )
