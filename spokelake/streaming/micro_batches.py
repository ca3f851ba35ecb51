"""Shared helpers for the streaming jobs: file source, triggers and state across micro-batches.

Spark retries a micro-batch if the job stopped before the batch was committed. Every job in this
package therefore writes idempotently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spokelake.operators.rows import create_empty_df
from spokelake.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory, reading at most `max_files` per micro-batch."""
    # By default Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


def start_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` on each micro-batch.

    `every` is the trigger interval. If it is None, the query processes all available data and
    stops. Scratch tables are removed after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class MicroBatchState:
    """A state table persisted from one micro-batch to the next.

    Batches alternate between two directories. A batch never overwrites the one it reads, so a retry
    starts from the same state. The location must be kept together with the stream's checkpoint.
    """

    spark: SparkSession
    location: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def save(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/{'odd' if batch_id % 2 else 'even'}"
