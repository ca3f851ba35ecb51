"""Replay stored rows through a streaming job, for example to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from spokelake.scratch import new_scratch_location
from spokelake.streaming.micro_batches import read_parquet_stream


def replay_deliveries(
    batches: Sequence[DataFrame],
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Write each batch to a landing directory and run `start_query(stream, checkpoint)` on it.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    spark = batches[0].sparkSession
    schema = batches[0].schema
    landing = new_scratch_location(spark, "landing")
    checkpoint = new_scratch_location(spark, "checkpoint")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing)
        start_query(
            read_parquet_stream(spark, landing, schema), checkpoint
        ).awaitTermination()


def split_in_order(df: DataFrame, column: str) -> list[DataFrame]:
    """Split `df` into three batches by ascending ranges of `column`, which must not be null.

    Rows with equal values stay in the same batch.
    """
    split_points = (
        df.agg(percentile_approx(column, [0.3, 0.62], 100)).toArrow()[0][0].as_py()
    )
    lower, upper = (lit(point) for point in split_points or [None, None])
    value = col(column)
    conditions = (value <= lower, (value > lower) & (value <= upper), value > upper)
    return [df.filter(condition) for condition in conditions]


def split_oldest_last(df: DataFrame, column: str) -> list[DataFrame]:
    """Split like `split_in_order`, but put the oldest batch last so tables are current sooner.

    Use this only for jobs that accept late data.
    """
    oldest_batch, *recent_batches = split_in_order(df, column)
    return [*recent_batches, oldest_batch]
