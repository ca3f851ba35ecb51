"""Operators on time-ordered rows that avoid sorting a key's full history in a single task.

Each runs in two phases. The first processes one time block per key. The second combines only the
first and last item of every block. Timestamps must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when

from spokelake.functions.times import DAY, to_micros, micros_between, period_number


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    block: timedelta = DAY,
) -> DataFrame:
    """Add `next`, a struct of `time_col` and `columns` from the key's next row, or null if none."""
    next_row = lead(struct(time_col, *columns))
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    with_next = (
        df.withColumn("_block", period_number(time_col, block))
        .withColumns(
            {
                "next": next_row.over(block_window),
                "_opens": lag(time_col).over(block_window).isNull(),
            }
        )
        .withColumn("_closes", col("next").isNull())
    )
    across_blocks = (
        with_next.filter(col("_opens") | col("_closes"))
        .withColumn("next", next_row.over(Window.partitionBy(*keys).orderBy(time_col)))
        .filter("_closes")
    )
    within_blocks = with_next.filter(~col("_closes"))
    return within_blocks.unionByName(across_blocks).drop("_block", "_opens", "_closes")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap: timedelta | None = None,
    wanted: Column | None = None,
    block: timedelta = DAY,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into runs (gaps and islands).

    A gap longer than `max_gap` also ends a run. Each run has `keys`, `value_cols`, `first_at`,
    `last_at`, its `length` in rows, and `next_at`, the timestamp of the following row or null.
    `wanted` is a predicate on these columns that is applied as early as possible.
    """
    projected = df.select(
        *keys,
        *value_cols,
        period_number(time_col, block).alias("_block"),
        col(time_col).alias("first_at"),
    )
    # Add the remaining columns after repartitioning to reduce the shuffle size.
    single_row_runs = projected.repartition(*keys, "_block").withColumns(
        {
            "last_at": col("first_at"),
            "length": lit(1),
            "next_at": lit(None).cast("timestamp"),
        }
    )
    block_runs = _merge_partial_runs(
        single_row_runs, [*keys, "_block"], value_cols, max_gap
    )
    is_boundary = (col("_run") == 1) | col("next_at").isNull()
    wanted = lit(True) if wanted is None else wanted
    # Null out `_block` on boundary runs so they merge across blocks. Interior runs are already final.
    regrouped = block_runs.filter(is_boundary | wanted).withColumn(
        "_block", when(~is_boundary, col("_block"))
    )
    merged_runs = _merge_partial_runs(regrouped, [*keys, "_block"], value_cols, max_gap)
    return merged_runs.filter(wanted).drop("_block", "_run")


def _merge_partial_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str],
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge adjacent partial runs. A run that already has a `next_at` is closed and not extended."""
    window = Window.partitionBy(*partition_cols).orderBy("first_at")
    continues_run = lag("next_at").over(window).isNull() & (
        lag(struct(*value_cols)).over(window) == struct(*value_cols)
    )
    if max_gap is not None:
        gap_micros = micros_between(lag("last_at").over(window), "first_at")
        continues_run &= gap_micros <= to_micros(max_gap)
    flagged = partial_runs.withColumns(
        {
            "_starts": when(continues_run, 0).otherwise(1),
            "next_at": coalesce("next_at", lead("first_at").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*partition_cols, "_run", *value_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            max_by("next_at", "first_at").alias("next_at"),
        )
    )
