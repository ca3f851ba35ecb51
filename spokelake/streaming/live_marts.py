"""Incremental refresh of the five marts after each micro-batch of readings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spokelake.concurrency import run_concurrently
from spokelake.marts.conventions import LOCAL_CONVENTIONS, MartConventions
from spokelake.marts.definitions import MARTS, MartDefinition
from spokelake.marts.staging import stage_readings
from spokelake.marts.summary import (
    merge_summaries,
    get_station_day_rows,
    summarize_readings,
)
from spokelake.quality.not_null import (
    NULL_COUNTS_SCHEMA,
    CheckReport,
    build_checks_from_counts,
    report_checks,
    null_count_sum_aggregates,
)
from spokelake.schemas import LONG, schema
from spokelake.scratch import materialize
from spokelake.sources.partitioned_table import PartitionedTable
from spokelake.streaming.micro_batches import MicroBatchState, start_micro_batches


class LiveMarts:
    """Incremental marts under `location`, partitioned by day, that always match a full rebuild.

    Each micro-batch is merged into a stored summary, from which the affected dates and weeks are
    recomputed. No watermark is needed, so late readings are never dropped, and old readings are
    never rescanned. A location must always be used with its original checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        conventions: MartConventions = LOCAL_CONVENTIONS,
    ):
        self.spark = spark
        self.location = location
        self.conventions = conventions
        self._tables = {
            mart.name: PartitionedTable(
                spark, f"{location}/{mart.name}", mart.schema, [mart.day]
            )
            for mart in MARTS
        }

    def mart(self, name: str) -> DataFrame:
        """Read the stored mart with the given name."""
        return self._tables[name].read()

    def start(
        self,
        readings: DataFrame,
        checkpoint: str,
        every: timedelta | None = None,
        on_checks: Callable[[CheckReport], object] | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings.

        `on_checks` is called with the data quality report after each refresh.
        """
        null_count_state = MicroBatchState(
            self.spark, f"{checkpoint}/null-counts", NULL_COUNTS_SCHEMA
        )

        def refresh_and_check(batch_df: DataFrame, batch_id: int) -> None:
            summary = materialize(
                summarize_readings(stage_readings(batch_df)), self.spark
            )
            self._refresh(summary, batch_id)
            batch_null_counts = get_station_day_rows(summary).select(
                *NULL_COUNTS_SCHEMA.names
            )
            all_null_counts = null_count_state.before(batch_id).unionByName(
                batch_null_counts
            )
            null_count_state.save(
                batch_id, all_null_counts.agg(*null_count_sum_aggregates())
            )
            report = report_checks(
                build_checks_from_counts(null_count_state.before(batch_id + 1))
            )
            if on_checks:
                on_checks(report)

        # The marts never read `extra`, which accounts for most of a reading's size.
        projected = readings.withColumn("extra", lit(None).cast("string"))
        return start_micro_batches(projected, refresh_and_check, checkpoint, every)

    def _refresh(self, summary: DataFrame, batch_id: int) -> None:
        dates = [row.date for row in summary.select("date").distinct().collect()]
        if not dates:
            return
        summary_table = self._fold_in(summary, batch_id)
        week_dates = {day for date in dates for day in self.conventions.week_of(date)}
        affected_summaries = {
            "date": summary_table.read(dates),
            "week_start": summary_table.read(week_dates),
        }

        def rebuild_mart(mart: MartDefinition) -> None:
            mart_df = mart.build(affected_summaries[mart.day], self.conventions)
            self._tables[mart.name].overwrite_partitions(mart_df)

        run_concurrently(self.spark, [partial(rebuild_mart, mart) for mart in MARTS])

    def _fold_in(self, summary: DataFrame, batch_id: int) -> PartitionedTable:
        """Merge a batch into the stored summary, skipping dates updated by an earlier attempt."""
        stored_schema = StructType([*summary.schema, *schema(batch_id=LONG)])
        table = PartitionedTable(
            self.spark, f"{self.location}/summary", stored_schema, ["date"]
        )

        def merge(existing: DataFrame) -> DataFrame:
            processed_dates = (
                existing.filter(col("batch_id") == batch_id).select("date").distinct()
            )
            updates = summary.join(processed_dates, "date", "left_anti")
            merged = merge_summaries(existing.drop("batch_id"), updates)
            return merged.withColumn("batch_id", lit(batch_id).cast("long"))

        table.merge_into_partitions(summary, merge)
        return table
