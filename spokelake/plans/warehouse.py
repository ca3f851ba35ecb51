"""The warehouse: the raw table and staging view in one schema, the five marts in another.

The marts use a blue-green layout with two storage sides. A rebuild writes to the inactive side,
then publishes a new version and repoints the catalog only once all five marts are complete. Each
version records a fingerprint of every date's raw files, so a refresh can recompute only the dates
that changed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokelake.concurrency import run_concurrently
from spokelake.files import StoragePath
from spokelake.marts.conventions import LOCAL_CONVENTIONS, MartConventions
from spokelake.marts.definitions import MARTS, MartDefinition
from spokelake.marts.staging import stage_readings, staging_columns_sql
from spokelake.marts.summary import get_station_day_rows, summarize_readings
from spokelake.operators.rows import create_empty_df
from spokelake.quality.not_null import (
    NULL_COUNTS_SCHEMA,
    CheckReport,
    build_checks_from_counts,
    report_checks,
    null_count_sum_aggregates,
)
from spokelake.schemas import DATE, LONG, RAW_READINGS_SCHEMA, schema
from spokelake.scratch import materialize, scratch_scope
from spokelake.sources.catalog import create_external_table, create_schema
from spokelake.sources.partitioned_table import PartitionedTable
from spokelake.sources.raw_folder import RawFolder

_FINGERPRINTS_SCHEMA = schema(date=DATE, fingerprint=LONG)
_DATE_STATS_SCHEMA = StructType([*_FINGERPRINTS_SCHEMA, *NULL_COUNTS_SCHEMA])


@dataclass(frozen=True)
class _PublishedVersion:
    """A published version of the marts, as encoded in its marker file name.

    `origin` is a hash of the input location and the mart conventions.
    """

    number: int
    side: str
    origin: str


@dataclass(frozen=True)
class Warehouse:
    """The catalog schemas `<name>_staging` and `<name>_marts`, stored under `location`."""

    spark: SparkSession
    location: str
    name: str = "spokelake"
    conventions: MartConventions = LOCAL_CONVENTIONS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"Not a usable schema name: {self.name!r}")

    @property
    def staging_view(self) -> str:
        return f"{self.name}_staging.stage_readings"

    def mart(self, name: str) -> DataFrame:
        """Return the published mart `name`. Filters on its date column prune partitions."""
        (columns,) = (mart.schema.names for mart in MARTS if mart.name == name)
        return self.spark.table(f"{self.name}_marts.{name}").select(*columns)

    def build(
        self, raw_location: str, raw_schema: StructType = RAW_READINGS_SCHEMA
    ) -> CheckReport:
        """Publish the staging view over a raw table, fully rebuild every mart and report checks.

        All steps share a single scan of the history. If the build fails, the previously published
        marts are unchanged. Failed checks do not roll back the new version.
        """
        raw = RawFolder(self.spark, raw_location, raw_schema)
        fingerprints = raw.fingerprints()
        self._publish_staging(raw.register, raw_schema)
        return self._rebuild(raw_location, fingerprints)

    def build_from_table(self, location: str) -> CheckReport:
        """Run a full build like `build`, using readings from a plain Parquet table."""

        def register_source(table_name: str) -> None:
            create_external_table(self.spark, table_name, location, RAW_READINGS_SCHEMA)

        self._publish_staging(register_source, RAW_READINGS_SCHEMA, "plain_readings")
        return self._rebuild(
            location, create_empty_df(self.spark, _FINGERPRINTS_SCHEMA)
        )

    def refresh(self, raw: RawFolder) -> CheckReport:
        """Refresh the marts incrementally, recomputing only the weeks whose raw files changed.

        All new rows are computed before any partition is overwritten, and an interrupted refresh
        is reprocessed by the next one. Dates that have expired from the raw table keep their rows
        until their week changes or the marts are rebuilt.
        """
        current = self._current_edition()
        if not current or current.origin != self._origin(raw.location):
            return self.build(raw.location, raw.schema)
        fingerprints = raw.fingerprints()
        stored_stats = self._dates(current)
        changed_df = fingerprints.join(stored_stats, fingerprints.columns, "left_anti")
        changed_dates = [row.date for row in changed_df.collect()]
        weeks = [self.conventions.week_of(date) for date in changed_dates]
        affected_partitions = {
            "date": changed_dates,
            "week_start": [week[0] for week in weeks],
        }
        self._publish_staging(raw.register, raw.schema)

        def compute_updates(
            mart: MartDefinition, summary: DataFrame
        ) -> DataFrame | None:
            """Return the mart's new rows, or None if an existing partition would become empty.

            A dynamic partition overwrite cannot clear a partition that receives no rows.
            """
            input_df = (
                summary.filter(col("date").isin(changed_dates))
                if mart.day == "date"
                else summary
            )
            mart_df = materialize(mart.build(input_df, self.conventions))
            populated_days = {
                day for (day,) in mart_df.select(mart.day).distinct().collect()
            }
            empty_days = {
                str(day)
                for day in affected_partitions[mart.day]
                if day not in populated_days
            }
            return (
                mart_df
                if empty_days.isdisjoint(self._table(mart, current).stored_values())
                else None
            )

        version = replace(current, number=current.number + 1)
        with scratch_scope():
            summary = materialize(
                summarize_readings(stage_readings(raw.read(set().union(*weeks))))
            )
            compute_tasks = [
                partial(compute_updates, mart, summary)
                for mart in MARTS
                if changed_dates
            ]
            updates = run_concurrently(self.spark, compute_tasks)
            if any(mart_df is None for mart_df in updates):
                return self.build(raw.location, raw.schema)
            new_stats = _compute_date_stats(summary, fingerprints).filter(
                col("date").isin(changed_dates)
            )
            date_stats = stored_stats.filter(
                ~col("date").isin(changed_dates)
            ).unionByName(new_stats)
            write_tasks = (
                partial(self._table(mart, version).overwrite_partitions, mart_df)
                for mart, mart_df in zip(MARTS, updates)
            )
            run_concurrently(
                self.spark,
                [partial(self._save_dates, date_stats, version), *write_tasks],
            )
        return self._publish(version)

    def _rebuild(self, readings_location: str, fingerprints: DataFrame) -> CheckReport:
        number, side = 0, "left"
        if current := self._current_edition():
            # A run that crashed while publishing may have left the catalog on the inactive side.
            self._register_marts(current)
            number = current.number + 1
            side = "right" if current.side == "left" else "left"
        version = _PublishedVersion(number, side, self._origin(readings_location))

        def write_mart(mart: MartDefinition, summary: DataFrame) -> None:
            mart_df = mart.build(summary, self.conventions).hint("rebalance", mart.day)
            writer = mart_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(mart.day).parquet(self._table(mart, version).location)

        with scratch_scope():
            summary = materialize(
                summarize_readings(self.spark.table(self.staging_view))
            )
            save_stats = partial(
                self._save_dates, _compute_date_stats(summary, fingerprints), version
            )
            run_concurrently(
                self.spark,
                [save_stats, *(partial(write_mart, m, summary) for m in MARTS)],
            )
        return self._publish(version)

    def _publish_staging(
        self,
        register_source: Callable[[str], None],
        raw_schema: StructType,
        table_name: str = "raw_readings",
    ) -> None:
        self._create_schema("staging")
        source_table = f"{self.name}_staging.{table_name}"
        register_source(source_table)
        staging_sql = (
            f"SELECT {', '.join(staging_columns_sql(raw_schema))} FROM {source_table}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.staging_view} AS {staging_sql}")

    def _publish(self, version: _PublishedVersion) -> CheckReport:
        (
            self._marts
            / "editions"
            / f"{version.number:010}-{version.side}-{version.origin}"
        ).touch()
        self._register_marts(version)
        return report_checks(build_checks_from_counts(self._dates(version)))

    def _current_edition(self) -> _PublishedVersion | None:
        if not (markers := (self._marts / "editions").children()):
            return None
        number, side, origin = markers[-1].split("-")
        return _PublishedVersion(int(number), side, origin)

    def _origin(self, raw_location: str) -> str:
        hash_input = (
            f"{StoragePath(self.spark, raw_location).absolute()} {self.conventions}"
        )
        return f"{zlib.crc32(hash_input.encode()):08x}"

    def _register_marts(self, version: _PublishedVersion) -> None:
        def register_mart(mart: MartDefinition) -> None:
            name = f"{self.name}_marts.{mart.name}"
            location = self._table(mart, version).location
            create_external_table(self.spark, name, location, mart.schema, [mart.day])

        self._create_schema("marts")
        run_concurrently(self.spark, [partial(register_mart, mart) for mart in MARTS])

    def _table(
        self, mart: MartDefinition, version: _PublishedVersion
    ) -> PartitionedTable:
        location = (self._marts / version.side / mart.name).uri
        return PartitionedTable(self.spark, location, mart.schema, [mart.day])

    def _dates(self, version: _PublishedVersion) -> DataFrame:
        return self.spark.read.schema(_DATE_STATS_SCHEMA).parquet(
            self._dates_location(version)
        )

    def _save_dates(self, date_stats: DataFrame, version: _PublishedVersion) -> None:
        date_stats.write.mode("overwrite").parquet(self._dates_location(version))

    def _dates_location(self, version: _PublishedVersion) -> str:
        return (self._marts / "dates" / ("odd" if version.number % 2 else "even")).uri

    @property
    def _marts(self) -> StoragePath:
        return StoragePath(self.spark, self.location) / "marts"

    def _create_schema(self, layer: str) -> None:
        create_schema(self.spark, f"{self.name}_{layer}", f"{self.location}/{layer}")


def _compute_date_stats(summary: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return each date's null counts and the fingerprint of its source files."""
    null_counts = (
        get_station_day_rows(summary).groupBy("date").agg(*null_count_sum_aggregates())
    )
    return null_counts.join(fingerprints, "date", "left")
