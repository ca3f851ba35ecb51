"""The raw table: historical readings stored as Parquet under `date=<date>/city=<city>`."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from spokelake.files import StoragePath
from spokelake.operators.shuffles import (
    ROWS_PER_TASK,
    deduplicate_compressed,
    repartition_by_size,
)
from spokelake.schemas import BATCH_KEY, RAW_COLUMNS, RAW_READINGS_SCHEMA, STRING
from spokelake.scratch import materialize, scratch_scope
from spokelake.sources.catalog import create_external_table
from spokelake.sources.city_folders import (
    CITY_TEXT_COLUMN,
    CITY_PARTITION_SQL,
    CITY_TEXT_SQL,
    build_city_projections,
)
from spokelake.sources.partitioned_table import PartitionedTable, build_isin_sql

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("date", "city")

# Target row count per file for compaction, which is roughly 100 MB.
ROWS_PER_FILE = 5_000_000

# A data file's URI, relative to the table root.
_RELATIVE_FILE_PATH_SQL = "substring_index(_metadata.file_path, '/', -3)"
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary, date date, city string"


class RawFolder(PartitionedTable):
    """Readings partitioned by date and city, on local disk or in a bucket depending on the URI.

    `date` is the UTC date of `ingestion_timestamp`, so each batch belongs to exactly one partition.

    This class never deletes a partition. Obsolete files are *retired* (soft-deleted): they are
    listed by `retired_files`, excluded from all reads, and safe for the storage owner to delete.
    """

    _ALIKE = ("station_id",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = RAW_READINGS_SCHEMA,
    ) -> None:
        super().__init__(spark, location, schema, PARTITION_COLUMNS)
        self.stored_schema = StructType(
            [*schema, StructField(CITY_TEXT_COLUMN, STRING)]
        )
        self._retired = self._root / "_retired" / "files"

    def dates(self) -> list[dt.date]:
        """Return the partition dates in ascending order, using only the directory names."""
        return [dt.date.fromisoformat(value) for value in self.stored_values()]

    def scan(
        self,
        start_date: dt.date = dt.date.min,
        end_date: dt.date = dt.date.max,
        cities: DataFrame | None = None,
    ) -> DataFrame:
        """Read an inclusive date range, optionally filtered to the `city` values in `cities`.

        Other partitions are pruned, so their files are not opened.
        """
        dates = [date for date in self.dates() if start_date <= date <= end_date]
        if cities is None:
            return self.read(dates)
        city_partitions = (
            cities.selectExpr(CITY_PARTITION_SQL).dropna().distinct().collect()
        )
        city_filter = build_isin_sql(
            "city", (partition for (partition,) in city_partitions)
        )
        return self._from_stored(self._scan(dates).filter(city_filter))

    def register(self, name: str) -> None:
        """Create or replace the external table `<name>_files` and the view `name` over it.

        The view has the raw columns and matches what `read` returns at registration time.
        """
        self.require_whole()
        table_name = f"{name}_files"
        is_live = self._is_live_sql(None)
        create_external_table(
            self.spark, table_name, self.location, self.stored_schema, PARTITION_COLUMNS
        )
        selects = (
            f"SELECT {', '.join(columns)} FROM {table_name} WHERE {condition} AND {is_live}"
            for condition, columns in build_city_projections(self.schema.names).items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}"
        )

    def side_table(self, name: str, schema: StructType) -> PartitionedTable:
        """Return a `date`-partitioned metadata table in a subdirectory that readers ignore."""
        return PartitionedTable(
            self.spark, (self._root / f"_{name}").uri, schema, ["date"]
        )

    def fingerprints(self) -> DataFrame:
        """Hash each date's current file names into a `fingerprint` that changes on any write."""
        return (
            self._files()
            .groupBy("date")
            .agg(bit_xor(xxhash64("file")).alias("fingerprint"))
        )

    def replace_batches(
        self, readings: DataFrame, batches: DataFrame | None = None
    ) -> None:
        """Upsert readings, replacing any existing ones with the same city and fetch time.

        Pass a materialized table of their `batches`, including dates, to avoid evaluating the
        readings just to find the batch keys.
        """
        self.upsert(readings, BATCH_KEY, batches)

    def expire(self, retention_days: int | None, today: dt.date) -> DataFrame:
        """Retire partitions that are at least `retention_days` old. `None` disables expiry.

        Returns the number of `rows` in each expired date and city.
        """
        if retention_days is not None and retention_days < 1:
            raise ValueError("The retention must be at least one day")
        with self._writing():
            expired_dates = [
                d
                for d in self.dates()
                if retention_days and (today - d).days >= retention_days
            ]
            row_counts = materialize(
                self.read(expired_dates)
                .groupBy(*PARTITION_COLUMNS)
                .agg(count("*").alias("rows"))
            )
            self._retire(self._files(expired_dates))
        return row_counts

    def rename_cities(self, renames: DataFrame) -> None:
        """Move the readings of each `city` to its `new_city` and retire the source partitions.

        Renames must not be chained: a `new_city` cannot itself be renamed. Partitions that neither
        lose nor gain rows are untouched.
        """

        def apply_renames(df: DataFrame) -> DataFrame:
            return (
                df.join(renames, "city")
                .withColumn("city", col("new_city"))
                .drop("new_city")
            )

        with self._writing(), scratch_scope():
            source_df = self.scan(cities=renames)
            source_partitions = materialize(
                source_df.select(*PARTITION_COLUMNS).distinct()
            )
            if partition_names := self._partition_names(source_partitions):
                merged_df = self.read_partitions(
                    apply_renames(source_partitions)
                ).unionByName(apply_renames(source_df))
                source_files = self._files().filter(
                    build_isin_sql(self._name_sql(PARTITION_COLUMNS), partition_names)
                )
                self._rewrite(merged_df, retiring=source_files)

    def retired_files(self) -> DataFrame:
        """Return the `date` and relative URI of each retired `file`."""
        paths = [self._retired.uri] if self._retired.exists() else []
        return (
            self.spark.read.schema("date date, file string").parquet(*paths).distinct()
        )

    def compact(
        self, dates: Iterable[dt.date] | None = None, rows_per_file: int = ROWS_PER_FILE
    ) -> DataFrame:
        """Compact small files and deduplicate rows, in place.

        Partitions that need neither are skipped, and a partition's file count never increases.
        Returns each partition's row and file counts before and after compaction, and its total
        free bikes afterwards.
        """
        dates = None if dates is None else list(dates)
        with self._writing():
            stats_before = self._inventory_for_merging(dates, rows_per_file)
            target_files = least("files", ceil(col("distinct_rows") / rows_per_file))
            buckets_per_file = ceil(col("rows") / target_files / ROWS_PER_TASK)
            to_compact = stats_before.filter(
                (col("files") > target_files) | (col("rows") > col("distinct_rows"))
            ).select(
                *PARTITION_COLUMNS,
                target_files.alias("files"),
                buckets_per_file.alias("lanes"),
            )
            if not to_compact.isEmpty():
                # The journal holds a plain copy. Duplicates hash to the same output file and are
                # dropped when that file is written.
                df = self.read_partitions(to_compact).join(
                    broadcast(to_compact), list(PARTITION_COLUMNS)
                )
                file_no = pmod(xxhash64(*RAW_COLUMNS), col("files")).alias("file_no")
                hash_bucket = pmod(xxhash64("station_id"), col("lanes")).alias("lane")
                self._rewrite(df.select(*RAW_COLUMNS, file_no, hash_bucket))
        return (
            stats_before.selectExpr(
                *PARTITION_COLUMNS, "rows AS rows_before", "files AS files_before"
            )
            .join(self.inventory(dates), list(PARTITION_COLUMNS))
            .selectExpr(
                *PARTITION_COLUMNS,
                "rows_before",
                "rows AS rows_after",
                "total_free_bikes",
                "files_before",
                "files AS files_after",
            )
        )

    def inventory(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Return per-partition statistics: `files`, `rows`, `distinct_rows` and `total_free_bikes`.

        Rows are compared by hash, so `distinct_rows` may undercount slightly but never overcounts.
        """
        return self._inventory_of(self._scan(dates))

    def _inventory_for_merging(
        self, dates: list[dt.date] | None, rows_per_file: int
    ) -> DataFrame:
        """Materialize `inventory`, skipping the distinct count for partitions compacted anyway."""
        stats = materialize(self.inventory(dates).drop("distinct_rows"))
        to_check = stats.filter((col("files") == 1) | (col("rows") > rows_per_file))
        partition_filter = build_isin_sql(
            self._name_sql(PARTITION_COLUMNS), self._partition_names(to_check)
        )
        distinct_counts = self._inventory_of(self._scan(dates).filter(partition_filter))
        joined = stats.join(
            distinct_counts.select(*PARTITION_COLUMNS, "distinct_rows"),
            list(PARTITION_COLUMNS),
            "left",
        )
        return materialize(
            joined.withColumn("distinct_rows", coalesce("distinct_rows", "rows"))
        )

    @staticmethod
    def _inventory_of(stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.withColumn("opens_file", col("_metadata.row_index") == 0)
            .withColumn("city", coalesce(CITY_TEXT_COLUMN, "city"))
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                count_if("opens_file").alias("files"),
                count("*").alias("rows"),
                count_distinct(xxhash64(*RAW_COLUMNS)).alias("distinct_rows"),
                F.sum("free_bikes").alias("total_free_bikes"),
            )
        )

    def _folder_sql(self) -> list[str]:
        return ["date", CITY_PARTITION_SQL]

    def _write(self, df: DataFrame, mode: str) -> None:
        """Write `df`. Compaction input (with a `lane`) is deduplicated and split by `file_no`."""
        if "lane" in df.columns:
            self._save(
                deduplicate_compressed(df, [*PARTITION_COLUMNS, "file_no"], "lane"),
                mode,
                compress=True,
            )
        elif mode == "overwrite":
            with scratch_scope():
                row_counts = materialize(df.groupBy(*PARTITION_COLUMNS).count())
                self._save(
                    repartition_by_size(df, PARTITION_COLUMNS, BATCH_KEY, row_counts),
                    mode,
                )
        else:
            super()._write(df, mode)

    def _to_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"city": expr(CITY_PARTITION_SQL), CITY_TEXT_COLUMN: expr(CITY_TEXT_SQL)}
        )

    def _from_stored(self, stored_df: DataFrame) -> DataFrame:
        projections = build_city_projections(self.schema.names).items()
        dfs = (
            stored_df.filter(condition).selectExpr(*columns)
            for condition, columns in projections
        )
        return reduce(DataFrame.union, dfs)

    def _load(
        self, file_format: str, schema: StructType, values: Iterable[object] | None
    ) -> DataFrame:
        values = None if values is None else list(values)
        return (
            super()._load(file_format, schema, values).filter(self._is_live_sql(values))
        )

    def _files(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """List each live data `file` with its partition values, without reading its contents.

        All `dates` must exist in the table. With no dates, the Parquet source is used because
        only it accepts an empty list of paths.
        """
        dates = self.dates() if dates is None else list(dates)
        file_format = "binaryFile" if dates else "parquet"
        listing = self._load(
            file_format, StructType.fromDDL(_FILE_LISTING_SCHEMA), dates
        )
        return listing.selectExpr(
            *PARTITION_COLUMNS, f"{_RELATIVE_FILE_PATH_SQL} AS file"
        )

    def _is_live_sql(self, dates: Iterable[object] | None) -> str:
        if not self._retired.exists():
            return "true"
        dates = self.stored_values() if dates is None else map(str, dates)
        retired = (
            self.retired_files().filter(build_isin_sql("string(date)", dates)).collect()
        )
        return f"NOT {build_isin_sql(_RELATIVE_FILE_PATH_SQL, (row.file for row in retired))}"

    def _retire(self, files: DataFrame) -> None:
        if not files.isEmpty():
            tombstones = files.select("date", "file").hint("rebalance")
            tombstones.write.mode("append").parquet(self._retired.uri)

    def _apply(self, entry: StoragePath, df: DataFrame) -> None:
        super()._apply(entry, df)
        if (retiring_path := entry / "_notes" / "retiring").exists():
            self._retire(self.spark.read.parquet(retiring_path.uri))


def build_write_manifest(readings: DataFrame) -> DataFrame:
    """Build the write manifest for these readings: `rows_written` per date and city."""
    return readings.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("rows_written"))


def build_manifest_from_batches(batches: DataFrame) -> DataFrame:
    """Build a write manifest by summing the batches' `rows_written` per date and city."""
    return batches.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows_written").alias("rows_written")
    )


def log_manifest(manifest: DataFrame) -> None:
    """Log the number of rows, cities and dates in a write manifest."""
    num_rows, num_cities, num_dates = manifest.agg(
        F.sum("rows_written"), count_distinct("city"), count_distinct("date")
    ).first()
    log.info(
        "Wrote %d readings of %d cities on %d dates",
        num_rows or 0,
        num_cities,
        num_dates,
    )


def get_latest_per_batch(df: DataFrame, version_col: str) -> DataFrame:
    """Return the rows with the highest `version_col` value for each city and fetch time."""
    latest_versions = df.groupBy(*BATCH_KEY).agg(F.max(version_col).alias(version_col))
    return df.join(latest_versions, [*BATCH_KEY, version_col], "left_semi").select(
        *df.columns
    )
