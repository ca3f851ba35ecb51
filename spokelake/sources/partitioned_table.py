"""Appends, upserts and in-place rewrites on a partitioned Parquet directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from spokelake.files import StoragePath
from spokelake.operators.shuffles import repartition_by_size, repartition_compressed
from spokelake.scratch import materialize, scratch_scope

_JOURNAL_NAME = "_journal"
_READY = "_READY"
_APPLIED = "_APPLIED"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StorageError(Exception):
    """A write failed or is incomplete. Any underlying error is chained as the cause."""


class PartitionedTable:
    """A partitioned Parquet table on any file system. Supports one writer at a time.

    The first partition column must be a date or a small integer. Reads and upserts list only the
    top-level directories they need and prune the files of all other partitions. Like Spark's own
    file index, they hold one name per selected partition in driver memory.

    Overwriting a partition is not atomic, so rows derived from the table itself are first staged
    in a write-ahead journal. The next write recovers an interrupted rewrite from the journal, and
    reads fail until then.
    """

    # Sort columns that cluster similar rows together for better compression.
    _ALIKE: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.schema = self.stored_schema = schema
        self.partition_by = list(partition_by)
        self._root = StoragePath(spark, self.location)

    def stored_values(self) -> list[str]:
        """Return the first partition column's values as strings, from the directory names."""
        prefix = f"{self.partition_by[0]}="
        with _wrap_storage_errors(f"Could not list {self.location}"):
            names = self._root.children()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or only those whose first partition column is in `values`."""
        return self._from_stored(self._scan(values))

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read every partition whose partition values appear in `partitions_df`."""
        return self._read_named(self._partition_names(partitions_df))

    def append(self, df: DataFrame, compress: bool = False) -> None:
        """Append rows to the table. Nothing is created if `df` is empty.

        For bulk loads, `compress` trades CPU time for a smaller shuffle and smaller files.
        """
        with self._writing():
            if df.isEmpty():
                return
            if compress:
                df = df.select(*self.schema.names)
                self._save(
                    repartition_compressed(df, self.partition_by),
                    "append",
                    compress=True,
                )
            else:
                self._write(df, "append")

    def append_laid_out(self, df: DataFrame) -> None:
        """Append rows already distributed by table partition, in one pass without a shuffle."""
        with self._writing():
            self._save(df, "append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        with self._writing():
            self._write(df, "overwrite")

    def merge_into_partitions(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in `df` by applying `merge_fn` to their existing rows."""
        with self._writing():
            self._rewrite(merge_fn(self.read_partitions(df)))

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame | None = None
    ) -> None:
        """Insert `df`, replacing all existing rows that match it on `key_cols`.

        All rows of a key must belong to one partition. Only partitions with a matching key are
        rewritten; new keys in other partitions are appended. The upsert is idempotent, even after
        an interrupted run. `df` is evaluated several times unless the caller passes `keys_df`, a
        materialized table of its distinct keys and partition values. If `keys_df` also has each
        key's `rows_written`, the append tasks are sized by row count.
        """
        key_cols = list(dict.fromkeys([*self.partition_by, *key_cols]))
        df = df.select(*self.schema.names)
        with self._writing(), scratch_scope():
            if not self.stored_values():
                if not (df if keys_df is None else keys_df).isEmpty():
                    self._append_keys(df, key_cols, keys_df)
                return
            keys_df = (
                materialize(df.select(*key_cols).distinct())
                if keys_df is None
                else keys_df
            )
            # Compare the keys as structs to make the join null-safe.
            incoming_keys = keys_df.select(struct(*key_cols).alias("_key"))
            join_condition = struct(*key_cols) == col("_key")
            target_partitions = self._partition_names(keys_df)
            matched_df = self._read_named(target_partitions).join(
                incoming_keys, join_condition, "left_semi"
            )
            matched_partitions = self._partition_names(matched_df)
            needs_rewrite = F.expr(
                build_isin_sql(self._name_sql(self._folder_sql()), matched_partitions)
            )
            if matched_partitions:
                retained_df = self._read_named(matched_partitions).join(
                    incoming_keys, join_condition, "left_anti"
                )
                self._rewrite(retained_df.unionByName(df.filter(needs_rewrite)))
            if target_partitions - matched_partitions:
                self._append_keys(df.filter(~needs_rewrite), key_cols, keys_df)

    def recover(self) -> None:
        """Replay any interrupted rewrite from the journal. Every write does this first.

        The replayed journal entry is marked as applied and left for an operator to delete.
        """
        for entry in self._unfinished():
            self._apply(entry, self.spark.read.parquet(entry.uri))
            (entry / _APPLIED).touch()

    def require_whole(self) -> None:
        """Raise if a rewrite is in progress or was interrupted, as partitions may be missing."""
        if self._unfinished():
            raise StorageError(
                f"A rewrite of {self.location} is unfinished; wait, or recover it"
            )

    def _folder_sql(self) -> list[str]:
        """Return SQL expressions for the values in a row's partition directory names."""
        return self.partition_by

    def _to_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _from_stored(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*self.schema.names)

    def _scan(self, values: Iterable[object] | None) -> DataFrame:
        return self._load("parquet", self.stored_schema, values)

    def _load(
        self, file_format: str, schema: StructType, values: Iterable[object] | None
    ) -> DataFrame:
        existing = self.stored_values()
        self.require_whole()
        selected = (
            existing
            if values is None
            else sorted(set(existing) & set(map(str, values)))
        )
        paths = [
            (self._root / f"{self.partition_by[0]}={value}").uri for value in selected
        ]
        options = {"basePath": self.location} if paths else {}
        with _limit_listing_parallelism(self.spark):
            return self.spark.read.load(paths, file_format, schema, **options)

    @staticmethod
    def _name_sql(exprs: Sequence[str]) -> str:
        return f"concat_ws('/', {', '.join(f'string({expr})' for expr in exprs)})"

    def _partition_names(self, df: DataFrame) -> set[str]:
        partitions = df.select(*self.partition_by).distinct()
        names = partitions.selectExpr(self._name_sql(self._folder_sql()))
        return {name for (name,) in names.collect()}

    def _read_named(self, partition_names: set[str]) -> DataFrame:
        stored_df = self._scan({name.split("/")[0] for name in partition_names})
        partition_filter = build_isin_sql(
            self._name_sql(self.partition_by), partition_names
        )
        return self._from_stored(stored_df.filter(partition_filter))

    def _unfinished(self) -> list[StoragePath]:
        entries = (
            self._root / _JOURNAL_NAME / name
            for name in (self._root / _JOURNAL_NAME).children()
        )
        return [
            e for e in entries if (e / _READY).exists() and not (e / _APPLIED).exists()
        ]

    def _append_keys(
        self, df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame | None
    ) -> None:
        if keys_df is not None and "rows_written" in keys_df.columns:
            row_counts = keys_df.select(
                *self.partition_by, col("rows_written").alias("count")
            )
            self._save(
                repartition_by_size(df, self.partition_by, key_cols, row_counts),
                "append",
            )
        else:
            self._write(df, "append")

    def _rewrite(self, df: DataFrame, **metadata_dfs: DataFrame) -> None:
        """Stage `df` in the journal, then overwrite its partitions from the staged copy.

        `metadata_dfs` are stored in the same journal entry for `_apply` to use.
        """
        entry = self._root / _JOURNAL_NAME / uuid.uuid4().hex
        df.write.parquet(entry.uri, compression="zstd")
        for name, metadata_df in metadata_dfs.items():
            metadata_df.write.parquet((entry / "_notes" / name).uri)
        (entry / _READY).touch()
        self._apply(entry, self.spark.read.schema(df.schema).parquet(entry.uri))
        # Remove the marker first so that a partially deleted entry is never treated as complete.
        (entry / _READY).remove()
        entry.remove()

    def _apply(self, entry: StoragePath, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        """Rebalance and write `df` with as few files per partition as its size allows."""
        self._save(df.hint("rebalance", *self.partition_by), mode)

    def _save(
        self, partitioned_df: DataFrame, mode: str, compress: bool = False
    ) -> None:
        stored_df = self._to_stored(partitioned_df).select(*self.stored_schema.names)
        if compress:
            stored_df = stored_df.sortWithinPartitions(*self.partition_by, *self._ALIKE)
        writer = stored_df.write.partitionBy(*self.partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.mode(mode).parquet(
            self.location, compression="zstd" if compress else None
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with _wrap_storage_errors(f"Could not write to {self.location}"):
            self.recover()
            yield


def build_isin_sql(expr: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate for any number of strings, hex-encoded so they need no escaping."""
    literals = ", ".join(
        f"'{value.encode().hex().upper()}'" for value in sorted(values)
    )
    return f"(hex({expr}) IN ({literals}))" if literals else "false"


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism at the number of cores.

    By default Spark launches one task per directory, which takes longer than the listing itself.
    """
    configured = int(spark.conf.get(_LISTING_PARALLELISM_KEY))
    num_cores = spark.sparkContext.defaultParallelism
    if configured <= num_cores:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, num_cores)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, configured)


@contextmanager
def _wrap_storage_errors(message: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        raise StorageError(message) from error
