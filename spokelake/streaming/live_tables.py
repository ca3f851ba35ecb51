"""Tables maintained from a stream of readings, which may be out of order or arbitrarily late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, window, xxhash64
from pyspark.sql.streaming import StreamingQuery

from spokelake.concurrency import run_concurrently
from spokelake.functions.availability import mean
from spokelake.functions.times import SLOT_DURATION, parse_iso_time, utc_date
from spokelake.operators.rows import get_max_per_key, with_column_no_pushdown
from spokelake.operators.shuffles import repartition_by_size
from spokelake.schemas import DATE, DOUBLE, LONG, STATION_KEY, STRING, TIMESTAMP, schema
from spokelake.scratch import materialize
from spokelake.sources.partitioned_table import PartitionedTable
from spokelake.streaming.micro_batches import MicroBatchState, start_micro_batches


class CurrentStateTable:
    """Each station's latest reading, first-seen time and reading count.

    Stations are hash-partitioned into `buckets` partitions, and a micro-batch rewrites only the
    affected ones. The number of buckets must not change for the lifetime of the table.
    """

    _SCHEMA = schema(
        city=STRING,
        station_id=STRING,
        name=STRING,
        free_bikes=LONG,
        empty_slots=LONG,
        slots=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        readings=LONG,
        bucket=LONG,
    )
    # A station's latest reading is the maximum when ordered by these columns.
    _NEWEST = ("last_seen", "free_bikes", "empty_slots", "slots", "name")

    def __init__(self, spark: SparkSession, location: str, buckets: int = 8) -> None:
        self._table = PartitionedTable(spark, location, self._SCHEMA, ["bucket"])
        self._buckets = buckets

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def start(
        self, readings: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings.

        A late reading is counted but never overwrites a newer one.
        """
        state = MicroBatchState(
            self._table.spark, f"{checkpoint}/stations", self._SCHEMA
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = self._news(batch_df).withColumn("changed", lit(True))
            stations = materialize(
                updates.unionByName(state.before(batch_id), allowMissingColumns=True)
                .groupBy(*STATION_KEY)
                .agg(
                    F.max(struct(*self._NEWEST)).alias("newest"),
                    F.min("first_seen").alias("first_seen"),
                    F.sum("readings").alias("readings"),
                    F.max("changed").alias("changed"),
                )
                .select(*STATION_KEY, "newest.*", "first_seen", "readings", "changed")
                .withColumn("bucket", pmod(xxhash64(*STATION_KEY), lit(self._buckets))),
                self._table.spark,
            )
            run_concurrently(
                self._table.spark,
                [
                    lambda: self._table.upsert(stations.filter("changed"), STATION_KEY),
                    lambda: state.save(batch_id, stations),
                ],
            )

        projected = readings.withColumn("last_seen", col("ingestion_timestamp"))
        projected = projected.select(*STATION_KEY, *self._NEWEST)
        return start_micro_batches(projected, process_batch, checkpoint, every)

    def _news(self, batch_df: DataFrame) -> DataFrame:
        """Return two rows per station in the batch: its totals and its latest reading.

        Selecting the maximum row requires a sort, so the input is first filtered to each station's
        last poll.
        """
        totals = materialize(
            batch_df.groupBy(*STATION_KEY).agg(
                F.min("last_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                count("*").alias("readings"),
            )
        )
        # Stations share last poll times, so semi-joining on those first avoids shuffling most rows.
        # Joining on hashes is null-safe, and a row kept by a hash collision is never the maximum.
        for join_keys in (["last_seen"], [*STATION_KEY, "last_seen"]):
            key_hash = xxhash64(*join_keys)
            latest_hashes = materialize(
                totals.select(key_hash.alias("wanted")).distinct()
            )
            batch_df = batch_df.join(
                latest_hashes, key_hash == col("wanted"), "left_semi"
            )
        latest_readings = get_max_per_key(batch_df, STATION_KEY, self._NEWEST)
        return latest_readings.unionByName(totals, allowMissingColumns=True)


class CityWindowsTable:
    """Availability per city in sliding windows over event time (the feed's station timestamp).

    Each micro-batch is added to the stored sums for the affected days. The table is the only
    state, so no watermark is needed and late readings are never dropped. A location must always
    be used with its original checkpoint.
    """

    _SCHEMA = schema(
        city=STRING,
        window_start=TIMESTAMP,
        readings=LONG,
        bikes_sum=DOUBLE,
        bikes_count=LONG,
        empty_readings=LONG,
        full_readings=LONG,
        batch_id=LONG,
        day=DATE,
    )
    _SHARES = {
        "readings": "1L",
        "bikes_sum": "double(free_bikes)",
        "bikes_count": "bigint(free_bikes IS NOT NULL)",
        "empty_readings": "bigint(free_bikes <=> 0)",
        "full_readings": "bigint(empty_slots <=> 0)",
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: timedelta = timedelta(hours=2),
        slide: timedelta = SLOT_DURATION,
    ) -> None:
        self._table = PartitionedTable(spark, location, self._SCHEMA, ["day"])
        self._window = [
            f"{duration.total_seconds()} seconds" for duration in (length, slide)
        ]

    def read(self) -> DataFrame:
        avg_free_bikes = mean("bikes").alias("avg_free_bikes")
        return self._table.read().select(
            "city",
            "window_start",
            "readings",
            avg_free_bikes,
            "empty_readings",
            "full_readings",
        )

    def start(
        self, readings: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings, dropping those with no station timestamp."""
        return start_micro_batches(
            _with_valid_timestamp(readings), self._add, checkpoint, every
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the stored sums, skipping days updated by an earlier attempt."""

        def sum_by_window(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in self._SHARES)
            return df.groupBy("city", "window_start", "day").agg(*sums)

        updates = materialize(
            sum_by_window(
                batch_df.select("*", window("station_timestamp", *self._window))
                .withColumns(
                    {name: expr(sql_expr) for name, sql_expr in self._SHARES.items()}
                )
                .withColumn("window_start", col("window.start"))
                .withColumn("day", utc_date("window_start"))
            )
        )

        def merge(existing: DataFrame) -> DataFrame:
            processed_days = (
                existing.filter(col("batch_id") == batch_id).select("day").distinct()
            )
            combined = existing.drop("batch_id").unionByName(
                updates.join(processed_days, "day", "left_anti")
            )
            return sum_by_window(combined).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )

        self._table.merge_into_partitions(updates, merge)


class ObservationsTable:
    """Station observations, deduplicated across polls.

    Each micro-batch is deduplicated against the table itself, using only the stored rows for its
    cities and time ranges, so the history does not need to be held in a state store.
    """

    _SCHEMA = schema(
        city=STRING,
        station_id=STRING,
        station_timestamp=TIMESTAMP,
        free_bikes=LONG,
        empty_slots=LONG,
        day=DATE,
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = PartitionedTable(spark, location, self._SCHEMA, ["day"])

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def start(
        self, readings: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings, appending only new observations."""
        observations = _with_valid_timestamp(readings).withColumn(
            "day", utc_date("station_timestamp")
        )
        return start_micro_batches(
            observations.select(*self._SCHEMA.names),
            self._append_new,
            checkpoint,
            every,
        )

    def stored_around(self, observations: DataFrame) -> DataFrame:
        """Return the stored rows within the time range of `observations` for each city and day."""
        time_ranges = materialize(
            observations.groupBy("day", "city").agg(
                F.min("station_timestamp").alias("first"),
                F.max("station_timestamp").alias("last"),
            )
        )
        existing = self._table.read_partitions(time_ranges)
        key_conditions = [
            existing[name] == time_ranges[name] for name in ("day", "city")
        ]
        in_range = existing["station_timestamp"].between(
            time_ranges["first"], time_ranges["last"]
        )
        return existing.join(time_ranges, [*key_conditions, in_range], "left_semi")

    def _append_new(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append new rows, using one shuffle to deduplicate, drop stored rows and lay out files."""
        observations = materialize(batch_df)
        combined = observations.withColumn("stored", lit(False)).unionByName(
            self.stored_around(observations).withColumn("stored", lit(True))
        )
        self._table.append_laid_out(
            repartition_by_size(
                combined,
                ["day"],
                STATION_KEY,
                materialize(combined.groupBy("day").count()),
            )
            .groupBy("_lane", *observations.columns)
            .agg(F.max("stored").alias("stored"))
            .filter(~col("stored"))
        )


def _with_valid_timestamp(readings: DataFrame) -> DataFrame:
    """Add `station_timestamp`, parsing it only once, and drop rows where it is null."""
    parsed = with_column_no_pushdown(
        readings, "station_timestamp", parse_iso_time("timestamp")
    )
    return parsed.filter(col("station_timestamp").isNotNull())
