"""Backfill modelled readings for periods in which no feed was polled.

The rows are estimates, not observations. They overwrite existing batches with the same city and
timestamp, and are tracked in a side table of the raw table (see `get_backfilled_batches_table`).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    timestamp_micros,
    try_add,
    unix_micros,
    when,
)

from spokelake.functions.times import (
    DAY,
    SLOT_DURATION,
    format_iso_time,
    to_micros,
    slot_number,
    slot_start,
    utc_date,
)
from spokelake.ingestion.networks import select_networks
from spokelake.models.default_profile import with_default_fill_factor
from spokelake.operators.joins import salted_join
from spokelake.operators.rows import (
    get_top_n_per_key,
    get_max_per_key,
    get_latest_rows,
    filter_by_keys,
)
from spokelake.plans.ingest import extract, get_batch_readings
from spokelake.quality.history import poll_gaps
from spokelake.schemas import (
    BATCH_KEY,
    DATE,
    LONG,
    RAW_COLUMNS,
    STATION_KEY,
    STRING,
    TIMESTAMP,
    schema,
)
from spokelake.scratch import materialize
from spokelake.sources.partitioned_table import PartitionedTable
from spokelake.sources.raw_folder import RawFolder, build_manifest_from_batches

_BACKFILLED_BATCHES_SCHEMA = schema(
    city=STRING, ingestion_timestamp=TIMESTAMP, rows_written=LONG, date=DATE
)

# Each lookback pass for a valid payload decodes this many times as many payloads as the last.
_LOOKBACK_GROWTH_FACTOR = 8

# Approximate maximum number of a city's stations that one task joins to that city's profile.
_STATIONS_PER_SALT_BUCKET = 2_000

# When a station has several rows in one poll, snapshots keep the greatest by these columns.
_TIEBREAK_COLUMNS = (
    "free_bikes",
    "empty_slots",
    "slots",
    "name",
    "latitude",
    "longitude",
    "extra",
)


@dataclass(frozen=True)
class TimeGrid:
    """Timestamps from `start` (inclusive) to `end` (exclusive) at intervals of `step`."""

    start: datetime
    end: datetime
    step: timedelta = SLOT_DURATION

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError(f"The step must be positive, not {self.step}")
        if _to_utc(self.start) >= _to_utc(self.end):
            raise ValueError(
                f"The start, {self.start}, must be before the end, {self.end}"
            )

    @classmethod
    def resolve(
        cls,
        now: datetime,
        start: datetime | None = None,
        end: datetime | None = None,
        days_back: int = 7,
        step: timedelta = SLOT_DURATION,
    ) -> TimeGrid:
        """Build a grid from user options, by default from midnight `days_back` days ago until now.

        Naive datetimes are treated as UTC. A start in the future is clamped to `now`.
        """
        now = _to_utc(now)
        start = start or datetime.combine(
            now.date() - timedelta(days=days_back), time()
        )
        requested = cls(_to_utc(start), _to_utc(end or now), step)
        return cls(min(requested.start, now), requested.end, step)

    def __len__(self) -> int:
        return -((_to_utc(self.start) - _to_utc(self.end)) // self.step)


@dataclass(frozen=True)
class GapReport:
    """Row counts written per date and city, and the closed gaps that could not be filled."""

    manifest: DataFrame
    unfilled: DataFrame


def get_backfilled_batches_table(raw: RawFolder) -> PartitionedTable:
    """Return the side table that records the city and timestamp of each backfilled batch."""
    return raw.side_table("modelled", _BACKFILLED_BATCHES_SCHEMA)


def backfill_history(
    payloads: DataFrame,
    networks: DataFrame,
    major_cities: DataFrame,
    grid: TimeGrid,
    raw: RawFolder,
) -> DataFrame:
    """Backfill `grid` from each listed network's latest valid payload and the default profile.

    Returns the number of rows written per date and city.
    """
    snapshot = materialize(build_feed_snapshot(payloads, networks))
    if snapshot.isEmpty():
        raise ValueError(
            "No listed network has a sound payload with stations to backfill from"
        )
    station_factors = with_default_fill_factor(
        expand_snapshot(snapshot, grid), major_cities, "instant"
    )
    return _write_modelled_readings(
        station_factors, expand_snapshot(snapshot.groupBy("city").count(), grid), raw
    )


def backfill_from_profile(
    readings: DataFrame, profile: DataFrame, raw: RawFolder
) -> DataFrame:
    """Write a reading for every known station at each timestamp in its city's `profile`.

    `profile` has `city`, `instant` and `factor`. If factors conflict, the maximum is used.
    Returns the number of rows written per date and city.
    """
    factors = (
        profile.filter(col("factor").isNotNull())
        .groupBy("city", "instant")
        .agg(F.max("factor").alias("factor"))
    )
    snapshot = materialize(build_history_snapshot(readings))
    station_factors = salted_join(
        factors, snapshot, ["city"], _STATIONS_PER_SALT_BUCKET
    )
    return _write_modelled_readings(
        station_factors, factors.join(snapshot.groupBy("city").count(), "city"), raw
    )


def backfill_poll_gaps(
    readings: DataFrame, major_cities: DataFrame, raw: RawFolder
) -> GapReport:
    """Backfill only the half-hour slots in which a city has no readings, using the default profile.

    Each gap is seeded with the stations from the city's last preceding slot with non-null counts,
    or reported as unfilled if there is none. Ongoing gaps are skipped, as the feed may be retired.
    """
    valid_readings = _drop_null_counts(readings).withColumn(
        "seed", slot_number("ingestion_timestamp")
    )
    closed_gaps = poll_gaps(readings).filter(~col("ongoing")).drop("ongoing")
    cumulative_window = Window.partitionBy("city").orderBy(
        coalesce("seed", slot_number("gap_start"))
    )
    gaps = materialize(
        closed_gaps.unionByName(
            valid_readings.select("city", "seed").distinct(), allowMissingColumns=True
        )
        .withColumn("seed", F.max("seed").over(cumulative_window))
        .filter(col("gap_start").isNotNull())
    )
    seed_readings = valid_readings.join(gaps, ["city", "seed"], "left_semi")
    snapshot = materialize(
        get_max_per_key(
            seed_readings,
            [*STATION_KEY, "seed"],
            ["ingestion_timestamp", *_TIEBREAK_COLUMNS],
        )
    )
    slots = explode(sequence(slot_number("gap_start"), slot_number("gap_end") - 1))
    missing_slots = gaps.select("city", "seed", slots.alias("slot")).withColumn(
        "instant", slot_start(col("slot"))
    )
    factors = with_default_fill_factor(missing_slots, major_cities, "instant")
    station_factors = salted_join(
        factors, snapshot, ["city", "seed"], _STATIONS_PER_SALT_BUCKET
    )
    row_counts = missing_slots.join(
        snapshot.groupBy("city", "seed").count(), ["city", "seed"]
    )
    return GapReport(
        _write_modelled_readings(station_factors, row_counts, raw),
        gaps.filter("seed IS NULL").drop("seed"),
    )


def build_feed_snapshot(payloads: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the raw rows from each listed network's latest accepted payload.

    Older payloads are decoded only for networks whose newer ones were all rejected.
    """
    recency_cols = ["fetched_at", "payload_id"]
    newest_first = [desc(name) for name in recency_cols]
    fetched = select_networks(payloads.filter(col("fetch_error").isNull()), networks)
    pending = fetched.select("network_id", *recency_cols)
    accepted_dfs = []
    lookback = 1
    while True:
        candidates = materialize(
            get_top_n_per_key(pending, ["network_id"], newest_first, lookback, "place")
        )
        if accepted_dfs and candidates.isEmpty():
            break
        accepted_dfs.append(
            extract(filter_by_keys(payloads, candidates, "payload_id")).filter(
                "accepted"
            )
        )
        unresolved = pending.join(accepted_dfs[-1], "network_id", "left_anti")
        pending = unresolved.join(candidates, "payload_id", "left_anti")
        lookback *= _LOOKBACK_GROWTH_FACTOR
    valid_payloads = reduce(DataFrame.unionByName, accepted_dfs)
    return get_batch_readings(
        valid_payloads, get_max_per_key(valid_payloads, ["network_id"], recency_cols)
    )


def build_history_snapshot(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading with non-null `free_bikes` and `empty_slots`."""
    latest_readings = get_latest_rows(
        _drop_null_counts(readings), STATION_KEY, "ingestion_timestamp"
    )
    return get_max_per_key(latest_readings, STATION_KEY, _TIEBREAK_COLUMNS)


def expand_snapshot(snapshot: DataFrame, grid: TimeGrid) -> DataFrame:
    """Replicate each snapshot row for every `instant` in the grid.

    Rows are first exploded into chunks of about a day and repartitioned, so even a small snapshot
    with a long time range expands in parallel.
    """
    last_index = len(grid) - 1
    chunk_size = max(1, min(DAY // grid.step, 1440))
    chunk_starts = sequence(lit(0).cast("long"), lit(last_index), lit(chunk_size))
    indexes = sequence("chunk", least(col("chunk") + (chunk_size - 1), lit(last_index)))
    instant_micros = unix_micros(lit(_to_utc(grid.start))) + col("index") * to_micros(
        grid.step
    )
    return (
        snapshot.withColumn("chunk", explode(chunk_starts))
        .repartition(
            "chunk", *(name for name in STATION_KEY if name in snapshot.columns)
        )
        .withColumn("index", explode(indexes))
        .select(*snapshot.columns, timestamp_micros(instant_micros).alias("instant"))
    )


def build_modelled_readings(station_factors: DataFrame) -> DataFrame:
    """Build raw rows by applying the fill `factor` to each station's capacity at each `instant`.

    A declared capacity of 0 is treated as missing and falls back to the sum of the counts. Stations
    that still have no capacity keep their original counts.
    """
    observed_capacity = try_add("free_bikes", "empty_slots")
    capacity = coalesce(nullif("slots", lit(0)), observed_capacity)
    clamped_factor = least(greatest("factor", lit(0.0)), lit(1.0))
    bikes = least(floor(capacity * clamped_factor), capacity)
    return station_factors.withColumns(
        {
            "free_bikes": when(capacity > 0, bikes).otherwise(col("free_bikes")),
            "empty_slots": when(capacity > 0, capacity - bikes).otherwise(
                col("empty_slots")
            ),
            "timestamp": format_iso_time("instant"),
            "ingestion_timestamp": col("instant"),
            "date": utc_date("instant"),
        }
    ).select(*RAW_COLUMNS)


def _drop_null_counts(readings: DataFrame) -> DataFrame:
    return readings.filter(
        col("free_bikes").isNotNull() & col("empty_slots").isNotNull()
    )


def _write_modelled_readings(
    station_factors: DataFrame, row_counts: DataFrame, raw: RawFolder
) -> DataFrame:
    """Write the modelled readings in one pass, given their `count` per city and instant."""
    batches = materialize(
        row_counts.select("city", "instant", "count", utc_date("instant")).toDF(
            *_BACKFILLED_BATCHES_SCHEMA.names
        )
    )
    # Upsert the side table first so that modelled rows are never written without being tracked.
    get_backfilled_batches_table(raw).upsert(batches, BATCH_KEY, batches)
    raw.replace_batches(build_modelled_readings(station_factors), batches)
    return build_manifest_from_batches(batches)


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
