"""Streaming alerts over readings that arrive in ingestion-time order.

Each job keeps one state row per station across micro-batches and prepends it to the station's new
readings. The sequence operators then run in the JVM, without collecting a station's rows in a
single task. A reading that is not newer than its station's state row is dropped as late.
Each job logs the number of late readings per micro-batch and passes it to its `on_late` callback.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokelake.activity.timeline import (
    COUNT_COLUMNS,
    POLL_TIME_COLUMN,
    deduplicate_poll_readings,
)
from spokelake.concurrency import run_concurrently
from spokelake.functions.availability import service_state
from spokelake.functions.times import floor_div, to_micros, micros_between, utc_date
from spokelake.operators.sequences import runs, with_next_row
from spokelake.schemas import BOOLEAN, DATE, STATION_KEY, STRING, TIMESTAMP, schema
from spokelake.scratch import materialize
from spokelake.sources.partitioned_table import PartitionedTable
from spokelake.streaming.micro_batches import MicroBatchState, start_micro_batches

log = logging.getLogger(__name__)

# Number of periods aggregated into one row per station. Each is as long as the silence threshold.
_PERIODS_PER_BLOCK = 12


class StatusAlerts:
    """Emits an alert when a station becomes empty, becomes full, goes offline or recovers."""

    _ALERTS = schema(
        city=STRING,
        station_id=STRING,
        changed_at=TIMESTAMP,
        old_state=STRING,
        new_state=STRING,
        old_since=TIMESTAMP,
        date=DATE,
    )
    _STATE = schema(
        city=STRING,
        station_id=STRING,
        state=STRING,
        since=TIMESTAMP,
        last_seen=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._table = PartitionedTable(spark, location, self._ALERTS, ["date"])

    def read(self) -> DataFrame:
        return self._table.read().drop("date")

    def start(
        self,
        readings: DataFrame,
        checkpoint: str,
        every: timedelta | None = None,
        on_late: Callable[[int], object] | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings. A station's first reading emits no alert."""
        state = MicroBatchState(self._spark, f"{checkpoint}/stations", self._STATE)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            state_runs = materialize(
                _build_state_runs(batch_df, state.before(batch_id))
            )
            current_runs = state_runs.filter(col("next_at").isNull())
            alerts = materialize(_get_state_transitions(state_runs))
            run_concurrently(
                self._spark,
                [
                    lambda: self._table.upsert(alerts, [*STATION_KEY, "changed_at"]),
                    lambda: state.save(batch_id, current_runs),
                    lambda: _report_late_rows(
                        batch_df, state.before(batch_id), on_late
                    ),
                ],
            )

        projected = readings.select(*STATION_KEY, POLL_TIME_COLUMN, *COUNT_COLUMNS)
        return start_micro_batches(projected, process_batch, checkpoint, every)


class SilenceAlerts:
    """Emits an alert when a station is missing from its feed for longer than `silence_threshold`.

    Silence is measured against the latest ingestion time of any station, not wall-clock time. An
    alert opens as soon as the threshold is exceeded, and `back_at` is set when the station returns.
    """

    _ALERTS = schema(
        city=STRING,
        station_id=STRING,
        last_seen=TIMESTAMP,
        back_at=TIMESTAMP,
        date=DATE,
    )
    _STATE = schema(
        city=STRING, station_id=STRING, last_seen=TIMESTAMP, overdue=BOOLEAN
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        silence_threshold: timedelta = timedelta(hours=2),
    ) -> None:
        self._spark = spark
        self._table = PartitionedTable(spark, location, self._ALERTS, ["date"])
        self._patience = silence_threshold

    def read(self) -> DataFrame:
        return self._table.read().drop("date")

    def start(
        self,
        readings: DataFrame,
        checkpoint: str,
        every: timedelta | None = None,
        on_late: Callable[[int], object] | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of raw readings.

        Every row counts as a heartbeat, regardless of its bike and dock counts.
        """
        state = MicroBatchState(self._spark, f"{checkpoint}/stations", self._STATE)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            gaps = self._pauses(batch_df, state.before(batch_id))
            is_open = col("back_at").isNull()
            updates = gaps.filter(col("overdue") & ~(is_open & col("was_overdue")))
            alerts = updates.withColumn("date", utc_date("last_seen"))
            run_concurrently(
                self._spark,
                [
                    lambda: self._table.upsert(alerts, [*STATION_KEY, "last_seen"]),
                    lambda: state.save(batch_id, gaps.filter(is_open)),
                    lambda: _report_late_rows(
                        batch_df, state.before(batch_id), on_late
                    ),
                ],
            )

        projected = readings.select(*STATION_KEY, POLL_TIME_COLUMN)
        return start_micro_batches(projected, process_batch, checkpoint, every)

    def _pauses(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the closed gaps that exceed the threshold, plus each station's open gap."""
        back_at = col("back_at")
        max_gap_micros = to_micros(self._patience)
        new_sessions = _filter_new_polls(
            _sessionize_polls(batch_df, max_gap_micros), state_df
        ).select(
            *STATION_KEY,
            "since",
            col(POLL_TIME_COLUMN).alias("last_seen"),
            lit(False).alias("overdue"),
        )
        previous_sessions = state_df.withColumn("since", col("last_seen"))
        sessions = previous_sessions.unionByName(new_sessions).withColumnRenamed(
            "overdue", "was_overdue"
        )
        gaps = materialize(
            with_next_row(materialize(sessions), STATION_KEY, "last_seen", ["since"])
            .withColumn("back_at", col("next.since"))
            .filter(
                back_at.isNull()
                | (micros_between("last_seen", back_at) > max_gap_micros)
            )
            .drop("next", "since")
        )
        latest_micros = gaps.agg(F.max(unix_micros("last_seen"))).first()[0]
        silence_micros = lit(latest_micros).cast("long") - unix_micros("last_seen")
        return gaps.withColumn(
            "overdue", back_at.isNotNull() | (silence_micros > max_gap_micros)
        )


def _report_late_rows(
    batch_df: DataFrame, state_df: DataFrame, on_late: Callable[[int], object] | None
) -> None:
    latest_micros = state_df.agg(F.max(unix_micros("last_seen"))).first()[0]
    candidates = batch_df.filter(
        col(POLL_TIME_COLUMN) <= timestamp_micros(lit(latest_micros).cast("long"))
    )
    late_count = (
        candidates.join(state_df, list(STATION_KEY))
        .filter(col(POLL_TIME_COLUMN) <= col("last_seen"))
        .count()
    )
    if late_count:
        log.warning(
            "Left out %d readings that were not newer than their station's last",
            late_count,
        )
    if on_late:
        on_late(late_count)


def _sessionize_polls(batch_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Group each station's polls into sessions with no gap longer than `max_gap_micros`.

    Each session has its last poll time, and its first poll time as `since`. A longer gap cannot fit
    within a period of that length, so only the first and last poll of each period are kept.
    """
    period = floor_div(unix_micros(POLL_TIME_COLUMN), max(max_gap_micros, 1))
    period_times = [
        when(col("place") == n, col(POLL_TIME_COLUMN))
        for n in range(_PERIODS_PER_BLOCK)
    ]
    first_polls = col("firsts")
    last_polls = col("lasts")

    def is_session_boundary(index: Column) -> Column:
        gap_micros = micros_between(get(last_polls, index - 1), get(first_polls, index))
        return coalesce(gap_micros > max_gap_micros, lit(True))

    session_starts = F.filter(first_polls, lambda _, index: is_session_boundary(index))
    session_ends = F.filter(last_polls, lambda _, index: is_session_boundary(index + 1))
    return (
        batch_df.withColumn("place", pmod(period, lit(_PERIODS_PER_BLOCK)))
        .groupBy(*STATION_KEY, (period - col("place")).alias("block"))
        .agg(
            array(*map(F.min, period_times)).alias("firsts"),
            array(*map(F.max, period_times)).alias("lasts"),
        )
        .withColumns(
            {"firsts": array_compact(first_polls), "lasts": array_compact(last_polls)}
        )
        .select(
            *STATION_KEY,
            inline(arrays_zip(session_starts, session_ends)).alias(
                "since", POLL_TIME_COLUMN
            ),
        )
    )


def _filter_new_polls(polls: DataFrame, state_df: DataFrame) -> DataFrame:
    last_seen = col("last_seen")
    joined = polls.join(
        state_df.select(*STATION_KEY, last_seen), list(STATION_KEY), "left"
    )
    return joined.filter(last_seen.isNull() | (col(POLL_TIME_COLUMN) > last_seen)).drop(
        "last_seen"
    )


def _build_state_runs(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each station's runs of the same service state, starting with its saved run."""
    new_states = _filter_new_polls(
        deduplicate_poll_readings(batch_df), state_df
    ).select(*STATION_KEY, service_state().alias("state"), POLL_TIME_COLUMN)
    saved_run_bounds = explode(array_distinct(array("since", "last_seen")))
    saved_states = state_df.select(
        *STATION_KEY, "state", saved_run_bounds.alias(POLL_TIME_COLUMN)
    )
    return runs(
        new_states.unionByName(saved_states), STATION_KEY, POLL_TIME_COLUMN, ["state"]
    ).withColumnsRenamed({"first_at": "since", "last_at": "last_seen"})


def _get_state_transitions(state_runs: DataFrame) -> DataFrame:
    closed_runs = with_next_row(state_runs, STATION_KEY, "since", ["state"]).filter(
        col("next").isNotNull()
    )
    return closed_runs.select(
        *STATION_KEY,
        col("next.since").alias("changed_at"),
        col("state").alias("old_state"),
        col("next.state").alias("new_state"),
        col("since").alias("old_since"),
        utc_date("next.since").alias("date"),
    )
