"""Poll every listed network on a schedule and write the payloads to the landing directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokelake.functions.times import SLOT_DURATION
from spokelake.sources.feeds import PollResult, poll_networks
from spokelake.sources.transports import Transport
from spokelake.streaming.micro_batches import start_micro_batches


def start_polling(
    spark: SparkSession,
    networks: Callable[[], DataFrame],
    transport: Transport,
    landing: str,
    checkpoint: str,
    every: timedelta | None = SLOT_DURATION,
    on_poll: Callable[[PollResult], object] | None = None,
) -> StreamingQuery:
    """Poll once per interval, or just once if `every` is None.

    `networks` is called before each poll, so edits to the lists apply without a restart. A feed
    only exposes its current state, so polls missed while the job was down are not backfilled.
    `on_poll` receives each poll's result, including failures. A failed poll does not stop the job.
    """

    def poll(_tick: DataFrame, _batch_id: int) -> None:
        result = poll_networks(networks(), transport, landing, datetime.now(UTC))
        if on_poll:
            on_poll(result)

    # This source emits exactly one row per trigger, regardless of the time since the last one.
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return start_micro_batches(ticks, poll, checkpoint, every)
