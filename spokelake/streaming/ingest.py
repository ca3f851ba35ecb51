"""Streaming ingestion of landed payloads into the raw table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokelake.ingestion.quarantine import Quarantine
from spokelake.plans.ingest import ingest_payloads
from spokelake.sources.raw_folder import RawFolder
from spokelake.streaming.micro_batches import start_micro_batches


def start_ingestion(
    payloads: DataFrame,
    checkpoint: str,
    networks: DataFrame,
    raw: RawFolder,
    quarantine: Quarantine,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a stream of payloads into a raw table that batch jobs can also read and write.

    Late payloads are accepted. Duplicate or already superseded payloads have no effect.
    """
    return start_micro_batches(
        payloads,
        lambda batch_df, _: ingest_payloads(batch_df, networks, raw, quarantine),
        checkpoint,
        every,
    )
