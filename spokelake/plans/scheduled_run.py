"""The scheduled end-to-end run: poll, ingest, refresh the warehouse and run data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from spokelake.ingestion.quarantine import Quarantine
from spokelake.plans.ingest import ingest_payloads
from spokelake.plans.warehouse import Warehouse
from spokelake.quality.not_null import CheckReport
from spokelake.sources.feeds import poll_networks
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.transports import Transport


class ServiceUnreachable(Exception):
    """Raised when every request in a poll fails."""


@dataclass(frozen=True)
class RunReport:
    """A run's manifest of rows written per date and city, and its check results."""

    manifest: DataFrame
    checks: CheckReport


def poll_and_publish(
    transport: Transport,
    landing_location: str,
    polled_at: datetime,
    networks: DataFrame,
    raw: RawFolder,
    quarantine: Quarantine,
    warehouse: Warehouse,
) -> RunReport:
    """Poll the feeds into the landing table, then ingest only those payloads and publish.

    If every request fails, the failures are written to the landing table and nothing else changes.
    """
    poll = poll_networks(networks, transport, landing_location, polled_at)
    if poll.failed:
        raise ServiceUnreachable(
            f"No feed could be fetched at {polled_at:%Y-%m-%d %H:%M}"
        )
    return ingest_and_publish(poll.payloads, networks, raw, quarantine, warehouse)


def ingest_and_publish(
    payloads: DataFrame,
    networks: DataFrame,
    raw: RawFolder,
    quarantine: Quarantine,
    warehouse: Warehouse,
) -> RunReport:
    """Ingest new payloads into the raw table and refresh the marts for the dates that changed.

    A failing stage raises, so later stages are skipped and the published marts remain in place.
    """
    manifest = ingest_payloads(payloads, networks, raw, quarantine)
    return RunReport(manifest, warehouse.refresh(raw))
