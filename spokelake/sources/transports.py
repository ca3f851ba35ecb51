"""Transports for the feed service: live HTTP requests, or replay of recorded responses."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by
from pyspark.sql.pandas.types import to_arrow_schema

from spokelake.functions.times import SLOT_DURATION, slot_number
from spokelake.operators.rows import filter_by_keys
from spokelake.schemas import REPLIES_SCHEMA
from spokelake.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Transport(Protocol):
    """Sends a DataFrame of requests, making a single attempt at each."""

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return a `REPLIES_SCHEMA` row per (`request_id`, `network_id`). `attempt` starts at 1."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses. An attempt that was not recorded yields a connection error."""

    replies: DataFrame

    def requests(self) -> DataFrame:
        """Return each `request_id` with its first attempt's `network_id` and half-hour `slot`."""
        return self.replies.groupBy("request_id").agg(
            min_by("network_id", "attempt").alias("network_id"),
            slot_number(min_by("replied_at", "attempt")).alias("slot"),
        )

    def polls(self, networks: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
        """Yield each recorded half-hour slot in order, followed by one trailing empty slot.

        Each item is the slot's start time and `networks` joined to each network's latest
        `request_id` in that slot, or null if it has none.
        """
        slot_requests = self.requests().groupBy("slot", "network_id")
        slot_requests = materialize(
            slot_requests.agg(F.max("request_id").alias("request_id"))
        )
        slots = sorted(
            slot for (slot,) in slot_requests.select("slot").distinct().collect()
        )
        for slot in [*slots, *(last_slot + 1 for last_slot in slots[-1:])]:
            current_requests = slot_requests.where(col("slot") == slot).drop("slot")
            slot_start = datetime.fromtimestamp(0, UTC) + slot * SLOT_DURATION
            yield slot_start, networks.join(current_requests, "network_id", "left")

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        recorded = self.replies.where(col("attempt") == attempt).drop(
            "attempt", "network_id"
        )
        return (
            requests.join(
                filter_by_keys(recorded, requests, "request_id"), "request_id", "left"
            )
            .fillna("connection_error", "outcome")
            .withColumn("attempt", lit(attempt))
            .select(*REPLIES_SCHEMA.names)
        )


class HttpResponse(NamedTuple):
    """The result of one HTTP request."""

    outcome: str
    http_status: int | None = None
    body: str | None = None


def http_get(url: str, timeout_s: float) -> HttpResponse:
    """Request a JSON document, reporting any failure as an outcome instead of raising it."""
    request = urllib.request.Request(
        url, headers={"Accept": "application/json", "User-Agent": "spokelake"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            body = response.read().decode("utf-8-sig", errors="replace")
            # Responses from a file: URL, such as a local mirror, have no status code.
            return HttpResponse("response", response.status or 200, body)
    except urllib.error.HTTPError as error:
        return HttpResponse("response", error.code)
    except OSError as error:
        cause = getattr(error, "reason", error)
        return HttpResponse(
            "timeout" if isinstance(cause, TimeoutError) else "connection_error"
        )
    except http.client.HTTPException:
        return HttpResponse("protocol_error")


@dataclass(frozen=True)
class HttpTransport:
    """Fetches `<base_url>/networks/<network_id>` on the executors, `connections` at a time.

    A request without a network ID fetches the network directory, `<base_url>/networks`. Retries
    use exponential backoff, starting at `first_wait_s` and doubling up to `max_wait_s`.
    """

    base_url: str
    connections: int = 8
    timeout_s: float = 10
    first_wait_s: float = 2
    max_wait_s: float = 10
    get: Callable[[str, float], HttpResponse] = http_get

    def url(self, network_id: str | None) -> str:
        networks_url = f"{self.base_url.rstrip('/')}/networks"
        return (
            networks_url
            if network_id is None
            else f"{networks_url}/{quote(network_id, safe='')}"
        )

    def wait_s(self, attempt: int) -> float:
        return (
            0
            if attempt == 1
            else min(self.first_wait_s * 2 ** (attempt - 2), self.max_wait_s)
        )

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        arrow_schema = to_arrow_schema(REPLIES_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                time.sleep(self.wait_s(attempt))
                for request in batch.to_pylist():
                    response = self.get(self.url(request["network_id"]), self.timeout_s)
                    metadata = {"attempt": attempt, "replied_at": datetime.now(UTC)}
                    row = request | metadata | response._asdict()
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

        return requests.repartition(self.connections).mapInArrow(
            fetch_partition, REPLIES_SCHEMA
        )
