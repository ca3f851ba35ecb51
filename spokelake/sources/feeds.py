"""Fetch feed documents into a payload table, recording failed fetches as rows too."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    row_number,
    unix_seconds,
    when,
    xxhash64,
)

from spokelake.schemas import PAYLOADS_SCHEMA
from spokelake.scratch import materialize
from spokelake.sources.transports import Transport

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3

# Retryable outcomes. An HTTP error is a response from the server and is not retried.
_TRANSIENT_FAILURES = ("timeout", "connection_error")

# A poll's payload ids start at its epoch second times this value, so later polls have higher ids.
# Within a poll, ids are interleaved across hash buckets to avoid a global sort.
_IDS_PER_POLL = 1_000_000_000
_NUM_FETCH_BUCKETS = 1024


@dataclass(frozen=True)
class PollResult:
    """The result of one poll. `failed` is true if there were requests and none succeeded."""

    polled_at: datetime
    results: DataFrame
    failed: bool

    @property
    def payloads(self) -> DataFrame:
        return self.results.select(*PAYLOADS_SCHEMA.names)


def fetch(
    requests: DataFrame, transport: Transport, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per (`request_id`, `network_id`) with either its `body` or its `fetch_error`.

    Each attempt retries only the transient failures from the previous one. Its responses are
    materialized immediately, so executor loss or a second action never repeats a completed attempt.
    `attempts` is the number of attempts made and `fetched_at` is the time of the last response.
    """
    completed_dfs = []
    for attempt in range(1, max_attempts + 1):
        responses = materialize(
            transport.send(requests.select("request_id", "network_id"), attempt)
        )
        should_retry = col("outcome").isin(*_TRANSIENT_FAILURES) & lit(
            attempt < max_attempts
        )
        completed_dfs.append(responses.filter(~should_retry))
        requests = responses.filter(should_retry)
        if requests.isEmpty():
            break

    status = when(col("outcome") == "response", col("http_status"))
    error = coalesce(concat(lit("http_"), status.cast("string")), "outcome")
    return reduce(DataFrame.unionByName, completed_dfs).select(
        "request_id",
        "network_id",
        col("attempt").cast("long").alias("attempts"),
        col("replied_at").alias("fetched_at"),
        when(status < 400, col("body")).alias("body"),
        when(status < 400, None).otherwise(error).alias("fetch_error"),
    )


def to_payloads(fetched_df: DataFrame, requested_at: datetime) -> DataFrame:
    """Add a `payload_id` to fetch results and default a null `fetched_at` to `requested_at`.

    The id is the `request_id`. Results without one, at most one per network, get a generated id.
    """
    bucket = pmod(xxhash64("network_id"), lit(_NUM_FETCH_BUCKETS))
    offset = (
        row_number().over(Window.partitionBy(bucket).orderBy("network_id"))
        * _NUM_FETCH_BUCKETS
        + bucket
    )
    generated_id = unix_seconds(lit(requested_at)) * _IDS_PER_POLL + offset
    generated_id_df = fetched_df.filter(col("request_id").isNull()).withColumn(
        "payload_id", generated_id
    )
    request_id_df = fetched_df.dropna(subset="request_id").withColumn(
        "payload_id", col("request_id")
    )
    fetched_at = coalesce("fetched_at", lit(requested_at))
    return request_id_df.unionByName(generated_id_df).withColumn(
        "fetched_at", fetched_at
    )


def land_payloads(payloads: DataFrame, location: str) -> None:
    """Append payloads to the landing table at `location`."""
    payloads.select(*PAYLOADS_SCHEMA.names).hint("rebalance").write.mode(
        "append"
    ).parquet(location)


def poll_networks(
    networks: DataFrame, transport: Transport, location: str, polled_at: datetime
) -> PollResult:
    """Fetch each distinct `network_id` once and append the payloads to the table at `location`.

    `networks` may include a `request_id` column for transports that use it as a lookup key.
    """
    if "request_id" not in networks.columns:
        networks = networks.withColumn("request_id", lit(None).cast("long"))
    fetched_df = fetch(
        networks.select("request_id", "network_id").distinct(), transport
    )
    results = to_payloads(fetched_df, polled_at)
    land_payloads(results, location)
    num_polled, num_failed = fetched_df.agg(count("*"), count("fetch_error")).first()
    poll = PollResult(polled_at, results, failed=0 < num_polled == num_failed)
    level = (
        logging.ERROR
        if poll.failed
        else logging.WARNING if num_failed else logging.INFO
    )
    log.log(level, "Polled %d feeds; %d failed", num_polled, num_failed)
    return poll


def fetch_catalog(
    spark: SparkSession, transport: Transport, catalog_id: int
) -> DataFrame:
    """Fetch the service's list of networks as a single row of a catalog table."""
    request = spark.range(1).select(
        lit(catalog_id).cast("long").alias("request_id"),
        lit(None).cast("string").alias("network_id"),
    )
    return fetch(request, transport).select(
        col("request_id").alias("catalog_id"), "fetched_at", "body"
    )
