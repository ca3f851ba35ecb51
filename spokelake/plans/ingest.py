"""Ingestion job that loads landed payloads into the raw table and quarantines invalid ones."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, inline, transform, when

from spokelake.concurrency import run_concurrently
from spokelake.functions.times import utc_date
from spokelake.ingestion.networks import select_networks
from spokelake.ingestion.payloads import decode_payloads
from spokelake.ingestion.quarantine import Quarantine, body_if_rejected
from spokelake.ingestion.stations import to_reading_struct
from spokelake.operators.rows import get_max_per_key
from spokelake.schemas import BATCH_KEY, RAW_COLUMNS
from spokelake.scratch import drop_materialized, materialize
from spokelake.sources.ledger import IngestionLedger
from spokelake.sources.raw_folder import RawFolder, build_manifest_from_batches


def ingest_payloads(
    payloads: DataFrame, networks: DataFrame, raw: RawFolder, quarantine: Quarantine
) -> DataFrame:
    """Write station readings from the listed networks' valid payloads and quarantine invalid ones.

    Previously ingested payloads are not decoded again. A new batch overwrites an existing one with
    the same city and fetch time, unless that one came from a payload with a higher id. Returns the
    number of rows written per date and city. The raw table is not created if there are no stations.
    """
    ledger = IngestionLedger(raw)
    extracted = extract(ledger.unseen(select_networks(payloads, networks)))
    batches = materialize(ledger.not_superseded(get_latest_batches(extracted)))
    run_concurrently(
        raw.spark,
        [
            lambda: raw.replace_batches(
                get_batch_readings(extracted, batches), batches
            ),
            lambda: quarantine.keep_rejects(extracted),
        ],
    )
    ledger.record(extracted)
    drop_materialized(extracted)
    return build_manifest_from_batches(batches)


def extract(payloads: DataFrame) -> DataFrame:
    """Decode payloads once and materialize the result, with `readings` for each valid payload."""
    derived_columns = {
        "body": body_if_rejected(),
        "readings": when(col("accepted"), _stations_to_readings()),
        "city": col("network.location.city"),
        "ingestion_timestamp": col("fetched_at"),
        "date": utc_date("fetched_at"),
        "rows_written": array_size("network.stations"),
        "has_readings": col("accepted") & (array_size("network.stations") > 0),
    }
    return materialize(
        decode_payloads(payloads).withColumns(derived_columns).drop("network")
    )


def get_latest_batches(extracted: DataFrame) -> DataFrame:
    """Return the latest non-empty payload's `payload_id` and `rows_written` per city and fetch time."""
    with_readings = extracted.filter("has_readings")
    return get_max_per_key(
        with_readings, ["date", *BATCH_KEY], ["payload_id", "rows_written"]
    )


def get_batch_readings(extracted: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the raw rows of the payloads in `batches`. Networks that share a city are combined."""
    batch_payloads = extracted.join(batches, "payload_id", "left_semi")
    return batch_payloads.select("*", inline("readings")).select(*RAW_COLUMNS)


@cache
def _stations_to_readings() -> Column:
    return transform(
        "network.stations.fields", lambda station: to_reading_struct(station)
    )
