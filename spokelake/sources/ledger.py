"""The ledger of payloads ingested into a raw table, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokelake.functions.times import utc_date
from spokelake.operators.rows import filter_by_keys
from spokelake.schemas import BATCH_KEY, DATE, LONG, STRING, TIMESTAMP, schema
from spokelake.scratch import materialize
from spokelake.sources.raw_folder import RawFolder

# `city` is null unless the payload contained stations.
_LEDGER_SCHEMA = schema(
    payload_id=LONG, ingestion_timestamp=TIMESTAMP, city=STRING, date=DATE
)


class IngestionLedger:
    """Tracks which payloads have been ingested.

    Stored inside the raw table's directory, so neither can be moved or lost without the other.
    """

    def __init__(self, raw: RawFolder) -> None:
        self._raw = raw
        self._entries = raw.side_table("ledger", _LEDGER_SCHEMA)

    def unseen(self, payloads: DataFrame) -> DataFrame:
        """Return the payloads not yet in the ledger. The lookup does not read `body`."""
        if not self._entries.stored_values():
            return payloads
        payload_keys = payloads.select(
            "payload_id",
            col("fetched_at").alias("ingestion_timestamp"),
            utc_date("fetched_at").alias("date"),
        )
        new_keys = payload_keys.join(
            self._entries.read_partitions(payload_keys),
            payload_keys.columns,
            "left_anti",
        )
        return filter_by_keys(payloads, materialize(new_keys), "payload_id")

    def not_superseded(self, batches: DataFrame) -> DataFrame:
        """Return the batches that are new or have a higher `payload_id` than the recorded one."""
        if not self._entries.stored_values():
            return batches
        entries_by_batch = self._entries.read_partitions(batches).groupBy(*BATCH_KEY)
        return (
            batches.join(
                entries_by_batch.agg(F.max("payload_id").alias("stored_id")),
                list(BATCH_KEY),
                "left",
            )
            .filter(col("stored_id").isNull() | (col("payload_id") > col("stored_id")))
            .drop("stored_id")
        )

    def record(self, extracted_df: DataFrame) -> None:
        """Mark payloads as ingested. This never creates the raw table's directory."""
        if self._raw.stored_values():
            city = when(col("has_readings"), col("city"))
            self._entries.append(
                extracted_df.withColumn("city", city).select(*_LEDGER_SCHEMA.names)
            )
