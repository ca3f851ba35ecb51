"""Quarantine table that retains rejected payloads for diagnosis and recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from spokelake.functions.times import utc_date
from spokelake.schemas import DATE, PAYLOADS_SCHEMA, STRING, schema
from spokelake.sources.partitioned_table import PartitionedTable

_QUARANTINE_SCHEMA = StructType(
    [*PAYLOADS_SCHEMA, *schema(reject_reason=STRING, date=DATE)]
)


class Quarantine(PartitionedTable):
    """Rejected payloads with their body and rejection reason, partitioned by fetch date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, _QUARANTINE_SCHEMA, ["date"])

    def keep_rejects(self, payloads: DataFrame) -> None:
        """Upsert the rejected payloads by `payload_id`, so repeated writes are idempotent."""
        rejected = payloads.filter(col("reject_reason").isNotNull())
        self.upsert(rejected.withColumn("date", utc_date("fetched_at")), ["payload_id"])


def body_if_rejected() -> Column:
    """Return the body if rejected, else null. Accepted bodies are not needed after decoding."""
    return when(col("reject_reason").isNotNull(), col("body"))
