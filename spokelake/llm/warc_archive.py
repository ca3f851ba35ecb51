"""A content-addressed web archive.

The archive consists of two tables. `payloads` stores each distinct payload once, keyed by its
SHA-256 digest, and `heads` stores the exact header bytes of every record with its payload digest.
Joining the two reconstructs the original records. Header-only queries never scan the payloads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from spokelake.llm.frames import store, to_utf8
from spokelake.llm.warc_format import (
    RECORD_END,
    REVISIT_PROFILE,
    sha1_to_base32,
    build_header_block,
    extract_header_field,
)
from spokelake.operators.joins import skew_join_aggregate, disable_broadcast
from spokelake.scratch import drop_materialized

PAGE_ID_FIELD = "WARC-Page-ID"

_SCHEMAS = {
    "heads": "head binary, digest binary, payload_bytes long",
    "payloads": "digest binary, payload binary",
}


@dataclass(frozen=True)
class WarcArchive:
    """A write-once archive at a Spark-accessible path. Use `write_records` or `write_pages`."""

    spark: SparkSession
    location: str

    def write_records(self, records: DataFrame) -> None:
        """Write existing records from `head` and `payload`, treating a null payload as empty."""
        payload = to_utf8("payload")
        heads = records.select(
            "head", _payload_digest(payload), octet_length(payload).cast("long")
        )
        self._write(heads, records.select(payload.alias("payload")))

    def write_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Write one record for each row of `page_id`, `url` and `html`.

        Among pages with identical payloads of at least `min_revisit_bytes`, the one with the
        largest id becomes a response record and the others become revisits of it. Smaller payloads
        are always responses. Null html is treated as empty, a null id sorts lowest, and a null url
        becomes `about:blank`. Among duplicate rows, one is chosen as the response.
        """
        payload = to_utf8("html")
        captures = store(
            pages.select(
                struct(
                    "page_id",
                    coalesce("url", lit("about:blank")).alias("url"),
                    monotonically_increasing_id().alias("serial"),
                ).alias("page"),
                _payload_digest(payload).alias("digest"),
                sha1(payload).alias("sha1"),
                octet_length(payload).cast("long").alias("size"),
            )
        )
        originals = (
            captures.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        is_revisit = coalesce(col("page.serial") != col("original.serial"), lit(False))
        heads = skew_join_aggregate(captures, originals, ["digest"], "left").select(
            _build_page_header(is_revisit, captured_at),
            when(is_revisit, _payload_digest(lit(b""))).otherwise(col("digest")),
            when(is_revisit, 0).otherwise(col("size")),
        )
        self._write(heads, pages.select(payload.alias("payload")))
        drop_materialized(captures)

    def heads(self) -> DataFrame:
        """Return each record's `head`, with the `digest` and `payload_bytes` of its payload."""
        return self._table("heads")

    def payloads(self) -> DataFrame:
        """Return each distinct non-empty `payload` with its `digest`."""
        return self._table("payloads")

    def read(self) -> DataFrame:
        """Reconstruct every original `record`, with its `head` and its full `payload`.

        For a revisit, `payload` and `original_head` come from the referenced record; both are null
        if that record is not in the archive. Reading a payload that is missing or does not match
        its digest fails the job.
        """
        heads = self.heads()
        is_revisit = extract_header_field("head", "WARC-Type").eqNullSafe("revisit")
        is_revisit = (col("payload_bytes") == 0) & is_revisit
        non_revisits = heads.filter(~is_revisit)
        originals = non_revisits.groupBy(
            extract_header_field("head", "WARC-Record-ID").alias("target")
        ).agg(F.max(struct("head", "digest")).alias("original"))
        target_id = extract_header_field("head", "WARC-Refers-To")
        revisit_heads = heads.filter(is_revisit).withColumn("target", target_id)
        revisits = (
            skew_join_aggregate(
                revisit_heads, originals.dropna(subset="target"), ["target"], "left"
            )
            .withColumn("digest", col("original.digest"))
            .withColumn("original_head", col("original.head"))
            .drop("target", "original")
        )
        resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)

        stored_payload = to_utf8("payload")
        error_message = concat(lit("Lost or damaged payload "), F.hex("digest"))
        payload = when(
            _payload_digest(stored_payload) == col("digest"), stored_payload
        ).when(col("digest").isNotNull(), raise_error(error_message))
        record_payload = when(col("payload_bytes") > 0, col("payload")).otherwise(
            lit(b"")
        )
        return (
            resolved.join(disable_broadcast(self.payloads()), "digest", "left")
            .withColumn("payload", payload)
            .withColumn("record", concat("head", record_payload, lit(RECORD_END)))
            .select("record", "head", "payload", "original_head")
        )

    def _write(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Write both tables, payloads first, so that no head references a missing payload."""
        # Deduplicate on the payload bytes, so any remaining duplicate digest is a hash collision.
        deduplicated = payloads.filter(octet_length("payload") > 0).distinct()
        with_digest = deduplicated.select(
            _payload_digest(col("payload")).alias("digest"), "payload"
        )
        with_digest.write.parquet(self._folder("payloads"), compression="zstd")
        if self.payloads().groupBy("digest").count().filter(col("count") > 1).count():
            raise ValueError("Different payloads have the same digest")
        heads = heads.toDF("head", "digest", "payload_bytes")
        heads.write.parquet(self._folder("heads"), compression="zstd")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self._folder(name))

    def _folder(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def _payload_digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _record_id(page_col: str, date: Column, serial: Column) -> Column:
    """Build a name-based UUID. Only revisits need a `serial`, to distinguish duplicate rows."""
    uuid_name = to_json(
        struct(f"{page_col}.page_id", f"{page_col}.url", "sha1", date, serial)
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(uuid_name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original", date, lit(None)),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": date,
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            "page", date, when(is_revisit, col("page.serial"))
        ),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.url"),
        PAGE_ID_FIELD: col("page.page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32("sha1")),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(build_header_block("WARC/1.1", fields), http_header).cast("binary")
