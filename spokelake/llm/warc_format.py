"""Helpers for the WARC 1.1 record format (ISO 28500) and for reading and writing WARC files.

A record is split into its `head` (the WARC header and any HTTP header) and its `payload`.
Concatenating the head, the payload and `RECORD_END` reproduces the record byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    translate,
)

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 8 << 20


def sha1_to_base32(sha1_hex: Column | str) -> Column:
    """Convert a hexadecimal SHA-1 digest to uppercase base32."""
    chunks = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def build_header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header ending in a blank line, omitting null fields and escaping line breaks."""
    lines = [
        concat(lit(f"{name}: "), _escape_line_breaks(value))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def extract_header_field(head: Column | str, name: str) -> Column:
    """Return the value of a WARC field in a record's head, or null if it is missing or empty."""
    text = (col(head) if isinstance(head, str) else head).cast("string")
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*)"
    return nullif(
        regexp_extract(substring_index(text, "\r\n\r\n", 1), pattern, 1), lit("")
    )


def write_warc_files(records: DataFrame, location: str, compress: bool = True) -> None:
    """Write the complete records in `record` to a new directory, one WARC file per partition.

    Spark names the files, and compresses each as a whole rather than record by record.
    """
    unterminated = substring("record", 1, octet_length("record") - len(RECORD_END))
    records.select(unterminated.cast("string")).write.text(
        location,
        compression="gzip" if compress else "none",
        lineSep=RECORD_END.decode(),
    )


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, `position`, `head` and `payload`.

    `position` is the record's index within its file. A task holds one raw file in memory and
    decompresses it incrementally. A corrupt file fails the job with its path, because skipping
    the rest of the file would silently drop records.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _iter_record_batches(path, content.as_buffer())

    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInArrow(
        parse_files, "file string, position long, head binary, payload binary"
    )


def _escape_line_breaks(value: Column) -> Column:
    cr_escaped = replace(value.cast("string"), lit("\r"), lit("%0D"))
    return replace(cr_escaped, lit("\n"), lit("%0A"))


def _iter_record_batches(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.open(stream)
    rows, batch_bytes = [], 0
    for position, (head, payload) in enumerate(_iter_records(path, stream)):
        rows.append(
            {"file": path, "position": position, "head": head, "payload": payload}
        )
        batch_bytes += len(head) + len(payload)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_records(
    path: str, stream: io.BufferedIOBase
) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError(f"{path} has a record without a sound WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path} has a record that is cut off or of the wrong length"
            )
        http_header = b""
        if re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header):
            http_header = b"".join(block.partition(b"\r\n\r\n")[:2])
        yield header + http_header, block[len(http_header) :]
