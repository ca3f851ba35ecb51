"""Test the WARC archive with byte-exact round trips. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokelake.llm.warc_archive import PAGE_ID_FIELD, WarcArchive
from spokelake.llm.warc_format import (
    extract_header_field,
    read_warc_files,
    write_warc_files,
)
from tests.builders import MONDAY, collect_rows, table
from tests.llm.corpora import with_colliding_columns

PAGES = [
    (1, "https://a.example/", "<p>same é</p>"),
    (9, "https://b.example/\r\nWARC-Type: forged", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (2, "https://c.example/", None),
    (3, "https://c.example/", ""),
    (4, "https://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    *[(5, "https://e.example/", "long " * 400_000)] * 2,
]


def write_archive(spark, path, pages, **write_options):
    archive = WarcArchive(spark, str(path))
    pages_df = with_colliding_columns(
        table(spark, "page_id long, url string, html string", pages)
    )
    archive.write_pages(pages_df, MONDAY, **write_options)
    return archive


def collect_references(archive):
    id_cols = (
        extract_header_field(header_col, PAGE_ID_FIELD).cast("long")
        for header_col in ("head", "original_head")
    )
    return collect_rows(
        archive.read().select(*id_cols, extract_header_field("head", "WARC-Type"))
    )


def test_deduplicates_payloads_and_revisits_reference_largest_page_id(spark, tmp_path):
    archive = write_archive(spark, tmp_path / "archive", PAGES)
    assert collect_references(archive) == [
        (None, 9, "revisit"),
        (1, 9, "revisit"),
        (2, 3, "revisit"),
        (3, None, "response"),
        (4, None, "response"),
        (5, None, "response"),
        (5, 5, "revisit"),
        (9, None, "response"),
    ]
    assert archive.payloads().count() == 3
    payloads = sorted((html or "").encode() for *_, html in PAGES)
    digests = [
        f"sha1:{base64.b32encode(hashlib.sha1(p).digest()).decode()}" for p in payloads
    ]
    digests_df = archive.read().select(
        "payload", extract_header_field("head", "WARC-Payload-Digest")
    )
    assert collect_rows(digests_df) == list(zip(payloads, digests))


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    archive = write_archive(spark, tmp_path / "archive", PAGES[:5], min_revisit_bytes=1)
    assert [
        page_id
        for page_id, _, warc_type in collect_references(archive)
        if warc_type == "response"
    ] == [2, 3, 9]


@pytest.mark.parametrize("compress", [True, False])
def test_export_and_reimport_preserves_record_bytes(spark, tmp_path, compress):
    source_archive = write_archive(spark, tmp_path / "first", PAGES)
    write_warc_files(source_archive.read(), str(tmp_path / "files"), compress)
    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\nContent-Length: 3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "files" / "other.warc.gz").write_bytes(
        gzip.compress(external_record) * 2
    )

    target_archive = WarcArchive(spark, str(tmp_path / "second"))
    target_archive.write_records(read_warc_files(spark, str(tmp_path / "files")))
    expected = [
        *collect_rows(source_archive.read(), "record", "payload"),
        *[(external_record, b"\xff\x00\xfe")] * 2,
    ]
    assert Counter(collect_rows(target_archive.read(), "record", "payload")) == Counter(
        expected
    )


def test_detects_corrupt_payloads_and_truncated_files(spark, tmp_path):
    archive = write_archive(spark, tmp_path / "archive", PAGES[:1])
    # Deliberately write a corrupt payload and a truncated WARC file.
    corrupt_payloads = (
        archive.payloads().toArrow().set_column(1, "payload", pa.array([b"altered"]))
    )
    pq.write_table(
        corrupt_payloads, tmp_path / "archive" / "payloads" / "altered.parquet"
    )
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 30\r\n\r\ncut off"
    )
    with pytest.raises(Exception, match="damaged payload"):
        archive.read().collect()
    with pytest.raises(Exception, match="cut.warc has a record that is cut off"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_archive_has_no_records(spark, tmp_path):
    assert collect_references(write_archive(spark, tmp_path / "archive", [])) == []
