"""Tests for WARC records and the archive. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadpulse.llm import warc
from roadpulse.llm.archive import read_archive, write_archive
from roadpulse.llm.queries import archive_pages
from tests.builders import frame, write_parquet_file
from tests.llm.texts import add_conflicting_columns
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http"
HTML_WITH_WARC_HEADERS = (
    "<p>é😀\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)
EDGE_CASE_PAGES = [
    (5, "http://a.example/", HTML_WITH_WARC_HEADERS),
    (-3, "http://b.example/ü x\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADERS),
    (7, None, None),
    (8, "", ""),
    (9, "http://c.example/", "long " * 600_000),
    *[(100 + i, "http://hot.example/", "hot") for i in range(30)],
    (100, "http://hot.example/", "hot"),
    (None, "http://hot.example/", "hot"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length:  {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    record(b"software: test\r\n", "WARC-Type: warcinfo"),
    record(
        b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n\x89\xfe\r\n\r\n",
        "WARC-Record-ID: <a>",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    record(b"\x89\xfe\r\n\r\n", "WARC-Type: resource"),
    record(b"GET / HTTP/1.0", "WARC-Type: request", HTTP_CONTENT_TYPE_HEADER),
    record(b"", "WARC-Type: revisit", "WARC-Refers-To: <a>"),
    record(b"", "WARC-Type: revisit", "WARC-Refers-To: <elsewhere>"),
]


def test_lowest_page_id_per_payload_becomes_response_record(large_spark, tmp_path):
    write_parquet_file(tmp_path / "pages.parquet", PAGES_SCHEMA, EDGE_CASE_PAGES)
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        min_id = min(
            other_id
            for other_id, _, text in EDGE_CASE_PAGES
            if other_id is not None and (text or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id in (min_id, None) else ("revisit", min_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    actual = rows(archive_pages(large_spark, tmp_path))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages = add_conflicting_columns(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:4]),
        "payload",
        "address",
        "digest",
        "record",
    )
    record_types = warc.pages_to_records(pages, min_revisit_bytes=1).select(
        warc.field(col("record"), "WARC-Type")
    )
    assert rows(record_types) == [("response",)] * 3 + [("revisit",)]


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[:2]))
    )
    write_archive(warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    archive_df = read_archive(spark, f"{tmp_path}/archive")
    assert rows(archive_df, "record") == sorted(
        zip(THIRD_PARTY_RECORDS + THIRD_PARTY_RECORDS[:2])
    )
    payloads = dict(rows(archive_df, "record", "payload"))
    assert (payloads[THIRD_PARTY_RECORDS[4]], payloads[THIRD_PARTY_RECORDS[5]]) == (
        b"\x89\xfe\r\n\r\n",
        None,
    )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 3

    warc.write_warc_files(archive_df, f"{tmp_path}/out")
    assert rows(warc.read_warc_files(spark, f"{tmp_path}/out")) == rows(
        archive_df, "record"
    )

    corrupt_payloads = pq.read_table(tmp_path / "archive/payloads").set_column(
        1, "payload", pa.array([b"other"] * 3)
    )
    pq.write_to_dataset(corrupt_payloads, tmp_path / "damaged/payloads")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "archive/headers"), tmp_path / "damaged/headers"
    )
    with pytest.raises(Exception, match="no sound payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (
            record(b"new", f"WARC-Payload-Digest: sha1:{digest(b'old')}"),
            "stated digest",
        ),
        (record(b"cut short")[:-6], "not whole"),
        (None, "not whole"),
    ],
)
def test_rejects_corrupt_record(spark, tmp_path, damaged, complaint):
    with pytest.raises(Exception, match=complaint):
        write_archive(
            frame(spark, "record binary", [(damaged,)]), f"{tmp_path}/archive"
        )
