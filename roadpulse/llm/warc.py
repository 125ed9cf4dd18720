"""Build and parse WARC 1.1 records, and read and write WARC files for use with other tools.

A records DataFrame has one binary column, ``record``, holding each record's exact bytes through its trailing blank line.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from roadpulse.operators.layout import prepare_lookup_table, with_columns_evaluated_once

BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's conv() uses a different base32 alphabet from the standard one in RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 8 << 20


def pages_to_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC ``record`` per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response
    record, and the rest get revisit records that reference it and have no payload. Null html becomes an empty payload
    and a null url becomes ``about:blank``. Rows with a null id, or the same id as the response, are also responses.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha256(payload).alias("address")
    )
    by_hash = pages.filter(length("payload") >= min_revisit_bytes).groupBy("address")
    canonical_ids = (
        by_hash.agg(F.min("page_id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    pages = pages.join(
        prepare_lookup_table(canonical_ids, max_elements=32), "address", "left"
    )
    pages = with_columns_evaluated_once(pages, digest=base32_sha1(col("payload")))

    is_revisit = coalesce(col("page_id") != col("first_id"), lit(False))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": _sanitize_url(coalesce(col("url"), lit("about:blank"))),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        _header("WARC/1.1", warc_fields), http_header, body, lit(BLANK_LINE.encode())
    )
    return pages.select(record.alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``header`` (all bytes before the payload, including any HTTP header) and ``payload``.

    Fails the job if a record's length does not match its declared Content-Length.
    """
    record, sep_len = col("record"), len(BLANK_LINE)
    df = with_columns_evaluated_once(
        records.select(record.alias("given")), record=col("given")
    )
    df = with_columns_evaluated_once(df, warc_header=_before_blank_line(record, 1))
    expected_len = (
        length("warc_header")
        + field(col("warc_header"), "Content-Length").try_cast("bigint")
        + 2 * sep_len
    )
    is_complete = (length(record) == expected_len) & (
        substring(record, -sep_len, sep_len) == lit(BLANK_LINE.encode())
    )
    is_http = lower(field(col("warc_header"), "Content-Type")).startswith(
        "application/http"
    )
    headers = when(is_http, _before_blank_line(record, 2)).otherwise(col("warc_header"))
    header_len = when(
        is_complete, least(length(headers) + sep_len, length(record) - sep_len)
    )
    df = with_columns_evaluated_once(
        df,
        n_header=header_len.otherwise(raise_error(lit("a WARC record is not whole"))),
    )
    header_len = col("n_header")
    return df.select(
        substring(record, 1, header_len).alias("header"),
        substring(record, header_len + 1, length(record) - header_len - sep_len).alias(
            "payload"
        ),
    )


def field(record: Column, name: str) -> Column:
    """Extract a WARC header field from ``record`` by case-insensitive name, or null if it is missing."""
    header = _before_blank_line(record, 1).cast("string")
    return get(regexp_extract_all(header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)"), 1), 0)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`pages_to_records`, or null if there is none."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def sha256(payload: Column) -> Column:
    """Return the payload's SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the payload's base32-encoded SHA-1 digest, as used in WARC headers."""
    hex_digest = sha1(payload)
    groups = [
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*groups), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory, using whole-file compression."""
    # The text writer passes bytes through unchanged and appends the separator to each record.
    line = substring("record", 1, length("record") - len(BLANK_LINE)).cast("string")
    records.select(line).write.text(path, compression=compression, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path``. A task loads each file into memory as stored, up to 2 GB."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("content").mapInArrow(_parse_warc_batches, "record binary")


def _header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit(BLANK_LINE)).cast(
        "binary"
    )


def _record_id(id_column: str) -> Column:
    page_id = coalesce(col(id_column).cast("string"), lit("none"))
    return concat(lit("<urn:page:"), page_id, lit(":"), "digest", lit(">"))


def _sanitize_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _before_blank_line(record: Column, occurrence: int) -> Column:
    return substring_index(record.cast("string"), BLANK_LINE, occurrence).cast("binary")


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in (
        record
        for batch in batches
        for file in batch["content"]
        for record in _parse_warc_records(file.as_py())
    ):
        buffer.append(record)
        n_bytes += len(record)
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})


def _parse_warc_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header = b""
    for line in stream:
        header += line
        if header.endswith(BLANK_LINE.encode()):
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"not a WARC header: {header[:80]!r}")
            block = stream.read(n_bytes := int(length_match[1]) + len(BLANK_LINE))
            if len(block) < n_bytes:
                break
            yield header + block
            header = b""
    if header.strip():
        raise ValueError("a WARC file ends inside a record")
