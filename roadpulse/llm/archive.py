"""A content-addressed web archive: each payload is stored once, and every record can be rebuilt byte for byte.

An archive is a directory with two Parquet tables. ``payloads`` holds ``address, payload``, where the address is the
payload's SHA-256. ``headers`` holds each record's exact header bytes with the address of its payload. It is
written last, so its presence marks the archive as complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    raise_error,
    regexp_extract,
    upper,
    when,
    xxhash64,
)

from roadpulse.llm.warc import BLANK_LINE, base32_sha1, field, sha256, split_records
from roadpulse.operators.layout import prepare_lookup_table, with_columns_evaluated_once
from roadpulse.session import checkpointed, configure, staged

_HEADER_SCHEMA = "header binary, address binary, is_inline boolean"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write WARC records to a new archive. Duplicate records are preserved; null records fail the job.

    Digests are verified first: a payload must match the base-32 SHA-1 declared in its header, and payloads sharing
    an address must also have the same length and SHA-1. Only payloads that occur more than once are shuffled.
    """
    configure(records_df.sparkSession)
    parsed_df = with_columns_evaluated_once(
        split_records(records_df), address=sha256(col("payload"))
    )
    headers_df = staged(_extract_record_metadata(parsed_df), "record-headers")
    duplicate_addresses_df = prepare_lookup_table(
        _find_duplicate_addresses(headers_df), max_elements=32
    )
    payloads_df = parsed_df.filter(_is_inline()).select("address", "payload")
    unique_df = payloads_df.join(duplicate_addresses_df, "address", "left_anti")
    deduplicated_df = payloads_df.join(
        duplicate_addresses_df, "address", "left_semi"
    ).dropDuplicates(["address"])
    unique_df.union(deduplicated_df).write.parquet(
        f"{path}/payloads", compression="zstd"
    )
    _resolve_revisits(headers_df).write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``record, header, payload`` for every stored record. A missing or corrupt payload fails the job.

    A revisit record gets the payload of the record it refers to, or null if that record is not in the archive.
    """
    headers_df = configure(spark).read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads_df = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    valid_df = payloads_df.filter(sha256(col("payload")) == col("address"))
    # Both sides are plain scans, so adaptive query execution can split a skewed join key across tasks.
    joined_df = headers_df.join(valid_df.hint("merge"), "address", "left")
    is_missing = col("address").isNotNull() & col("payload").isNull()
    error_message = concat(
        lit("the archive has no sound payload at address "), F.hex("address")
    )
    payload = when(is_missing, raise_error(error_message)).otherwise(col("payload"))
    block = when(col("is_inline"), payload).otherwise(lit(b""))
    record = concat("header", block, lit(BLANK_LINE.encode()))
    return joined_df.select(record.alias("record"), "header", payload.alias("payload"))


def _is_inline() -> Column:
    return ~field(col("header"), "WARC-Type").eqNullSafe("revisit") | (
        length("payload") > 0
    )


def _extract_record_metadata(parsed_df: DataFrame) -> DataFrame:
    header = col("header")
    parsed_df = with_columns_evaluated_once(
        parsed_df, is_inline=_is_inline(), sha1=base32_sha1(col("payload"))
    )
    declared_sha1 = upper(
        regexp_extract(field(header, "WARC-Payload-Digest"), r"(?i)^sha1:(\w{32})$", 1)
    )
    is_corrupt = (
        col("is_inline") & (declared_sha1 != "") & (declared_sha1 != col("sha1"))
    )
    record_id = field(header, "WARC-Record-ID")
    error_message = concat_ws(
        " ", lit("a payload does not have its stated digest in record"), record_id
    )
    return parsed_df.select(
        "header",
        "address",
        "is_inline",
        record_id.alias("record_id"),
        field(header, "WARC-Refers-To").alias("refers_to"),
        when(is_corrupt, raise_error(error_message))
        .otherwise(xxhash64("sha1", length("payload")))
        .alias("check"),
    )


def _find_duplicate_addresses(headers_df: DataFrame) -> DataFrame:
    by_address = headers_df.filter("is_inline").groupBy("address")
    n_records = when(F.min("check") == F.max("check"), count("*"))
    counts_df = by_address.agg(
        n_records.otherwise(raise_error(lit("two payloads have one address"))).alias(
            "n"
        )
    )
    return counts_df.filter("n > 1").select("address")


def _resolve_revisits(headers_df: DataFrame) -> DataFrame:
    inline_df = headers_df.filter("is_inline")
    revisits_df = headers_df.filter("NOT is_inline").drop("address")
    targets_df = inline_df.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("address").alias("address")
    )
    resolved_df = revisits_df.join(checkpointed(targets_df), "refers_to", "left")
    return inline_df.unionByName(resolved_df).select("header", "address", "is_inline")
