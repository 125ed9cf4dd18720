"""Row-level operations on speed events: serialization, TSV export, bounding box filtering and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    element_at,
    format_string,
    greatest,
    is_valid_utf8,
    lit,
    raise_error,
    struct,
    substring,
    unix_millis,
    when,
)

from roadpulse.functions import wire
from roadpulse.functions.clock import timestamp_literal
from roadpulse.functions.geo import Box
from roadpulse.functions.text import print_double
from roadpulse.schemas import EVENT_FIELDS

# Deduplication key: events that match on these columns are copies of the same reading.
EVENT_KEY = ("mid", "tmc_code", "ts_ms")


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the event fields with a serialized binary ``payload``."""
    return events.withColumn("payload", wire.pack_event(*map(col, EVENT_FIELDS))).drop(
        *EVENT_FIELDS
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields decoded from ``payload``. Corrupt messages get null fields and a ``reason``."""
    is_valid = col("reason").isNull()
    return _unpack_messages(messages).withColumns(
        {name: when(is_valid, col(name)) for name in EVENT_FIELDS}
    )


def decode_events(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``payload`` with its event fields. Corrupt messages are dropped, or fail the job if ``strict``."""
    is_valid = col("reason").isNull()
    if strict:
        error_message = format_string(
            "message %d is corrupt: %s", "message_id", "reason"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return _unpack_messages(messages).filter(is_valid).drop("payload", "reason")


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Return the corrupt messages with their original columns and rejection ``reason``."""
    return _unpack_messages(messages).filter("reason IS NOT NULL").drop(*EVENT_FIELDS)


def events_to_tsv(events: DataFrame) -> DataFrame:
    """Format each event as a tab-separated ``line``, without quoting or escaping."""
    doubles = [print_double(col(name)) for name in ("lon", "lat", "speed")]
    return events.select(
        concat_ws("\t", "mid", "ts_ms", *doubles, "tmc_code").alias("line")
    )


def filter_bbox(df: DataFrame, bbox: str) -> DataFrame:
    """Keep rows inside the bounding box ``"lat,lon;lat,lon"``. Raise ValueError if the box is invalid."""
    return df.filter(Box.parse(bbox).contains(col("lat"), col("lon")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate on :data:`EVENT_KEY`, keeping the smallest ``(speed, lat, lon)`` and adding ``n_copies``."""
    deduplicated = events.groupBy(*EVENT_KEY).agg(
        F.min(struct("speed", "lat", "lon")).alias("survivor"),
        count("*").alias("n_copies"),
    )
    return deduplicated.select(*EVENT_KEY, "survivor.*", "n_copies")


def _unpack_messages(messages: DataFrame) -> DataFrame:
    mid = substring("payload", col("wire.mid_start") + 1, col("wire.mid_length")).cast(
        "string"
    )
    framing_error = col("wire.framing_fault")
    unpacked = messages.withColumn("wire", wire.unpack_event(col("payload"))).select(
        "*",
        when(framing_error == 0, mid).alias("mid"),
        *[f"wire.{name}" for name in EVENT_FIELDS[1:]],
    )
    ts_bounds_ms = [
        unix_millis(timestamp_literal(time))
        for time in ("0001-01-01", "9999-12-31 23:59:59.999")
    ]
    reason = (
        when(col("payload").isNull(), "no payload")
        .when(
            framing_error > 0,
            element_at(lit(list(wire.FRAMING_ERRORS)), framing_error.cast("int")),
        )
        .when(~is_valid_utf8("mid"), "invalid UTF-8")
        .when(
            greatest(F.abs("lon"), F.abs("lat"), F.abs("speed")) >= float("inf"),
            "double not finite",
        )
        .when(~col("ts_ms").between(*ts_bounds_ms), "time outside the years 1 to 9999")
    )
    return unpacked.withColumn("reason", reason).drop("wire")
