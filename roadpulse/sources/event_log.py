"""The event log between ingest and aggregation, backed by a Kafka topic or a folder of Parquet segments.

Both backends expose ``message_id, log_partition, log_offset, arrived_at, payload``. The composite key of
``arrived_at`` and ``message_id`` identifies a message and defines arrival order.
"""

import time
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, timestamp_micros, when, xxhash64

from roadpulse.operators.events import decode_messages, encode_events
from roadpulse.operators.ordering import OrderedRows, chunk_count
from roadpulse.schemas import EVENT_FIELDS, MESSAGES
from roadpulse.sources.files import Folder, read_files, spooled, write_once
from roadpulse.sources.journal import Journal

MESSAGE_KEY = ["arrived_at", "message_id"]

_KAFKA_PARTITION_BITS = 16
_OFFSETS_DIR = "_offsets"


@dataclass(frozen=True)
class FolderLog:
    """A single-partition log with exactly-once appends. Each append writes a segment of any number of files.

    An append first reserves its offset range in a journal. Offsets, which are also the message ids, are therefore
    contiguous across segments, and a lost segment shows up as a gap.
    """

    path: str

    def create(self, spark: SparkSession) -> None:
        """Create the folder so that consumers can start before the first append."""
        Folder(spark, self.path).create()

    def read(
        self, spark: SparkSession, streaming: bool, max_files: int | None = None
    ) -> DataFrame:
        """Read the messages from all segments."""
        rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return read_files(
            spark, self.path, MESSAGES, streaming=streaming, **rate_limit_options
        )

    def arrival_cuts(self, spark: SparkSession) -> list[tuple[int, int]] | None:
        """Return the (arrival in epoch microseconds, message id) boundaries that split the log into even chunks.

        Boundaries are derived from offset reservations without scanning messages. Return None if nothing is reserved.
        """
        journal = Journal(Folder(spark, self.path), _OFFSETS_DIR)
        entries = [journal.read(i + 1) for i in range(journal.last_number())]
        if not entries:
            return None
        base_offsets = [entry["first"] for entry in entries]
        n_messages = sum(entry["n_messages"] for entry in entries)
        n_chunks = chunk_count(spark, n_messages)
        boundary_offsets = [
            n_messages * chunk // n_chunks for chunk in range(1, n_chunks)
        ]
        return [
            (entries[bisect_right(base_offsets, offset) - 1]["arrived_us"], offset)
            for offset in boundary_offsets
        ]

    def append(
        self, events: DataFrame, order: Sequence[Column], segment: str | None
    ) -> None:
        """Assign offsets in ``order`` and append the events as one segment, unless ``segment`` already exists."""
        folder = Folder(events.sparkSession, self.path)
        segment_name = f"segment-{segment or uuid.uuid4().hex}"
        folder.create()
        if folder.has(segment_name) or not (n_events := events.count()):
            return
        reserved = _reserve_offsets(
            Journal(folder, _OFFSETS_DIR), segment_name, n_events
        )
        ordered = OrderedRows(events, [], order, n_rows=n_events)
        with_ids = ordered.rows.select(
            *EVENT_FIELDS,
            (ordered.earlier_count() + reserved["first"]).alias("message_id"),
        )
        messages = encode_events(with_ids).select(
            "message_id",
            lit(0).cast("bigint").alias("log_partition"),
            col("message_id").alias("log_offset"),
            timestamp_micros(lit(reserved["arrived_us"])).alias("arrived_at"),
            "payload",
        )
        write_once(folder, segment_name, messages.write.parquet)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic of unkeyed messages. Requires Spark's Kafka connector, whose writes are at-least-once."""

    brokers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are created by the brokers or their administrators."""

    def read(
        self, spark: SparkSession, streaming: bool, max_files: int | None = None
    ) -> DataFrame:
        """Read the topic from the earliest offset, unless the options specify another starting offset."""
        if max_files:
            raise ValueError(
                "a topic has no files; pace it with maxOffsetsPerTrigger in its address"
            )
        reader = (spark.readStream if streaming else spark.read).format("kafka")
        records = reader.options(
            **self._options(subscribe=self.topic, startingOffsets="earliest")
        ).load()
        return self.as_messages(records)

    def append(
        self, events: DataFrame, order: Sequence[Column], segment: str | None
    ) -> None:
        """Publish events sorted by ``order`` within each task. ``segment`` is ignored, so retries create duplicates."""
        records = encode_events(events.sortWithinPartitions(*order)).select(
            col("payload").alias("value")
        )
        records.write.format("kafka").options(**self._options(topic=self.topic)).save()

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka connector records to the log's message schema."""
        return records.select(
            (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            col("partition").cast("bigint").alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def open_log(address: str) -> FolderLog | KafkaLog:
    """Open the log at a path or at ``kafka://host:port[,host:port]/topic[?connector options]``."""
    url = urlsplit(str(address))
    if url.scheme != "kafka":
        return FolderLog(str(address))
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(
            f"a Kafka log is written as kafka://brokers/topic, not {address!r}"
        )
    return KafkaLog(url.netloc, topic, dict(parse_qsl(url.query)))


def write_event_log(
    events: DataFrame,
    address: str,
    segment: str | None = None,
    order: Sequence[Column] | None = None,
) -> None:
    """Append one message per event. For a folder log, writing a named ``segment`` is idempotent.

    Messages are sorted by ``order`` (non-null integer expressions), or by event time by default, regardless of the
    physical layout of ``events``. The input is scanned more than once, so it should be materialized.
    """
    open_log(address).append(
        events, order or [col("ts_ms"), xxhash64(*EVENT_FIELDS)], segment
    )


def read_event_log(
    spark: SparkSession,
    address: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read messages from the earliest offset. ``max_files`` limits files per micro-batch for a folder log."""
    return open_log(address).read(spark, streaming, max_files)


@contextmanager
def sorted_messages(messages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Decode ``messages`` once and yield (valid events, corrupt messages), readable only within the context."""
    is_event = col("reason").isNull()
    split_columns = {"is_event": is_event, "payload": when(~is_event, col("payload"))}
    with spooled(
        decode_messages(messages).withColumns(split_columns), "is_event"
    ) as decoded:
        events = decoded.filter("is_event")
        corrupt = decoded.filter("NOT is_event")
        yield events.drop("is_event", "payload", "reason"), corrupt.drop(
            "is_event", *EVENT_FIELDS
        )


def _reserve_offsets(journal: Journal, segment: str, n_messages: int) -> dict:
    """Reserve the next offset range with a non-decreasing arrival time. Retrying the latest reservation reuses it."""
    while True:
        seq_num = journal.last_number()
        latest = (
            journal.read(seq_num)
            if seq_num
            else {"segment": None, "first": 0, "n_messages": 0, "arrived_us": 0}
        )
        if (latest["segment"], latest["n_messages"]) == (segment, n_messages):
            return latest
        reserved = {
            "segment": segment,
            "first": latest["first"] + latest["n_messages"],
            "n_messages": n_messages,
            "arrived_us": max(time.time_ns() // 1000, latest["arrived_us"]),
        }
        if journal.try_add(seq_num + 1, reserved):
            return reserved
