"""Batch jobs for the event log: strict ingestion and export to a typed archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_millis,
)

from roadpulse.functions.clock import timestamp_literal, utc_date
from roadpulse.operators.feed import POSITION_COLUMNS
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.screening import (
    extract_events,
    extract_faults,
    poll_order,
    validate_snapshots,
)
from roadpulse.schemas import EVENT_FIELDS, MESSAGES
from roadpulse.session import staged
from roadpulse.sources.catalog import load_tmc_catalog
from roadpulse.sources.event_log import (
    MESSAGE_KEY,
    read_event_log,
    sorted_messages,
    write_event_log,
)
from roadpulse.sources.files import append_missing, content_fingerprint
from roadpulse.sources.snapshots import read_flow_payloads
from roadpulse.sources.table import Table

_ARCHIVE_SCHEMA = (
    "message_id bigint, arrived_at timestamp, "
    "mid string, ts_ms bigint, lon double, lat double, speed double, tmc_code bigint, event_date date"
)


def ingest_until_fault(
    spark: SparkSession,
    snapshots: str,
    catalog: str | None,
    log: str,
    stops: str,
    snapshot_format: str = "parquet",
) -> DataFrame:
    """Append each feed's events up to its first fault to the log, and record that fault in ``stops``.

    Feeds are not scanned sequentially: the job finds each feed's minimum fault position and keeps the events
    before it. Returns ``feed_id, stopped_snapshot_id, n_events, last_ts_ms`` for every feed.
    The log segment is named by a fingerprint of its events, so rerunning on the same input is idempotent.
    """
    snapshots_df = read_flow_payloads(spark, snapshots, snapshot_format)
    validated_df = staged(
        validate_snapshots(snapshots_df, load_tmc_catalog(spark, catalog)),
        "screened-snapshots",
    )
    position = struct("fetched_at", "snapshot_id", *POSITION_COLUMNS.values())
    first_faults_df = (
        validated_df.filter("fault IS NOT NULL")
        .groupBy("feed_id")
        .agg(F.min(position).alias("stop"), min_by("fault", position).alias("fault"))
    )
    append_missing(
        extract_faults(
            first_faults_df.select(
                "feed_id", "stop.*", "fault", lit(False).alias("is_event")
            )
        ),
        stops,
    )

    stops_df = prepare_lookup_table(first_faults_df.drop("fault"))
    events_df = extract_events(validated_df).join(stops_df, "feed_id", "left")
    published_df = events_df.filter(col("stop").isNull() | (position < col("stop")))
    write_event_log(
        published_df,
        log,
        f"until-fault-{content_fingerprint(published_df.drop('stop'))}",
        poll_order(),
    )

    progress_df = published_df.groupBy("feed_id").agg(
        count("*").alias("n_events"), F.max("ts_ms").alias("last_ts_ms")
    )
    feeds_df = (
        snapshots_df.select("feed_id")
        .distinct()
        .join(stops_df, "feed_id", "left")
        .join(progress_df, "feed_id", "left")
    )
    stopped_snapshot_id = col("stop.snapshot_id").alias("stopped_snapshot_id")
    return feeds_df.select(
        "feed_id",
        stopped_snapshot_id,
        coalesce("n_events", lit(0)).alias("n_events"),
        "last_ts_ms",
    )


def archive_log(
    spark: SparkSession,
    log: str,
    archive: str,
    quarantine: str,
    since: datetime | str | None = None,
) -> None:
    """Decode unarchived messages, archive valid events by date, and write corrupt messages to ``quarantine``.

    Pass ``since`` for incremental runs to read only the messages that arrived at or after that time.
    """
    events_table, quarantine_table = get_archive_tables(spark, archive, quarantine)
    is_recent = (
        lit(True) if since is None else col("arrived_at") >= timestamp_literal(since)
    )
    processed_df = (
        events_table.read()
        .select(*MESSAGE_KEY)
        .union(quarantine_table.read().select(*MESSAGE_KEY))
        .filter(is_recent)
    )
    new_df = (
        read_event_log(spark, log)
        .filter(is_recent)
        .join(processed_df, MESSAGE_KEY, "left_anti")
    )
    with sorted_messages(new_df) as (valid_df, corrupt_df):
        quarantine_table.append(corrupt_df)
        events_table.append(
            valid_df.withColumn("event_date", utc_date(timestamp_millis("ts_ms")))
        )


def get_archive_tables(
    spark: SparkSession, archive: str, quarantine: str
) -> tuple[Table, Table]:
    """Return the events table and the quarantine table written by :func:`archive_log`."""
    events_table = Table(spark, archive, _ARCHIVE_SCHEMA, partition_by="event_date")
    return events_table, Table(spark, quarantine, f"{MESSAGES}, reason string")


def read_archive(spark: SparkSession, archive: str, quarantine: str) -> DataFrame:
    """Return ``message_id, is_corrupt`` for every archived message, plus the event fields and date if it is valid."""
    events_table, quarantine_table = get_archive_tables(spark, archive, quarantine)
    valid_df = events_table.read().select(
        "message_id", lit(False).alias("is_corrupt"), *EVENT_FIELDS, "event_date"
    )
    corrupt_df = quarantine_table.read().select(
        "message_id", lit(True).alias("is_corrupt")
    )
    return valid_df.unionByName(corrupt_df, allowMissingColumns=True)
