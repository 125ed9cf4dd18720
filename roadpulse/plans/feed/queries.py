"""Queries that ingest raw feed snapshots and monitor feed health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.analytics.feeds import (
    compute_bbox_coverage,
    compute_poll_health,
    compute_staleness,
    find_unknown_codes,
)
from roadpulse.functions.clock import MAX_DELAY_S
from roadpulse.functions.text import format_hex
from roadpulse.jobs.log import ingest_until_fault
from roadpulse.operators.documents import to_speed_documents
from roadpulse.operators.events import decode_events, decode_messages
from roadpulse.operators.feed import numbered_readings, valid_readings
from roadpulse.operators.lateness import is_late, with_watermark
from roadpulse.operators.screening import extract_faults, validate_snapshots
from roadpulse.schemas import EVENT_FIELDS, SNAPSHOT_FAULTS
from roadpulse.session import scratch_folder
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.event_log import FolderLog, read_event_log
from roadpulse.sources.files import append_segment, read_files
from roadpulse.sources.snapshots import land_snapshots
from roadpulse.sources.speed_index import index_table
from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.chain import run_feed_to_index
from roadpulse.streaming.deliveries import deliver
from roadpulse.streaming.ingest import IngestJob
from roadpulse.streaming.runner import Run, await_streams

# Fetch timestamps at which the ordered ingest is stopped and restarted.
POLL_STOPS = ("2025-03-21 16:30", "2025-03-22 08:10")


def ingest_feed_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots through the ingest job and return the decoded log with each message's hex payload."""
    work_dir = scratch_folder(spark, "ingest")
    job = _build_ingest_job(DataFolder(spark, data_dir), work_dir)
    await_streams(job.start(spark, Run(f"{work_dir}/checkpoint")))
    messages = decode_messages(read_event_log(spark, job.log))
    return messages.select(
        *EVENT_FIELDS, format_hex(col("payload")).alias("payload_hex")
    )


def ingest_in_poll_order(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = POLL_STOPS
) -> DataFrame:
    """Ingest across restarts and return the log numbered in arrival order, flagging events that are late on replay."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "ordered-ingest")
    job = IngestJob(
        f"{work_dir}/landing",
        data.path("tmc_catalog"),
        f"{work_dir}/log",
        quarantine=f"{work_dir}/faults",
    )
    for _ in deliver(data.snapshots(), stops, job.snapshots, time="fetched_at"):
        await_streams(job.start(spark, Run(f"{work_dir}/checkpoint")))
    events = decode_events(read_event_log(spark, job.log), strict=True)
    events = with_watermark(
        events, "message_id", MAX_DELAY_S, FolderLog(job.log).arrival_cuts(spark)
    )
    position = (col("log_offset") + 1).alias("log_position")
    return events.select(
        position, "mid", "ts_ms", "speed", "tmc_code", is_late().alias("is_late")
    )


def feed_to_index_live(
    spark: SparkSession, data_dir: str, minutes: int = 3
) -> DataFrame:
    """Stream the snapshots through ingest, the log and aggregation, and return the closed windows' documents."""
    work_dir = scratch_folder(spark, "feed-to-index")
    ingest_job = _build_ingest_job(DataFolder(spark, data_dir), work_dir)
    aggregate_job = AggregateJob(
        ingest_job.log, f"{work_dir}/index", f"{work_dir}/corrupt", minutes
    )
    run_feed_to_index(spark, ingest_job, aggregate_job, Run(f"{work_dir}/checkpoint"))
    return to_speed_documents(index_table(spark, aggregate_job.index).read())


def ingest_stop_at_first_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed up to its first fault and report progress per feed."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "strict-ingest")
    snapshots_path = data.path("flow_snapshots")
    catalog_path = data.path("tmc_catalog")
    return ingest_until_fault(
        spark,
        snapshots_path,
        catalog_path,
        log=f"{work_dir}/log",
        stops=f"{work_dir}/stops",
    )


def list_snapshot_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every fault that would stop strict ingest, and list each with its JSON path and field."""
    data = DataFolder(spark, data_dir)
    quarantine_path = scratch_folder(spark, "snapshot-quarantine")
    append_segment(
        extract_faults(validate_snapshots(data.snapshots(), data.points())),
        quarantine_path,
    )
    return read_files(spark, quarantine_path, SNAPSHOT_FAULTS).select(
        "snapshot_id", "path", "field"
    )


def flatten_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings numbered in document order, without a catalog lookup. Failed casts become nulls."""
    return numbered_readings(DataFolder(spark, data_dir).snapshots())


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed codes that are missing from the catalog and how much data is dropped for each."""
    data = DataFolder(spark, data_dir)
    return find_unknown_codes(valid_readings(data.snapshots()), data.points())


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed polls, empty responses and unchanged responses per feed and day."""
    return compute_poll_health(DataFolder(spark, data_dir).read("flow_snapshots"))


def feed_staleness(
    spark: SparkSession, data_dir: str, max_age_s: int = MAX_DELAY_S
) -> DataFrame:
    """Report feeds whose readings arrive older than the streaming job's watermark delay and risk being dropped."""
    return compute_staleness(
        valid_readings(DataFolder(spark, data_dir).snapshots()), max_age_s
    )


def feed_box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogued locations in each feed's bounding box, and those shared with other feeds."""
    data = DataFolder(spark, data_dir)
    return compute_bbox_coverage(data.read("feed_boxes"), data.points())


def _build_ingest_job(data: DataFolder, work_dir: str) -> IngestJob:
    land_snapshots(data.snapshots(), f"{work_dir}/landing")
    return IngestJob(
        f"{work_dir}/landing",
        data.path("tmc_catalog"),
        f"{work_dir}/log",
        quarantine=f"{work_dir}/faults",
    )
