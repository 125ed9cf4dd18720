"""Queries that populate, repair, compact, search and export the speed index."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.audits import audit_location_quality, reconcile_series
from roadpulse.jobs.index import (
    backfill_index,
    compact_index,
    import_documents,
    repair_index,
    replay_log,
)
from roadpulse.operators.documents import (
    SAMPLE_KEY,
    parse_documents,
    to_speed_documents,
)
from roadpulse.operators.windows import window_avg_speed
from roadpulse.session import scratch_folder
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.exports import read_bulk_files, write_bulk_files
from roadpulse.sources.speed_index import index_table, read_speed_index
from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.runner import Run, await_streams


def aggregate_log_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the aggregation job and return the documents of the closed windows."""
    work_dir = scratch_folder(spark, "aggregate")
    job = AggregateJob(
        DataFolder(spark, data_dir).path("event_log"),
        f"{work_dir}/index",
        f"{work_dir}/corrupt",
    )
    await_streams(job.start(spark, Run(f"{work_dir}/checkpoint")))
    return to_speed_documents(index_table(spark, job.index).read())


def replay_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index in batch, dropping the same late events as an event-by-event streaming run."""
    index_path = scratch_folder(spark, "replayed-index")
    replay_log(spark, DataFolder(spark, data_dir).path("event_log"), index_path)
    return to_speed_documents(read_speed_index(spark, index_path))


def backfill_index_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the index directly from archived snapshots, overwriting the date partitions they cover."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "backfill")
    index_path = f"{work_dir}/index"
    backfill_index(
        spark,
        data.path("flow_snapshots"),
        data.path("tmc_catalog"),
        index_path,
        f"{work_dir}/faults",
    )
    return to_speed_documents(read_speed_index(spark, index_path), "index_date")


def upsert_index_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all windows from the log into the stored index, and return it with each document's outcome."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "repair")
    index_path = f"{work_dir}/index"
    import_documents(
        spark,
        data.path("speed_docs"),
        index_path,
        f"{work_dir}/unreadable",
        drop_replays=True,
    )
    repair_index(spark, data.path("event_log"), index_path, f"{work_dir}/corrupt")
    return read_speed_index(spark, index_path).select(
        *SAMPLE_KEY, "lat", "lon", "speed", "outcome"
    )


def compact_and_downsample_index(
    spark: SparkSession, data_dir: str, hourly_until: str = "2025-03-10"
) -> DataFrame:
    """Deduplicate replayed documents in the stored index and downsample old windows to hourly."""
    work_dir = scratch_folder(spark, "compact")
    index_path = f"{work_dir}/index"
    import_documents(
        spark,
        DataFolder(spark, data_dir).path("speed_docs"),
        index_path,
        f"{work_dir}/unreadable",
    )
    compact_index(spark, index_path, hourly_until)
    return read_speed_index(spark, index_path).select(
        *SAMPLE_KEY, "span_minutes", "n_samples", "speed", "lat", "lon"
    )


def export_bulk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the window means as bulk-load files for a search index, and return their contents."""
    output_dir = scratch_folder(spark, "bulk-export")
    write_bulk_files(window_avg_speed(DataFolder(spark, data_dir).events()), output_dir)
    return read_bulk_files(spark, output_dir).drop("folder")


def search_index_by_date(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-08",
    end: str = "2025-03-10 08:00",
) -> DataFrame:
    """Return the stored documents in an inclusive time range, with location and time parsed into typed columns."""
    return DataFolder(spark, data_dir).documents(start, end)


def reconcile_index_with_log(
    spark: SparkSession, data_dir: str, tolerance: float = 1.000001
) -> DataFrame:
    """Reconcile the index against the log to find missing, unexpected and mismatched documents."""
    data = DataFolder(spark, data_dir)
    return reconcile_series(data.series(), data.logged_events(), tolerance)


def location_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's malformed, conflicting, negative and stuck-value documents, and its last-seen time."""
    return audit_location_quality(
        parse_documents(DataFolder(spark, data_dir).raw_documents())
    )
