"""Batch queries on speed events and the binary event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from roadpulse.analytics.audits import audit_log, measure_duplicate_impact
from roadpulse.analytics.summaries import (
    coverage_sketches,
    estimate_distinct_coverage,
    find_heavy_hitters,
    estimate_percentiles,
)
from roadpulse.functions.text import format_hex
from roadpulse.jobs.log import archive_log, read_archive
from roadpulse.operators import events, lateness, windows
from roadpulse.schemas import EVENT_FIELDS
from roadpulse.session import scratch_folder
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.exports import write_events_tsv
from roadpulse.sources.summary_tables import coverage_table


def window_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed per road location and five-minute window."""
    return windows.window_avg_speed(DataFolder(spark, data_dir).events())


def multi_size_windows(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (3, 7, 15, 60)
) -> DataFrame:
    """Compute the speed series for several window sizes at once, including one that does not divide an hour."""
    return windows.multi_size_windows(DataFolder(spark, data_dir).events(), sizes)


def filter_events_by_box(
    spark: SparkSession, data_dir: str, bbox: str = "46.35212,-0.82437;34.5,18.0"
) -> DataFrame:
    """Filter events to a bounding box given as a string."""
    return events.filter_bbox(DataFolder(spark, data_dir).events(), bbox).select(
        "event_id", *EVENT_FIELDS
    )


def drop_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that arrived before their window closed, each with the watermark at arrival."""
    on_time_events = lateness.drop_late_events(DataFolder(spark, data_dir).events())
    return on_time_events.select(
        "event_id", "tmc_code", "ts_ms", "speed", "watermark_ms"
    )


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays_s: Sequence[int] = (0, 30, 60, 120, 300, 900, 3600),
) -> DataFrame:
    """Count the events and windows that would be lost at each watermark delay."""
    return lateness.delay_tradeoff(DataFolder(spark, data_dir).events(), delays_s)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by roadway, code and timestamp, removing those resent by unchanged polls."""
    return events.dedup_events(DataFolder(spark, data_dir).events())


def duplicate_effect_on_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how enabling deduplication would change the published window means."""
    return measure_duplicate_impact(DataFolder(spark, data_dir).events())


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event to the binary message format that log consumers expect."""
    messages = events.encode_events(DataFolder(spark, data_dir).events())
    payload = col("payload")
    return messages.select(
        "event_id",
        format_hex(payload).alias("payload_hex"),
        length(payload).alias("n_bytes"),
    )


def export_events_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as TSV files and return the formatted lines."""
    events_df = DataFolder(spark, data_dir).events()
    write_events_tsv(events_df, scratch_folder(spark, "events-tsv"))
    # The files are not read back because a roadway ID may contain a newline.
    return events.events_to_tsv(events_df)


def decode_log_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log into an archive partitioned by event date, quarantine corrupt messages, and return both."""
    work_dir = scratch_folder(spark, "log-archive")
    archive_path = f"{work_dir}/archive"
    quarantine_path = f"{work_dir}/corrupt"
    archive_log(
        spark,
        DataFolder(spark, data_dir).path("event_log"),
        archive_path,
        quarantine_path,
    )
    return read_archive(spark, archive_path, quarantine_path)


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, corrupt messages and duplicate payloads per log partition."""
    return audit_log(DataFolder(spark, data_dir).read("event_log"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of each location's raw speeds."""
    return estimate_percentiles(DataFolder(spark, data_dir).events(), (15, 50, 85))


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, chars: int = 3
) -> DataFrame:
    """Estimate distinct locations, roadways and event keys per region, daily and overall, from stored sketches."""
    sketch_table = coverage_table(spark, scratch_folder(spark, "coverage-sketches"))
    sketch_table.replace_partitions(
        coverage_sketches(DataFolder(spark, data_dir).events(), chars)
    )
    return estimate_distinct_coverage(sketch_table.read())


def approx_heavy_locations(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find hot keys: location codes that dominate the event volume and would overload a single worker."""
    return find_heavy_hitters(DataFolder(spark, data_dir).events(), one_in)
