"""Streaming queries. Each runs a real stream over a stored table to completion and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from roadpulse.analytics.profiles import compute_hourly_means
from roadpulse.operators.events import decode_events
from roadpulse.schemas import EVENTS
from roadpulse.session import scratch_folder
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.event_log import read_event_log
from roadpulse.sources.exports import read_bulk_files
from roadpulse.sources.files import Folder, read_files
from roadpulse.streaming import alerts, tables, views
from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.catch_up import FETCH_BYTES, CatchUpJob
from roadpulse.streaming.deliveries import deliver
from roadpulse.streaming.runner import Run, append_to_files, run_backlog, await_streams

# Arrival timestamps at which the replays below stop and restart their stream.
LOG_STOPS = ("2025-03-17 08:10", "2025-03-17 16:30", "2025-03-18 08:10")
EVENT_STOPS = ("2025-03-19 08:10", "2025-03-19 16:30", "2025-03-20 08:10")


def aggregate_resume_after_stops(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = LOG_STOPS
) -> DataFrame:
    """Compute the log's window means across restarts. Open windows keep their state; closed ones drop late events."""
    work_dir = scratch_folder(spark, "resume")
    for _ in deliver(
        DataFolder(spark, data_dir).read("event_log"), stops, f"{work_dir}/log"
    ):
        means = views.window_means(
            decode_events(read_event_log(spark, f"{work_dir}/log", streaming=True))
        )
        await_streams(
            [append_to_files(means, f"{work_dir}/means", Run(f"{work_dir}/checkpoint"))]
        )
    return spark.read.schema(means.schema).parquet(f"{work_dir}/means")


def stream_bulk_documents(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = LOG_STOPS
) -> DataFrame:
    """Run the aggregation job across restarts and return its bulk-load documents, each with its delivery number."""
    work_dir = scratch_folder(spark, "live-bulk")
    job = AggregateJob(
        f"{work_dir}/log",
        f"{work_dir}/index",
        f"{work_dir}/corrupt",
        bulk=f"{work_dir}/bulk",
    )
    delivery_exprs = []
    for delivery_index in deliver(
        DataFolder(spark, data_dir).read("event_log"), stops, job.log
    ):
        await_streams(job.start(spark, Run(f"{work_dir}/checkpoint")))
        delivery_exprs.append(
            when(
                col("folder").isin(Folder(spark, job.bulk).names()), delivery_index + 1
            )
        )
    return (
        read_bulk_files(spark, job.bulk)
        .withColumn("delivery_no", coalesce(*delivery_exprs))
        .drop("folder")
    )


def catch_up_log_in_fetches(
    spark: SparkSession, data_dir: str, fetch_bytes: int = FETCH_BYTES
) -> DataFrame:
    """Read the log in bounded fetches, restarting after the first without data loss, and return the closed windows."""
    log_path = DataFolder(spark, data_dir).path("event_log")
    job = CatchUpJob(
        log_path, scratch_folder(spark, "catch-up"), fetch_bytes=fetch_bytes
    )
    job.run(spark, max_fetches=1)
    job.run(spark)
    return job.windows(spark).read().drop("window_date")


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed per location over a fifteen-minute window that slides every five minutes."""
    return run_backlog(
        views.sliding_means(
            _read_event_stream(spark, data_dir), minutes=15, slide_minutes=5
        ),
        "sliding",
    )


def stream_tile_speeds(spark: SparkSession, data_dir: str, chars: int = 6) -> DataFrame:
    """Roll up five-minute location means into fifteen-minute tiles for a live map."""
    return run_backlog(
        views.tile_speeds(_read_event_stream(spark, data_dir), chars, minutes=15),
        "live-tiles",
    )


def stream_versus_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each streaming window mean with the historical baseline for its location and hour of day."""
    baseline = compute_hourly_means(DataFolder(spark, data_dir).measured_series())
    return run_backlog(
        views.versus_typical(_read_event_stream(spark, data_dir), baseline),
        "versus-typical",
    )


def stream_slow_sessions(
    spark: SparkSession, data_dir: str, gap_s: int = 300
) -> DataFrame:
    """Sessionize slow traffic per location and emit each session as soon as it closes."""
    return run_backlog(
        alerts.slow_sessions(_read_event_stream(spark, data_dir), gap_s),
        "slow-sessions",
    )


def stream_sudden_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a location's mean speed halves from one window to the next."""
    return run_backlog(
        alerts.sudden_drops(_read_event_stream(spark, data_dir)), "sudden-drops"
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, silence_s: int = 600
) -> DataFrame:
    """Emit an alert when a previously active location sends no events for more than ``silence_s`` seconds."""
    return run_backlog(
        alerts.silences(_read_event_stream(spark, data_dir), silence_s), "silences"
    )


def stream_slowdown_spread(
    spark: SparkSession, data_dir: str, within_s: int = 120
) -> DataFrame:
    """Join slow readings to those shortly afterwards elsewhere on the same roadway to track congestion spread."""
    return run_backlog(
        alerts.slowdown_spread(_read_event_stream(spark, data_dir), within_s),
        "slowdown-spread",
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event key, removing events resent by unchanged polls."""
    work_dir = scratch_folder(spark, "distinct-events")
    await_streams(
        [
            tables.keep_distinct_events(
                _read_event_stream(spark, data_dir),
                f"{work_dir}/table",
                Run(f"{work_dir}/checkpoint"),
            )
        ]
    )
    return tables.distinct_events_table(spark, f"{work_dir}/table").read()


def stream_latest_speed(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = EVENT_STOPS
) -> DataFrame:
    """Upsert each location's latest reading into a current-conditions table after each delivery."""
    work_dir = scratch_folder(spark, "latest-speed")
    for _ in deliver(DataFolder(spark, data_dir).events(), stops, f"{work_dir}/inbox"):
        events = read_files(spark, f"{work_dir}/inbox", EVENTS, streaming=True)
        await_streams(
            [
                tables.keep_latest_speeds(
                    events, f"{work_dir}/table", Run(f"{work_dir}/checkpoint")
                )
            ]
        )
    return (
        tables.latest_speed_table(spark, f"{work_dir}/table")
        .read()
        .drop("arrived_at", "event_id", "code_bucket")
    )


def stream_corrected_windows(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = EVENT_STOPS
) -> DataFrame:
    """Publish window means immediately and apply late events as updates instead of dropping them."""
    work_dir = scratch_folder(spark, "corrected-windows")
    for _ in deliver(DataFolder(spark, data_dir).events(), stops, f"{work_dir}/inbox"):
        events = read_files(spark, f"{work_dir}/inbox", EVENTS, streaming=True)
        await_streams(
            [
                tables.keep_corrected_windows(
                    events, f"{work_dir}/table", Run(f"{work_dir}/checkpoint")
                )
            ]
        )
    return (
        tables.corrected_windows_table(spark, f"{work_dir}/table")
        .read()
        .drop("hour_no")
    )


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream("speed_events")
