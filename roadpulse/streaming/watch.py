"""Run a streaming view, alert or table as an additional consumer of the event log."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.events import decode_events
from roadpulse.sources.event_log import read_event_log
from roadpulse.streaming import alerts, tables, views
from roadpulse.streaming.runner import Run, append_to_files

# Consumers either append rows to a Parquet directory or maintain a table.
APPEND_CONSUMERS = {
    "sliding-means": views.sliding_means,
    "tile-speeds": views.tile_speeds,
    "slow-sessions": alerts.slow_sessions,
    "silences": alerts.silences,
    "sudden-drops": alerts.sudden_drops,
    "slowdown-spread": alerts.slowdown_spread,
}
TABLE_CONSUMERS = {
    "distinct-events": tables.watch_distinct_events,
    "latest-speeds": tables.keep_latest_speeds,
    "corrected-windows": tables.keep_corrected_windows,
}


def start_log_consumer(
    spark: SparkSession, name: str, log_path: str, path: str, run: Run
) -> StreamingQuery:
    """Start the consumer ``name`` with its default thresholds. Corrupt messages are skipped."""
    events = decode_events(read_event_log(spark, log_path, streaming=True))
    events = events.drop("log_partition", "log_offset").withColumnRenamed(
        "message_id", "event_id"
    )
    if name in TABLE_CONSUMERS:
        return TABLE_CONSUMERS[name](events, path, run)
    return append_to_files(APPEND_CONSUMERS[name](events), path, run)
