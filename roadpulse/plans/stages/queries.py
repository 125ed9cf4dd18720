"""Queries that run each stage of the two streaming jobs in isolation, for inspecting intermediate results.

Each query is named after the reader, writer or operator whose output it returns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    flatten,
    octet_length,
    sha2,
    size,
    unix_micros,
    unix_millis,
)

from roadpulse.functions.text import format_hex
from roadpulse.operators import catalog, documents, events, feed, tiles, windows
from roadpulse.schemas import EVENT_FIELDS
from roadpulse.session import scratch_folder
from roadpulse.sources import catalog as catalog_source
from roadpulse.sources import event_log, snapshots, speed_index
from roadpulse.sources.data_folder import DataFolder
from roadpulse.streaming.runner import run_backlog

_READING_COLUMNS = ("snapshot_id", "mid", "ts_ms", "speed", "tmc_code")


def read_flow_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest stream's input snapshots, with the size and checksum of each body."""
    stream = snapshots.read_flow_payloads(
        spark, DataFolder(spark, data_dir).path("flow_snapshots"), streaming=True
    )
    with_metadata = stream.withColumns(
        {"n_bytes": octet_length("body"), "sha256": sha2("body", 256)}
    )
    return run_backlog(with_metadata.drop("body"), "payloads")


def parse_flow_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and roadway count of each snapshot."""
    parsed = feed.parse_flow_json(DataFolder(spark, data_dir).snapshots())
    n_roadways = size(flatten(array_compact("RWS.RW")))
    return parsed.select(
        "snapshot_id",
        col("RWS").isNotNull().alias("is_parsed"),
        n_roadways.alias("n_roadways"),
    )


def flatten_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots into rows, each with its position in the five nested arrays and any validation error."""
    flattened = feed.flatten_flow(
        feed.parse_flow_json(DataFolder(spark, data_dir).snapshots())
    )
    return flattened.select(
        "snapshot_id", *feed.POSITION_COLUMNS.values(), "mid", "pc", "speed", "fault"
    )


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with typed columns. ``tmc_code`` is null if the feed's code is not a plain integer."""
    return feed.valid_readings(DataFolder(spark, data_dir).snapshots()).select(
        *_READING_COLUMNS
    )


def load_tmc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each TMC code in the catalog, as used for lookups during ingest."""
    return catalog_source.load_tmc_catalog(
        spark, DataFolder(spark, data_dir).path("tmc_catalog")
    )


def filter_bbox(
    spark: SparkSession, data_dir: str, bbox: str = "55.0,-5.0;36.0,20.0"
) -> DataFrame:
    """Return the catalog locations that an ingest job restricted to a bounding box would cover."""
    return events.filter_bbox(DataFolder(spark, data_dir).points(), bbox)


def filter_known_tmc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings whose TMC code is in the catalog."""
    data = DataFolder(spark, data_dir)
    return catalog.filter_known_tmc(
        feed.valid_readings(data.snapshots()), data.points()
    ).select(*_READING_COLUMNS)


def locate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build events from snapshots by joining valid readings to their catalog coordinates."""
    data = DataFolder(spark, data_dir)
    enriched = catalog.locate_readings(
        feed.valid_readings(data.snapshots()), data.points()
    )
    return enriched.select("snapshot_id", *EVENT_FIELDS)


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table to a new log and read the events back as a consumer would."""
    log_path = scratch_folder(spark, "log")
    arrival_order = [unix_micros("arrived_at"), col("event_id")]
    event_log.write_event_log(
        DataFolder(spark, data_dir).events(), log_path, order=arrival_order
    )
    return events.decode_events(
        event_log.read_event_log(spark, log_path), strict=True
    ).select(*EVENT_FIELDS)


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log messages as the aggregation stream receives them."""
    stream = event_log.read_event_log(
        spark, DataFolder(spark, data_dir).path("event_log"), streaming=True
    )
    return (
        run_backlog(stream, "messages")
        .withColumn("payload_hex", format_hex(col("payload")))
        .drop("payload")
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log's valid messages into events."""
    return (
        DataFolder(spark, data_dir).logged_events().select("message_id", *EVENT_FIELDS)
    )


def events_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the log as TSV, one line per event."""
    return events.events_to_tsv(DataFolder(spark, data_dir).logged_events())


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time and arrival delay of each logged event."""
    timestamped = windows.with_event_time(DataFolder(spark, data_dir).logged_events())
    delay_ms = unix_millis("arrived_at") - col("ts_ms")
    return timestamped.select(
        "message_id", "tmc_code", "event_time", delay_ms.alias("delay_ms")
    )


def keyed_windows(spark: SparkSession, data_dir: str, minutes: int = 7) -> DataFrame:
    """Stream the log and count events per TMC code in each finalized window."""
    event_stream = events.decode_events(DataFolder(spark, data_dir).stream("event_log"))
    counts = windows.keyed_windows(event_stream, minutes).agg(
        count("*").alias("n_events")
    )
    return run_backlog(
        counts.select("tmc_code", windows.window_end(), "n_events"), "keyed-windows"
    )


def window_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute average speeds over the whole log, including late events and open windows."""
    return windows.window_avg_speed(
        DataFolder(spark, data_dir).logged_events(), id_column="message_id"
    )


def to_speed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the log's five-minute averages as the text documents served by the index."""
    return documents.to_speed_documents(window_avg_speed(spark, data_dir))


def write_speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's five-minute averages to a new index and return its documents with their partition column."""
    index_df = speed_index.read_speed_index(
        spark, _build_index_from_log(spark, data_dir)
    )
    return documents.to_speed_documents(index_df, "index_date")


def read_speed_index(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-17 12:00",
    end: str = "2025-03-18 12:00",
) -> DataFrame:
    """Read a time range from an index built as in :func:`write_speed_index`."""
    index_df = speed_index.read_speed_index(
        spark, _build_index_from_log(spark, data_dir), start, end
    )
    return index_df.select(*documents.SAMPLE_KEY, "lat", "lon", "speed")


def speed_tiles(spark: SparkSession, data_dir: str, chars: int = 5) -> DataFrame:
    """Aggregate the stored documents by map tile and window."""
    return tiles.speed_tiles(
        DataFolder(spark, data_dir).documents(), chars, by=["window_end"]
    )


def _build_index_from_log(spark: SparkSession, data_dir: str) -> str:
    index_path = scratch_folder(spark, "index")
    speed_index.write_speed_index(window_avg_speed(spark, data_dir), index_path)
    return index_path
