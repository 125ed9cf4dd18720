"""Explicit schemas for all of the library's inputs. Readers never use schema inference."""

SNAPSHOTS = "snapshot_id bigint, feed_id bigint, fetched_at timestamp, body string"
SNAPSHOT_FAULTS = "snapshot_id bigint, feed_id bigint, fetched_at timestamp, path string, field string, reason string"
FEED_BOXES = "feed_id bigint, bbox string"
CATALOG_ENTRIES = "entry_id bigint, tmc_code bigint, lat double, lon double"
CATALOG_EDITS = (
    "edit_id bigint, edited_at timestamp, tmc_code bigint, lat double, lon double"
)
MESSAGES = "message_id bigint, log_partition bigint, log_offset bigint, arrived_at timestamp, payload binary"
EVENTS = (
    "event_id bigint, arrived_at timestamp, "
    "mid string, ts_ms bigint, lon double, lat double, speed double, tmc_code bigint"
)
RAW_DOCUMENTS = (
    "doc_id bigint, tmc_code bigint, latlon string, speed double, end_text string"
)
MAP_REQUESTS = (
    "request_id bigint, bbox string, from_ts timestamp, to_ts timestamp, tile_chars int"
)
CITY_LINKS = "link_id bigint, from_code bigint, to_code bigint, length_m double, limit_kmh double"
CITY_REPORTS = (
    "report_id bigint, tmc_code bigint, from_ts timestamp, to_ts timestamp, kind string"
)

# Speed event fields, in the order they are serialized in messages and text exports.
EVENT_FIELDS = ("mid", "ts_ms", "lon", "lat", "speed", "tmc_code")

# Schema of each table in a data folder. Tables are stored as ``<name>.parquet``.
TABLES = {
    "flow_snapshots": SNAPSHOTS,
    "feed_boxes": FEED_BOXES,
    "tmc_catalog": CATALOG_ENTRIES,
    "tmc_edits": CATALOG_EDITS,
    "event_log": MESSAGES,
    "speed_events": EVENTS,
    "speed_docs": RAW_DOCUMENTS,
    "map_requests": MAP_REQUESTS,
    "city_links": CITY_LINKS,
    "city_docs": RAW_DOCUMENTS,
    "city_reports": CITY_REPORTS,
}
