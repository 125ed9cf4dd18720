"""Split snapshots into geolocated events and faults with a single parse and a single lookup join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from roadpulse.operators.feed import (
    POSITION_COLUMNS,
    fault_report,
    flatten_flow,
    is_reported_fault,
    is_valid_reading,
    parse_flow_json,
)
from roadpulse.operators.layout import prepare_lookup_table


def validate_snapshots(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Flatten and validate snapshots, returning one row with ``lat`` and ``lon`` per event or ingest fault."""
    return validate_with_lookup(snapshots, prepare_lookup_table(points))


def validate_with_lookup(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Like :func:`validate_snapshots`, but take a prepared lookup table that a stream reuses across micro-batches."""
    joined = flatten_flow(parse_flow_json(snapshots)).join(lookup, "tmc_code", "left")
    is_known = col("lat").isNotNull()
    events_and_faults = joined.filter(
        (is_valid_reading() & is_known) | is_reported_fault(is_known)
    )
    return events_and_faults.drop("pc").withColumn("is_event", col("fault").isNull())


def poll_order() -> list[Column]:
    """Return sort keys that put validated rows in fetch order: by poll, then by position in the response body."""
    poll_keys = [
        coalesce(key, lit(0)) for key in (unix_micros("fetched_at"), col("snapshot_id"))
    ]
    return [*poll_keys, *map(col, POSITION_COLUMNS.values())]


def extract_events(validated: DataFrame) -> DataFrame:
    """Return the event rows from the output of :func:`validate_snapshots`."""
    return validated.filter("is_event")


def extract_faults(validated: DataFrame) -> DataFrame:
    """Return the fault rows from the output of :func:`validate_snapshots`, in the quarantine schema."""
    return validated.filter("NOT is_event").select(
        "snapshot_id", "feed_id", "fetched_at", *fault_report()
    )
