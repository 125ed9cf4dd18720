"""Ingest feed snapshots into the binary log as geolocated events."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.geo import Box
from roadpulse.operators.screening import (
    extract_events,
    extract_faults,
    poll_order,
    validate_with_lookup,
)
from roadpulse.sources.catalog import CatalogLookup
from roadpulse.sources.event_log import open_log, write_event_log
from roadpulse.sources.files import append_segment, spooled
from roadpulse.sources.snapshots import read_flow_payloads
from roadpulse.sources.table import BatchId
from roadpulse.streaming.runner import Run, for_each_batch


class FeedFaultError(ValueError):
    """Raised when a snapshot fails validation and no quarantine folder is configured."""


@dataclass(frozen=True)
class IngestJob:
    """Reads snapshots from a landing folder and appends one message per event to ``log``, in poll order.

    If ``quarantine`` is set, faults are written to that folder and only the affected readings are skipped.
    Otherwise, the first fault fails the job before any of its micro-batch is published. ``bbox`` restricts the
    job to locations in a bounding box. The catalog is reloaded when it changes, so edits need no restart.
    ``max_files`` limits the number of files per micro-batch; a backlog is processed oldest first.
    """

    snapshots: str
    catalog: str | None
    log: str
    quarantine: str | None = None
    bbox: str | None = None
    snapshot_format: str = "parquet"
    max_files: int | None = None

    def __post_init__(self) -> None:
        if self.bbox is not None:
            Box.parse(self.bbox)

    def start(self, spark: SparkSession, run_config: Run) -> list[StreamingQuery]:
        """Start or resume the job and return its streaming query."""
        open_log(self.log).create(spark)
        read_options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        snapshots = read_flow_payloads(
            spark, self.snapshots, self.snapshot_format, streaming=True, **read_options
        )
        return [
            for_each_batch(
                snapshots,
                partial(self._publish, CatalogLookup(self.catalog, self.bbox)),
                run_config,
            )
        ]

    def _publish(
        self, catalog: CatalogLookup, snapshots: DataFrame, batch_id: BatchId
    ) -> None:
        with spooled(
            validate_with_lookup(snapshots, catalog.current(snapshots.sparkSession)),
            "is_event",
        ) as validated:
            if self.quarantine is not None:
                append_segment(
                    extract_faults(validated), self.quarantine, str(batch_id)
                )
            elif (
                fault := extract_faults(validated)
                .orderBy("fetched_at", "snapshot_id")
                .first()
            ):
                raise FeedFaultError(f"snapshot {fault.snapshot_id}: {fault.reason}")
            write_event_log(
                extract_events(validated), self.log, str(batch_id), poll_order()
            )
