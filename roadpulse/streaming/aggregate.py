"""Aggregate the binary event log into one index document per location and closed window."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.clock import MAX_DELAY_S, WINDOW_MINUTES
from roadpulse.operators.events import corrupt_messages, decode_events
from roadpulse.operators.windows import window_avg_speed
from roadpulse.sources.event_log import read_event_log
from roadpulse.sources.exports import prepare_bulk_folder, publish_bulk_files
from roadpulse.sources.files import spooled
from roadpulse.sources.speed_index import to_index_rows, index_table
from roadpulse.sources.table import BatchId, Table
from roadpulse.streaming.runner import Run, append_to_files, apply_to_table


@dataclass(frozen=True)
class AggregateJob:
    """Reads ``log`` from its earliest message and appends each window's mean speed to ``index`` exactly once.

    A window closes when the latest event time is ``max_delay_s`` past its end; late events are then
    dropped. If ``quarantine`` is set, a second query writes corrupt messages to that folder. Otherwise,
    the first corrupt message fails the job. If ``bulk`` is set, each window is also exported to that folder once, as
    soon as it closes, in bulk-load files for a search index.

    ``max_files`` splits a backlog into micro-batches. The watermark advances between them, so events out of order
    across files may be dropped. :class:`roadpulse.streaming.catch_up.CatchUpJob` limits batch size without that loss.
    """

    log: str
    index: str
    quarantine: str | None = None
    minutes: int = WINDOW_MINUTES
    max_delay_s: int = MAX_DELAY_S
    bulk: str | None = None
    max_files: int | None = None

    def start(self, spark: SparkSession, run_config: Run) -> list[StreamingQuery]:
        """Start or resume the job and return its streaming queries."""
        if self.bulk is not None:
            prepare_bulk_folder(spark, self.bulk)
        messages = read_event_log(
            spark, self.log, streaming=True, max_files=self.max_files
        )
        events = decode_events(messages, strict=self.quarantine is None)
        avg_speeds = window_avg_speed(
            events, self.minutes, "message_id", self.max_delay_s
        )
        open_index = partial(index_table, path=self.index)
        queries = [
            apply_to_table(
                to_index_rows(avg_speeds, self.minutes),
                open_index,
                self._store,
                run_config.part("windows"),
            )
        ]
        if self.quarantine is not None:
            queries.append(
                append_to_files(
                    corrupt_messages(messages),
                    self.quarantine,
                    run_config.part("quarantine"),
                )
            )
        return queries

    def _store(self, index: Table, documents: DataFrame, batch_id: BatchId) -> None:
        if self.bulk is None:
            index.append(documents, batch_id)
            return
        # Commit to the index last, because a batch already committed there is skipped on replay.
        with spooled(documents) as materialized_df:
            publish_bulk_files(materialized_df, self.bulk, f"batch-{batch_id}")
            index.append(materialized_df, batch_id)
