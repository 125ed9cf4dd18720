"""Process an event log backlog in bounded fetches, so that at most one fetch is replayed after a failure.

Reading equal bytes per partition causes event-time skew, and a watermark would drop the lagging partitions' events.
Instead, windows stay open until the whole backlog is processed, so the fetch size does not affect the averages.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    length,
    lit,
    pmod,
    struct,
    unix_millis,
    when,
)

from roadpulse.functions.clock import MAX_DELAY_S, WINDOW_MINUTES, utc_date
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.ordering import OrderedRows
from roadpulse.operators.windows import aggregate_per_window
from roadpulse.session import checkpointed
from roadpulse.sources.event_log import read_event_log, sorted_messages
from roadpulse.sources.files import (
    Folder,
    append_segment,
    read_files,
    spooled,
    write_once,
)
from roadpulse.sources.table import BatchId, Table

FETCH_BYTES = 2_097_152

_POSITIONS_SCHEMA = (
    "log_partition bigint, position struct<log_offset: bigint, message_id: bigint>"
)
_ID_RANGE_SCHEMA = "least_id bigint, greatest_id bigint"
_WINDOW_SCHEMA = "tmc_code bigint, window_end timestamp, n_events bigint"
_FETCH_RANGE_SCHEMA = "first_fetch bigint, last_fetch bigint"
_STREAM_ID = "fetch"
# Maximum number of ranges in the scan filter. With more partitions than this, several share one wider range.
_MAX_SCAN_RANGES = 32


@dataclass(frozen=True)
class CatchUpJob:
    """Reads ``log`` in fetches and writes the mean speed of every closed window under ``output``.

    A fetch reads as many messages per partition as fit in ``fetch_bytes``, and at least one. Its end positions are
    saved before reading and its partial aggregates afterwards, so an interrupted fetch is replayed exactly. Corrupt
    messages are written to the ``quarantine`` subfolder.
    """

    log: str
    output: str
    minutes: int = WINDOW_MINUTES
    fetch_bytes: int = FETCH_BYTES
    max_delay_s: int = MAX_DELAY_S

    def run(self, spark: SparkSession, max_fetches: int | None = None) -> None:
        """Resume from the saved positions. Windows are published once the backlog is empty, not at ``max_fetches``."""
        folder = Folder(spark, self.output)
        partial_aggs = Table(
            spark,
            folder / "unfinished",
            f"{_WINDOW_SCHEMA}, total double, newest_ms bigint, fetch bigint",
        )
        last_fetch = max(partial_aggs.last_batch(_STREAM_ID), 0)
        write_once(
            folder,
            _positions_path(0),
            spark.createDataFrame([], _POSITIONS_SCHEMA).limit(0).write.parquet,
        )
        while folder.has(_positions_path(last_fetch + 1)):
            self._consume(spark, last_fetch := last_fetch + 1, partial_aggs)

        with spooled(
            _with_cumulative_bytes(self._after(spark, last_fetch)), "chunk"
        ) as backlog:
            end_positions = None
            for fetch_id in islice(count(last_fetch + 1), max_fetches):
                end_positions = prepare_lookup_table(
                    self._fetch_ends(backlog, end_positions)
                )
                if end_positions.isEmpty():
                    self.windows(spark).replace(
                        self._closed_windows(partial_aggs.read())
                    )
                    return
                write_once(
                    folder,
                    _positions_path(fetch_id),
                    self._moved_to(end_positions, fetch_id).write.parquet,
                )
                self._consume(spark, fetch_id, partial_aggs)

    def windows(self, spark: SparkSession) -> Table:
        """Open the table of closed windows, which records the first and last fetch that contributed to each."""
        schema = (
            f"{_WINDOW_SCHEMA}, speed double, {_FETCH_RANGE_SCHEMA}, window_date date"
        )
        return Table(
            spark, f"{self.output}/windows", schema, partition_by="window_date"
        )

    def _positions_after(self, spark: SparkSession, fetch_id: int) -> DataFrame:
        return read_files(
            spark, f"{self.output}/{_positions_path(fetch_id)}", _POSITIONS_SCHEMA
        )

    def _moved_to(self, end_positions: DataFrame, fetch_id: int) -> DataFrame:
        """Return every partition's position after ``fetch_id``, with the message ID bounds of that fetch."""
        updates = end_positions.select(
            "log_partition", "end.position", "least_id", "greatest_id"
        )
        combined = updates.unionByName(
            self._positions_after(end_positions.sparkSession, fetch_id - 1),
            allowMissingColumns=True,
        )
        return combined.groupBy("log_partition").agg(
            *[F.max(name).alias(name) for name in updates.columns[1:]]
        )

    def _after(self, spark: SparkSession, fetch_id: int) -> DataFrame:
        """Return the messages still unconsumed after ``fetch_id``, each with its ``position``."""
        committed = prepare_lookup_table(
            self._positions_after(spark, fetch_id).toDF("log_partition", "done")
        )
        messages = read_event_log(spark, self.log).withColumn(
            "position", struct("log_offset", "message_id")
        )
        return (
            messages.join(committed, "log_partition", "left")
            .filter("done IS NULL OR position > done")
            .drop("done")
        )

    def _fetch_ends(self, backlog: DataFrame, prev_ends: DataFrame | None) -> DataFrame:
        """Compute the next fetch's ``end`` for each partition that has messages beyond ``prev_ends``.

        ``end`` holds the ``position`` and cumulative ``bytes_after`` of the last message in the fetch. All message
        IDs in the fetch are between ``least_id`` and ``greatest_id``.
        """
        message_end = struct("position", "bytes_after")
        remaining, consumed_bytes = backlog, lit(0)
        if prev_ends is not None:
            consumed_bytes = col("end.bytes_after")
            min_bytes, max_bytes = prev_ends.agg(
                F.min(consumed_bytes), F.max(consumed_bytes)
            ).first()
            remaining = backlog.filter(
                col("bytes_before").between(min_bytes, max_bytes + self.fetch_bytes)
            )
            remaining = remaining.join(prev_ends, "log_partition").filter(
                message_end > col("end")
            )
        candidates = remaining.filter(
            col("bytes_before") <= consumed_bytes + self.fetch_bytes
        )
        within_limit = col("bytes_after") <= consumed_bytes + self.fetch_bytes
        message_id = col("position.message_id")
        return candidates.groupBy("log_partition").agg(
            coalesce(F.max(when(within_limit, message_end)), F.min(message_end)).alias(
                "end"
            ),
            F.min(message_id).alias("least_id"),
            coalesce(F.max(when(within_limit, message_id)), F.max(message_id)).alias(
                "greatest_id"
            ),
        )

    def _consume(self, spark: SparkSession, fetch_id: int, partial_aggs: Table) -> None:
        start_positions = self._positions_after(spark, fetch_id - 1).toDF(
            "log_partition", "done"
        )
        end_positions = read_files(
            spark,
            f"{self.output}/{_positions_path(fetch_id)}",
            f"{_POSITIONS_SCHEMA}, {_ID_RANGE_SCHEMA}",
        )
        ranges = prepare_lookup_table(
            end_positions.join(start_positions, "log_partition", "left").filter(
                "done IS NULL OR position > done"
            )
        )
        messages = read_event_log(spark, self.log)
        message_pos = struct("log_offset", "message_id")
        fetched = messages.filter(_range_pushdown_filter(ranges)).join(
            ranges, "log_partition"
        )
        fetched = fetched.filter(
            (message_pos <= col("position"))
            & (col("done").isNull() | (message_pos > col("done")))
        )
        with sorted_messages(fetched.select(*messages.columns)) as (events, corrupt_df):
            batch_id = BatchId(_STREAM_ID, fetch_id)
            append_segment(corrupt_df, f"{self.output}/quarantine", str(batch_id))
            agg_exprs = (
                F.count("*").alias("n_events"),
                F.sum("speed").alias("total"),
                F.max("ts_ms").alias("newest_ms"),
            )
            windows = aggregate_per_window(events, *agg_exprs, minutes=self.minutes)
            partial_aggs.append(windows.withColumn("fetch", lit(fetch_id)), batch_id)

    def _closed_windows(self, partial_aggs: DataFrame) -> DataFrame:
        watermark = partial_aggs.select(
            F.max("newest_ms") - 1000 * self.max_delay_s
        ).scalar()
        closed = partial_aggs.filter(unix_millis("window_end") <= watermark)
        return closed.groupBy(
            "tmc_code", "window_end", utc_date(col("window_end")).alias("window_date")
        ).agg(
            F.sum("n_events").alias("n_events"),
            (F.sum("total") / F.sum("n_events")).alias("speed"),
            F.min("fetch").alias("first_fetch"),
            F.max("fetch").alias("last_fetch"),
        )


def _positions_path(fetch_id: int) -> str:
    return f"positions/fetch-{fetch_id:010d}"


def _range_pushdown_filter(ranges: DataFrame) -> Column:
    """Build a range predicate that is pushed down to the scan to skip the files and row groups of other fetches.

    Offsets are per partition, so the offset range of a multi-partition file overlaps nearly every fetch.
    Its message ID range usually does not. Unknown bounds are treated as unbounded.
    """
    long_min = lit(-(2**63))
    long_max = lit(2**63 - 1)
    min_id = least(
        coalesce("least_id", long_min), coalesce("done.message_id", long_min)
    )
    bounds = ranges.groupBy(pmod("log_partition", lit(_MAX_SCAN_RANGES))).agg(
        array(
            F.min(coalesce("done.log_offset", long_min)), F.max("position.log_offset")
        ).alias("offsets"),
        array(F.min(min_id), F.max(coalesce("greatest_id", long_max))).alias("ids"),
    )
    in_range = lit(False)
    message_id = col("message_id")
    for row in bounds.collect():
        in_range |= col("log_offset").between(*row.offsets) & (
            message_id.between(*row.ids) | message_id.isNull()
        )
    return in_range


def _with_cumulative_bytes(messages: DataFrame) -> DataFrame:
    """Replace each message's payload with its log partition's cumulative byte count before and after the message.

    Each ``chunk`` is sorted by that count. If chunks are stored separately, planning a fetch scans only part of them.
    """
    sizes = messages.select(
        "log_partition",
        "position",
        coalesce(length("payload"), lit(0)).alias("n_bytes"),
    )
    sizes = checkpointed(sizes.filter("log_partition IS NOT NULL"))
    ordered = OrderedRows(
        sizes,
        [col("log_partition")],
        [col("position.log_offset"), col("position.message_id")],
    )
    running_totals = ordered.rows.withColumn(
        "bytes_before", ordered.earlier_sum(col("n_bytes"))
    )
    return running_totals.withColumn(
        "bytes_after", col("bytes_before") + col("n_bytes")
    ).drop("n_bytes")
