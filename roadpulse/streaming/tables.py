"""Tables maintained from an event stream. Writes are idempotent, so a replayed micro-batch is not counted twice."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_millis,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.clock import HOUR_S, WINDOW_MINUTES
from roadpulse.operators.events import EVENT_KEY
from roadpulse.operators.layout import broadcast_if_small
from roadpulse.operators.windows import MAX_DELAY_S, with_event_time
from roadpulse.session import default_settings
from roadpulse.sources.files import spooled
from roadpulse.sources.table import BatchId, Table
from roadpulse.streaming.runner import Run, apply_to_table, for_each_batch
from roadpulse.streaming.views import window_means

_READING_SCHEMA = "event_id bigint, speed double, lat double, lon double"


def distinct_events_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`keep_distinct_events`."""
    return Table(
        spark, path, f"mid string, tmc_code bigint, ts_ms bigint, {_READING_SCHEMA}"
    )


def dedup_state_table(spark: SparkSession, run: Run) -> Table:
    """Return the table of unexpired event keys that :func:`keep_distinct_events` stores in its checkpoint."""
    schema = "mid string, tmc_code bigint, ts_ms bigint, event_time timestamp"
    return Table(spark, f"{run.checkpoint}/identities", schema)


def keep_distinct_events(events: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Deduplicate events by key, appending each on first arrival and evicting its key once the watermark passes it.

    The watermark is the latest event time of earlier micro-batches minus the allowed lateness. Events at or before
    it are dropped. Only keys still ahead of it at the end of a micro-batch are saved as state. Spark's state store
    would write every key in a backlog, only to evict nearly all of them again.

    Duplicates are merged with an aggregation to avoid shuffling all rows for a key to one task.
    """

    def filter_by_watermark(df: DataFrame, seen_keys: DataFrame) -> DataFrame:
        (max_ts_ms,) = seen_keys.agg(F.max("ts_ms")).first()
        if max_ts_ms is None:
            return df
        is_after_watermark = col("event_time") > timestamp_millis(
            lit(max_ts_ms - 1000 * MAX_DELAY_S)
        )
        return df.filter(is_after_watermark | col("event_time").isNull())

    def append_new_events(batch_df: DataFrame, batch_id: BatchId) -> None:
        table = distinct_events_table(batch_df.sparkSession, path)
        state = dedup_state_table(batch_df.sparkSession, run)
        known_keys = state.read()
        # Update the state last, so a micro-batch replayed after an interruption sees the same state.
        if not table.has(batch_id):
            reading_aggs = [
                min_by(name, "event_id").alias(name) for name in ("speed", "lat", "lon")
            ]
            grouped = filter_by_watermark(batch_df, known_keys).groupBy(*EVENT_KEY)
            deduplicated = grouped.agg(
                F.min("event_id").alias("event_id"), *reading_aggs
            )
            join_condition = [
                deduplicated[name].eqNullSafe(known_keys[name]) for name in EVENT_KEY
            ]
            table.append(
                deduplicated.join(known_keys, join_condition, "left_anti"), batch_id
            )
        if not state.has(batch_id):
            seen_keys = known_keys.union(batch_df.select(known_keys.columns))
            state.replace(
                filter_by_watermark(seen_keys, seen_keys).distinct(), batch_id
            )

    # Keep input partitions small: a task holds every key it reads in memory, at about 25 times the on-disk size.
    with default_settings(
        events.sparkSession, {"spark.sql.files.maxPartitionBytes": "8m"}
    ):
        return for_each_batch(with_event_time(events), append_new_events, run)


def watch_distinct_events(events: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Deduplicate like :func:`keep_distinct_events`, but with keys in the state store, for streams with no backlog.

    Uses an aggregation because ``dropDuplicates`` would shuffle all rows for a key to one task. A key is new
    if the first and the latest micro-batch containing it are the same.
    """
    deduplicated = (
        with_event_time(events)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_KEY, "stream_time")
        .agg(
            F.min("event_id").alias("event_id"),
            *[min_by(name, "event_id").alias(name) for name in ("speed", "lat", "lon")],
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    table_factory = partial(distinct_events_table, path=path)
    return apply_to_table(
        deduplicated.filter("is_new"),
        table_factory,
        Table.append,
        run,
        output_mode="update",
    )


def latest_speed_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`keep_latest_speeds`."""
    schema = f"tmc_code bigint, ts_ms bigint, mid string, arrived_at timestamp, {_READING_SCHEMA}, n_events bigint"
    return Table(spark, path, f"{schema}, code_bucket int", partition_by="code_bucket")


def keep_latest_speeds(
    events: DataFrame, path: str, run: Run, n_buckets: int = 16
) -> StreamingQuery:
    """Maintain one row per location with its latest reading by event time and its event count.

    Locations are hash-partitioned into ``n_buckets``, which must stay fixed for the life of the table.
    Each micro-batch rewrites only the affected buckets.
    """

    def get_latest_readings(df: DataFrame) -> DataFrame:
        latest = F.max(
            struct("ts_ms", "arrived_at", "event_id", "mid", "speed", "lat", "lon")
        ).alias("newest")
        merged = df.groupBy("tmc_code", "code_bucket").agg(
            latest, F.sum("n_events").alias("n_events")
        )
        return merged.select("tmc_code", "code_bucket", "newest.*", "n_events")

    def upsert(table: Table, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_cols = {
            "n_events": lit(1),
            "code_bucket": pmod(F.hash("tmc_code"), lit(n_buckets)),
        }
        _upsert(
            table,
            get_latest_readings(batch_df.withColumns(new_cols)),
            ["tmc_code"],
            get_latest_readings,
            batch_id,
        )

    return apply_to_table(events, partial(latest_speed_table, path=path), upsert, run)


def corrected_windows_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`keep_corrected_windows`. ``hour_no`` is the window end in epoch hours."""
    schema = (
        "tmc_code bigint, window_end timestamp, n_events bigint, speed double, "
        "n_versions int, first_speed double, hour_no bigint"
    )
    return Table(spark, path, schema, partition_by="hour_no")


def keep_corrected_windows(
    events: DataFrame, path: str, run: Run, minutes: int = WINDOW_MINUTES
) -> StreamingQuery:
    """Publish each window's mean speed immediately and update it as more of its events arrive.

    The table itself is the state, so late events are never dropped. Each micro-batch rewrites only the affected
    hourly partitions. ``n_versions`` counts a window's published versions and ``first_speed`` is its initial mean.
    """

    def merge_window_means(df: DataFrame) -> DataFrame:
        weighted_mean = F.sum(col("speed") * col("n_events")) / F.sum("n_events")
        return df.groupBy("tmc_code", "window_end", "hour_no").agg(
            F.sum("n_events").alias("n_events"),
            when(count("*") > 1, weighted_mean)
            .otherwise(F.max("speed"))
            .alias("speed"),
            F.sum("n_versions").alias("n_versions"),
            min_by("first_speed", "is_new").alias("first_speed"),
        )

    def upsert(table: Table, batch_df: DataFrame, batch_id: BatchId) -> None:
        hour_no = floor(unix_seconds("window_end") / HOUR_S)
        new_cols = {
            "n_versions": lit(1),
            "first_speed": col("speed"),
            "hour_no": hour_no,
        }
        _upsert(
            table,
            window_means(batch_df, minutes).withColumns(new_cols),
            ["tmc_code", "window_end"],
            merge_window_means,
            batch_id,
        )

    return apply_to_table(
        events, partial(corrected_windows_table, path=path), upsert, run
    )


def _upsert(
    table: Table,
    updates: DataFrame,
    key_cols: list[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: BatchId,
) -> None:
    """Upsert ``updates`` by ``key_cols``.

    ``merge_fn`` receives only the updates, flagged ``is_new``, and the existing rows with matching keys.
    """
    with spooled(updates) as staged:
        existing = table.read(table.partitions_of(staged))
        update_keys = broadcast_if_small(staged.select(key_cols))
        matched = existing.join(update_keys, key_cols, "left_semi").withColumn(
            "is_new", lit(False)
        )
        merged = merge_fn(matched.unionByName(staged.withColumn("is_new", lit(True))))
        table.replace_partitions(
            existing.join(update_keys, key_cols, "left_anti").unionByName(merged),
            batch_id,
        )
