"""Streaming alerts on events. All state is managed by built-in Spark operators and evicted by the watermark."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    make_interval,
    max_by,
    min_by,
    session_window,
    struct,
    when,
)

from roadpulse.functions.clock import WINDOW_MINUTES
from roadpulse.functions.speeds import is_slow
from roadpulse.operators.events import EVENT_KEY
from roadpulse.operators.windows import (
    keyed_windows,
    time_window,
    window_end,
    with_event_time,
)

# Tolerance for floating-point rounding error in speed comparisons.
_SPEED_EPSILON_KMH = 1e-6


def slow_sessions(events: DataFrame, gap_s: int = 300) -> DataFrame:
    """Sessionize each location's slow events with a maximum gap of ``gap_s``, emitting sessions as they close."""
    # A zero gap excludes a fast event from all sessions. Unlike a filter, it lets the event advance the watermark.
    gap = when(is_slow(col("speed")), make_interval(secs=lit(gap_s))).otherwise(
        make_interval()
    )
    sessions = with_event_time(events).groupBy(
        "tmc_code", session_window("stream_time", gap)
    )
    return sessions.agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        count("*").alias("n_events"),
        avg("speed").alias("avg_speed"),
    ).drop("session_window")


def silences(events: DataFrame, silence_s: int = 600) -> DataFrame:
    """Emit a location's last event time, and its maximum speed at that time, after over ``silence_s`` of inactivity.

    Inactivity closes a session window, so the watermark triggers the alert without another event for that TMC code.
    """
    # The extra microsecond closes a session only once the watermark is strictly past the timeout.
    session = session_window("stream_time", f"{silence_s} seconds 1 microsecond")
    last_event = F.max(
        struct(col("ts_ms").alias("last_ts_ms"), col("speed").alias("last_speed"))
    )
    return (
        with_event_time(events)
        .groupBy("tmc_code", session)
        .agg(last_event.alias("last"))
        .select("tmc_code", "last.*")
    )


def sudden_drops(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Return the windows whose mean speed is less than half that of the immediately preceding window.

    A second window, twice as long and sliding by ``minutes``, pairs each mean with the previous one.
    """
    avg_speeds = keyed_windows(events, minutes).agg(
        avg("speed").alias("mean"), F.min("ts_ms").alias("ts_ms")
    )
    window_pairs = avg_speeds.groupBy(
        "tmc_code", time_window("window", 2 * minutes, minutes)
    ).agg(
        max_by("mean", "ts_ms").alias("speed"),
        min_by("mean", "ts_ms").alias("previous_speed"),
    )
    prev_speed = col("previous_speed")
    drops = window_pairs.filter(
        (prev_speed >= _SPEED_EPSILON_KMH)
        & (col("speed") < prev_speed / 2 - _SPEED_EPSILON_KMH)
    )
    return drops.select("tmc_code", window_end(), "speed", "previous_speed")


def slowdown_spread(events: DataFrame, within_s: int = 120) -> DataFrame:
    """Pair each slow reading with those at other TMC codes on the same roadway up to ``within_s`` later.

    Readings are deduplicated first. The join key includes a time bucket, so a reading is compared only with
    two buckets of its roadway, and a high-volume roadway is spread across tasks.
    """
    slow_readings = _deduplicate_within_batches(
        events.filter(is_slow(col("speed"))).select(*EVENT_KEY)
    )

    # Each join side needs its own watermark. With a shared one, Spark reuses the shuffle exchange, and the side
    # reading the reused exchange never gets watermark updates, so its state would grow without bound.
    def build_join_side(prefix: str) -> DataFrame:
        deduplicated = (
            with_event_time(slow_readings)
            .select(*EVENT_KEY, "stream_time")
            .dropDuplicates()
        )
        bucketed = deduplicated.withColumn(
            "slot", floor(col("ts_ms") / (1000 * within_s))
        )
        return bucketed.toDF(*[f"{prefix}_{name}" for name in bucketed.columns])

    from_df = build_join_side("from").withColumn(
        "from_slot", explode(array(col("from_slot"), col("from_slot") + 1))
    )
    join_condition = expr(
        "from_mid = to_mid AND from_slot = to_slot AND from_tmc_code != to_tmc_code "
        f"AND to_stream_time > from_stream_time AND to_stream_time <= from_stream_time + INTERVAL {within_s} SECONDS"
    )
    return from_df.join(build_join_side("to"), join_condition).select(
        col("from_mid").alias("mid"),
        col("from_tmc_code").alias("from_code"),
        "from_ts_ms",
        col("to_tmc_code").alias("to_code"),
        "to_ts_ms",
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, so that a heavily duplicated row does not skew the shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication of its own.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
