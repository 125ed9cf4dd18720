"""Event-time window aggregations per location. Each operator accepts a batch or streaming DataFrame of events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_millis,
    window,
)

from roadpulse.functions.clock import (
    DAY_S,
    MAX_DELAY_S,
    MINUTE_S,
    WINDOW_MINUTES,
    add_seconds,
    window_end_ms,
)

# A stream's watermark starts at the Unix epoch, so Spark would drop pre-1970 events even from the initial backlog.
# Windows therefore use ``stream_time``, which is event time shifted forward by exactly 2,000 calendar years.
_STREAM_TIME_OFFSET_S = 5 * 146_097 * DAY_S


def with_event_time(events: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Add ``event_time`` and ``stream_time``, with a watermark delay of ``max_delay_s`` on ``stream_time``."""
    timestamped = events.withColumns(
        {
            "event_time": timestamp_millis("ts_ms"),
            "stream_time": timestamp_millis(
                col("ts_ms") + 1000 * _STREAM_TIME_OFFSET_S
            ),
        }
    )
    return timestamped.withWatermark("stream_time", f"{max_delay_s} seconds")


def to_event_time(stream_time: Column) -> Column:
    """Convert a ``stream_time`` window boundary back to event time."""
    return add_seconds(stream_time, -_STREAM_TIME_OFFSET_S)


def time_window(
    time_col: str, minutes: int, slide_minutes: int | None = None
) -> Column:
    """Build windows aligned to the Unix epoch, over ``stream_time`` or an upstream ``window`` column."""
    _validate_window_length(minutes)
    slide_s = MINUTE_S * (slide_minutes or minutes)
    return window(
        time_col,
        f"{minutes} minutes",
        f"{slide_s} seconds",
        f"{_STREAM_TIME_OFFSET_S % slide_s} seconds",
    )


def window_end() -> Column:
    """Return the exclusive end of a :func:`time_window` in event time, aliased as ``window_end``."""
    return to_event_time(col("window.end")).alias("window_end")


def keyed_windows(
    events: DataFrame,
    minutes: int = WINDOW_MINUTES,
    slide_minutes: int | None = None,
    max_delay_s: int = MAX_DELAY_S,
) -> GroupedData:
    """Group events by ``tmc_code`` and ``window``.

    In append mode, a stream emits each group once, when the maximum event time across all locations is
    ``max_delay_s`` past the window end. Late events for that window are then dropped.
    """
    timestamped = with_event_time(events, max_delay_s)
    return timestamped.groupBy(
        "tmc_code", time_window("stream_time", minutes, slide_minutes)
    )


def aggregate_per_window(
    events: DataFrame,
    *aggregates: Column,
    minutes: int = WINDOW_MINUTES,
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Return ``tmc_code, window_end`` and the ``aggregates`` for each non-empty tumbling window."""
    if events.isStreaming:
        windows = keyed_windows(events, minutes, max_delay_s=max_delay_s).agg(
            *aggregates
        )
        return windows.select("tmc_code", window_end(), *windows.columns[2:])
    # Batch queries have no state to evict, and a scalar key is cheaper to hash and sort than a window struct.
    _validate_window_length(minutes)
    end = timestamp_millis(window_end_ms(col("ts_ms"), minutes))
    return events.groupBy("tmc_code", end.alias("window_end")).agg(*aggregates)


def first_point(id_column: str) -> Column:
    """Return an aggregate struct, aliased as ``first``, with the ``lat`` and ``lon`` of the first event to arrive."""
    return F.min(struct("arrived_at", id_column, "lat", "lon")).alias("first")


def window_avg_speed(
    events: DataFrame,
    minutes: int = WINDOW_MINUTES,
    id_column: str = "event_id",
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Compute the unweighted mean speed per location and window: ``tmc_code, window_end, lat, lon, speed, n_events``.

    Coordinates come from the window's first event, ordered by ``arrived_at`` and then ``id_column``. They are
    not part of the grouping key, so a change in a location's coordinates never splits a window.
    """
    aggregates = (
        first_point(id_column),
        avg("speed").alias("speed"),
        count("*").alias("n_events"),
    )
    means = aggregate_per_window(
        events, *aggregates, minutes=minutes, max_delay_s=max_delay_s
    )
    return means.select(
        "tmc_code", "window_end", "first.lat", "first.lon", "speed", "n_events"
    )


def multi_size_windows(events: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the event count and mean, min and max speed per location and window, for each size in minutes.

    All window sizes share one scan and are partially aggregated before a single shuffle.
    """
    _validate_window_length(min(sizes))
    exploded = events.select(
        "tmc_code", "ts_ms", "speed", explode(lit(sorted(set(sizes)))).alias("minutes")
    )
    end = timestamp_millis(window_end_ms(col("ts_ms"), col("minutes").cast("bigint")))
    return exploded.groupBy(
        col("minutes").alias("window_minutes"), "tmc_code", end.alias("window_end")
    ).agg(
        count("*").alias("n_events"),
        avg("speed").alias("speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def _validate_window_length(minutes: int) -> None:
    if minutes < 1:
        raise ValueError(f"a window lasts at least one minute, not {minutes}")
