"""Batch implementation of the streaming job's late-event handling.

Events are processed in arrival order: by ``arrived_at``, then by id. The watermark is the maximum event time
of all earlier arrivals, across all locations, minus the allowed delay. An event is *late* if its window ends
at or before the watermark. An event time older than the watermark does not by itself make an event late.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    unix_millis,
)

from roadpulse.functions.clock import MAX_DELAY_S, WINDOW_MINUTES, window_end_ms
from roadpulse.operators.ordering import OrderedRows
from roadpulse.operators.windows import window_avg_speed


def with_watermark(
    events: DataFrame,
    id_column: str,
    max_delay_s: int,
    boundaries: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Add ``watermark_ms``, the watermark at each event's arrival. It is null for the first event.

    ``boundaries`` are ascending (arrival time in epoch microseconds, id) pairs that split the events into even
    chunks. If omitted, they are estimated by counting and sampling the events.
    """
    arrivals = OrderedRows(
        events,
        keys=[],
        order=[unix_micros("arrived_at"), col(id_column)],
        cuts=boundaries,
    )
    watermark = arrivals.earlier_max(col("ts_ms")) - 1000 * max_delay_s
    return arrivals.rows.withColumn("watermark_ms", watermark).drop("chunk")


def is_late(minutes: int = WINDOW_MINUTES) -> Column:
    """Return whether an event from :func:`with_watermark` arrived after its window closed."""
    return coalesce(
        window_end_ms(col("ts_ms"), minutes) <= col("watermark_ms"), lit(False)
    )


def drop_late_events(
    events: DataFrame,
    id_column: str = "event_id",
    minutes: int = WINDOW_MINUTES,
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Add ``watermark_ms`` and drop late events."""
    return with_watermark(events, id_column, max_delay_s).filter(~is_late(minutes))


def live_window_means(
    events: DataFrame,
    id_column: str,
    minutes: int = WINDOW_MINUTES,
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Return the window averages a streaming job would have emitted after processing ``events`` one at a time."""
    final_watermark = events.select(F.max("ts_ms") - 1000 * max_delay_s).scalar()
    means = window_avg_speed(
        drop_late_events(events, id_column, minutes, max_delay_s), minutes, id_column
    )
    return means.filter(unix_millis("window_end") <= final_watermark)


def delay_tradeoff(
    events: DataFrame,
    delays_s: Sequence[int],
    id_column: str = "event_id",
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """For each ``delay_s``, count late events, windows with any late events, and windows with only late events."""
    end_ms = window_end_ms(col("ts_ms"), minutes)
    lateness_ms = col("watermark_ms") - end_ms
    late_columns = {delay: f"late_{delay}" for delay in delays_s}
    window_counts = (
        with_watermark(events, id_column, max_delay_s=0)
        .groupBy("tmc_code", end_ms)
        .agg(
            count("*").alias("n_events"),
            *[
                count_if(lateness_ms >= 1000 * delay).alias(name)
                for delay, name in late_columns.items()
            ],
        )
    )
    totals = [
        struct(
            lit(delay).alias("delay_s"),
            coalesce(F.sum(name), lit(0)).alias("n_late"),
            count_if(col(name) > 0).alias("n_windows_hit"),
            count_if(col(name) == col("n_events")).alias("n_windows_lost"),
        )
        for delay, name in late_columns.items()
    ]
    return window_counts.agg(array(*totals).alias("totals")).select(inline("totals"))
