"""Batch tests for windowed averages and late event handling."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, unix_millis

from roadpulse.operators.documents import to_speed_documents
from roadpulse.operators.lateness import drop_late_events, live_window_means
from roadpulse.operators.ordering import OrderedRows
from roadpulse.operators.windows import window_avg_speed
from roadpulse.schemas import EVENTS
from tests.builders import OUT_OF_ORDER_EVENTS, event, frame, ms
from tests.support import rows


def test_window_aggregates_all_roadways_and_uses_coordinates_of_first_arrival(spark):
    events = [
        event(1, "10:04:59", 25, mid="a", point=(48.1598, 11.56305)),
        event(2, "10:00", 80, mid="b", point=(1.0, 2.0)),
        event(3, "10:01", 0, mid="b", point=(1.0, 2.0)),
        event(4, "10:05", -1, point=(500.0, 0.0005)),
    ]
    assert rows(to_speed_documents(window_avg_speed(frame(spark, EVENTS, events)))) == [
        (1, "2024-01-01T10:05:00+0000", "48.1598,11.56305", 35.0),
        (1, "2024-01-01T10:10:00+0000", "500.0,5.0E-4", -1.0),
    ]


@pytest.mark.parametrize("minutes", [1, 7, 11, 1441])
def test_windows_of_any_length_are_aligned_to_the_epoch(spark, minutes):
    times = [
        "0001-01-01",
        "1969-12-31 23:59:59",
        "1970-01-01",
        "10:01",
        "9999-12-31 23:59:59",
    ]
    means_df = window_avg_speed(
        frame(spark, EVENTS, [event(n, time, 1) for n, time in enumerate(times)]),
        minutes,
    )
    window_ms = 60_000 * minutes
    assert rows(means_df.select(unix_millis("window_end"))) == [
        ((ms(time) // window_ms + 1) * window_ms,) for time in times
    ]


def test_zero_length_window_is_rejected(spark):
    with pytest.raises(ValueError):
        window_avg_speed(frame(spark, EVENTS, []), minutes=0)


def test_only_events_for_closed_windows_are_late(spark):
    events_df = frame(spark, EVENTS, OUT_OF_ORDER_EVENTS)
    assert rows(drop_late_events(events_df), "event_id", "watermark_ms") == [
        (1, None),
        (2, ms("10:00")),
        (3, ms("10:04:30")),
        (4, ms("10:04:30")),
        (6, ms("10:05")),
    ]
    assert rows(live_window_means(events_df, "event_id"), "tmc_code", "speed") == [
        (1, 15.0),
        (1, 40.0),
        (2, 50.0),
    ]


def test_large_group_is_split_into_chunks_without_changing_running_aggregates(
    large_spark,
):
    rng = random.Random(3)
    group_sizes = enumerate([3, 400, 1, 200, 9])
    groups = {
        key: [rng.choice([None, rng.randrange(10 * n + 1)]) for n in range(size)]
        for key, size in group_sizes
    }
    records = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    unordered_df = frame(
        large_spark,
        "key bigint, place bigint, value bigint",
        rng.sample(records, len(records)),
    )

    ordered = OrderedRows(unordered_df, [col("key")], [col("place")])
    actual_df = ordered.rows.select(
        "key", "place", ordered.earlier_count(), ordered.earlier_max(col("value"))
    )

    def max_ignoring_nulls(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    assert rows(actual_df) == [
        (key, position, position, running_max)
        for key, values in groups.items()
        for position, running_max in enumerate(
            accumulate([None, *values[:-1]], max_ignoring_nulls)
        )
    ]
    assert (
        max(
            row["count"]
            for row in ordered.rows.groupBy("chunk", "key").count().collect()
        )
        < 150
    )
