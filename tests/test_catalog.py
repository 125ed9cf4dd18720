"""Tests for catalog version history and as-of joins of events to locations."""

import random
from datetime import timedelta

import pytest

from roadpulse.operators.catalog import relocate_as_of, version_history
from roadpulse.schemas import CATALOG_EDITS, EVENTS
from tests.builders import POINTS_SCHEMA, at, event, frame
from tests.support import rows


def test_only_valid_coordinate_changes_create_versions(spark):
    edits = [
        (1, at("09:00"), 1, 1.0, 1.0),
        (3, at("10:00"), 1, 2.0, 2.0),
        (2, at("10:00"), 1, 9.0, 9.0),
        (4, at("10:00"), 1, 99.0, 9.0),
        (5, at("11:00"), 1, 1.0, 1.0),
        (6, at("12:00"), 2, 3.0, 3.0),
    ]
    history_df = version_history(
        frame(spark, POINTS_SCHEMA, [(1, 1.0, 1.0)]),
        frame(spark, CATALOG_EDITS, edits * 2),
    )
    assert rows(history_df) == [
        (1, 1, 1.0, 1.0, None, "2024-01-01 10:00:00"),
        (1, 2, 2.0, 2.0, "2024-01-01 10:00:00", "2024-01-01 11:00:00"),
        (1, 3, 1.0, 1.0, "2024-01-01 11:00:00", None),
        (2, 1, 3.0, 3.0, "2024-01-01 12:00:00", None),
    ]


@pytest.mark.parametrize("n_versions", [16, 17, 300])
def test_as_of_join_uses_location_at_event_time_for_any_history_length(
    large_spark, n_versions
):
    rng = random.Random(13)
    edit_seconds = sorted(rng.sample(range(10, 400), n_versions))
    edits = [
        (second, at("10:00") + timedelta(seconds=second), 1, second / 10, 0.0)
        for second in edit_seconds
    ]
    event_times = [
        (at("10:00") + timedelta(seconds=i // 2)).isoformat() for i in range(820)
    ]
    events_df = frame(
        large_spark, EVENTS, [event(i, time, 50) for i, time in enumerate(event_times)]
    )

    history_df = version_history(
        frame(large_spark, POINTS_SCHEMA, []), frame(large_spark, CATALOG_EDITS, edits)
    )
    assert rows(relocate_as_of(events_df, history_df), "event_id", "lat") == [
        (
            i,
            max(
                (second / 10 for second in edit_seconds if second <= i // 2),
                default=None,
            ),
        )
        for i in range(820)
    ]
