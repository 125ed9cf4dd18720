"""Tests for time series operators across time block boundaries, and for exact percentiles."""

import math
import random

import pytest

from roadpulse.analytics.trends import fill_gaps, detect_level_shifts, smooth_series
from roadpulse.operators.percentiles import speed_percentiles
from tests.builders import SERIES_SCHEMA, frame, samples
from tests.support import rows


def test_gaps_are_filled_across_midnight_up_to_max_gap(spark):
    series = samples(1, "23:45", [0, *[None] * 5, 60, *[None] * 6, 0])
    filled = (
        fill_gaps(frame(spark, SERIES_SCHEMA, series), max_gap_s=1800)
        .orderBy("window_end")
        .collect()
    )
    assert [row.speed for row in filled] == [0, 10, 20, 30, 40, 50, 60, 0]
    assert [row.is_filled for row in filled] == [False, *[True] * 5, False, False]


def test_smoothing_matches_recursive_ewma_over_weeks_without_reset(spark):
    rng = random.Random(4)
    speeds = [None if rng.random() < 0.2 else rng.uniform(0, 130) for _ in range(4000)]
    series = samples(1, "00:00", [*speeds, 1, *[None] * 11, 50, *[None] * 12, 90])
    expected, previous_end = [], None
    for _, window_end, _, _, speed in series:
        gap_minutes = (
            (window_end - previous_end).total_seconds() / 60
            if previous_end
            else math.inf
        )
        weight = 0.5 ** (gap_minutes / 15)
        expected.append(
            weight * expected[-1] + (1 - weight) * speed if gap_minutes <= 60 else speed
        )
        previous_end = window_end
    smoothed = (
        smooth_series(frame(spark, SERIES_SCHEMA, series), half_life_s=900)
        .orderBy("window_end")
        .collect()
    )
    assert [row.smooth_speed for row in smoothed] == pytest.approx(expected, rel=1e-12)


def test_level_shift_ties_are_broken_by_earliest_date(spark):
    daily_speeds_by_code = {
        1: [50] * 8,
        2: [80, 80, 81, 80, 30, 31, 30],
        3: [1, 2, 3, 4, 5],
    }
    series = [
        sample
        for code, speeds in daily_speeds_by_code.items()
        for day, speed in enumerate(speeds, start=1)
        for sample in samples(code, f"2024-01-{day:02d} 12:00", [speed])
    ]
    shifts_df = detect_level_shifts(frame(spark, SERIES_SCHEMA, series), min_days=3)
    assert [
        (code, date.day) for code, date in rows(shifts_df, "tmc_code", "shift_date")
    ] == [(1, 4), (2, 5)]


def test_percentiles_are_exact_for_every_group_size(large_spark):
    rng = random.Random(5)

    def generate_speed() -> float:
        return rng.choice(
            [-3.0, 0.0, 50.0, 1e300, rng.uniform(49, 52), rng.uniform(0, 400)]
        )

    groups = {n: [generate_speed() for _ in range(n)] for n in range(1, 102)}
    speeds_df = frame(
        large_spark,
        "key bigint, speed double",
        [(n, v) for n, values in groups.items() for v in values],
    )
    percentiles = [1, 5, 15, 50, 85, 100]
    assert rows(speed_percentiles(speeds_df, ["key"], percentiles)) == [
        (n, *[sorted(values)[-(-n * p // 100) - 1] for p in percentiles])
        for n, values in groups.items()
    ]
