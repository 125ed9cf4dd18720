"""Tests for the total and per-task shuffle volume of speed time series queries."""

import random
from datetime import timedelta

import numpy as np
import pytest
from roadpulse.operators.layout import TASK_BYTES
from roadpulse.plans.registry import all_queries, expected_sql
from roadpulse.session import configure
from tests.builders import at, write_data_folder
from tests.support import (
    StageMetrics,
    assert_same_rows,
    rows,
    run_sql,
    collect_stage_metrics,
)

N_CODES, N_WINDOWS = 48, 60
EVENINGS = (
    "2025-03-03",
    "2025-03-05",
    "2025-03-07",
    "2025-03-10",
    "2025-03-12",
    "2025-03-14",
)
N_SAMPLES = N_CODES * N_WINDOWS * len(EVENINGS)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write synthetic speeds around midnight for four streets, each with 12 measured locations and one unmeasured."""
    rng = random.Random(4)
    points = [
        (code, 40.0 + code % 4, 10 + code / 20_000) for code in range(N_CODES + 4)
    ]
    window_ends = [
        at(f"{day} 22:00") + timedelta(minutes=5 * n)
        for day in EVENINGS
        for n in range(N_WINDOWS)
    ]
    documents = [
        (
            code,
            f"{lat},{lon}",
            float(rng.randrange(5, 90)),
            f"{window_end:%Y-%m-%dT%H:%M:%SZ}",
        )
        for code, lat, lon in points[:N_CODES]
        for window_end in window_ends
    ]
    documents_with_ids = [(n, *document) for n, document in enumerate(documents)]
    catalog = [(point[0], *point) for point in points]
    folder = tmp_path_factory.mktemp("streets")
    return write_data_folder(
        folder,
        speed_docs=documents_with_ids,
        city_docs=documents_with_ids,
        tmc_catalog=catalog,
    )


@pytest.fixture
def loads_of(spark, data, monkeypatch):
    """Return a helper that runs a query, verifies its result and returns its stage metrics.

    The target task size is lowered so that the test data is treated as a large input.
    """
    monkeypatch.setattr("roadpulse.operators.layout._SMALL_BYTES_PER_CORE", 0)

    def profile_query(name: str) -> list[StageMetrics]:
        session = configure(spark.newSession())
        query = all_queries()[name]
        results = []
        session.conf.set(TASK_BYTES, "4000")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        stages = collect_stage_metrics(
            spark, lambda: results.append(query(session, data).toArrow())
        )
        sql = expected_sql(query)
        assert_same_rows(
            results[0], run_sql(sql, data) if sql else query(spark, data).toArrow()
        )
        assert results[0].num_rows > 0
        return stages

    return profile_query


def test_samples_are_not_shuffled_once_per_neighbour(loads_of):
    assert (
        sum(stage.rows_shuffled for stage in loads_of("neighbour_lag_correlation"))
        < 5 * N_SAMPLES
    )


def test_speed_estimation_shuffles_samples_only_once_after_building_series(loads_of):
    assert (
        sum(stage.rows_shuffled for stage in loads_of("estimate_unmeasured_speeds"))
        < 3 * N_SAMPLES
    )


@pytest.mark.parametrize(
    "name",
    [
        "week_over_week_speed",
        "smoothed_speed",
        "location_data_quality",
        "estimate_unmeasured_speeds",
        "impute_missing_speeds",
    ],
)
def test_shuffle_read_per_task_is_bounded_for_large_series(loads_of, name):
    assert (
        max(stage.rows_fetched / stage.n_tasks for stage in loads_of(name))
        < N_SAMPLES / 5
    )
