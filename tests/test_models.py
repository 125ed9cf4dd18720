"""Test model accuracy on held-out windows and check for data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from roadpulse.models.day_shapes import cluster_shapes, daily_shapes
from roadpulse.plans.learning import queries
from tests.builders import (
    SERIES_SCHEMA,
    at,
    documents,
    frame,
    samples,
    write_data_folder,
)
from tests.support import assert_same_rows, rows, run_sql, require_sample_data_dir

SAMPLE_PAIRS_SQL = """
    WITH samples AS {{measured}}
    SELECT a.tmc_code, a.window_end AS made_at, a.speed, b.window_end AS made_for, b.speed AS later_speed
    FROM samples a JOIN samples b ON b.tmc_code = a.tmc_code AND b.window_end = a.window_end + INTERVAL 15 MINUTES"""


@pytest.fixture(scope="module")
def data() -> str:
    return require_sample_data_dir("sf0.01")


def rmse(result, column: str) -> float:
    predicted = result[column].to_numpy()
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return math.sqrt(np.mean((predicted - result["actual_speed"].to_numpy()) ** 2))


def generate_rush_hour_series(
    code: int, start_date: str, n_days: int, rng: random.Random, point=(48.0, 11.0)
) -> list[tuple]:
    """Generate daily samples from 06:00 to 13:00 at about 80 km/h, halving around 08:00 on weekdays."""
    series = []
    for day in (at(start_date) + timedelta(days=n, hours=6) for n in range(n_days)):
        dips = [
            0.5 * (day.weekday() < 5) * math.exp(-(((step - 24) / 9) ** 2))
            for step in range(84)
        ]
        series += samples(
            code,
            day.isoformat(),
            [80 * (1 - dip) * rng.gauss(1, 0.04) for dip in dips],
            point,
        )
    return series


def test_15_minute_forecast_beats_last_speed_baseline(spark, data):
    result = queries.forecast_speed_15_minutes(spark, data).toArrow()
    sql = f"""SELECT tmc_code, made_for AS window_end, later_speed AS actual_speed, speed AS last_speed
              FROM ({SAMPLE_PAIRS_SQL}) WHERE made_for >= '2025-03-13'"""
    assert_same_rows(result.drop_columns("predicted_speed"), run_sql(sql, data))
    assert rmse(result, "predicted_speed") < 0.9 * rmse(result, "last_speed")


def test_congestion_onset_risk_exceeds_auc_threshold(spark, data):
    result = queries.predict_congestion_onset(spark, data).toArrow()
    sql = f"""SELECT tmc_code, made_at AS window_end, later_speed < 20 AS turned_slow
              FROM ({SAMPLE_PAIRS_SQL}) WHERE made_at >= '2025-03-13' AND speed >= 20"""
    assert_same_rows(result.drop_columns("risk"), run_sql(sql, data))
    risk = result["risk"].to_numpy()
    labels = result["turned_slow"].to_numpy()
    assert ((risk >= 0) & (risk <= 1)).all()
    assert (risk[labels][:, None] > risk[~labels]).mean() > 0.75


def test_imputation_beats_location_mean_baseline(spark, data):
    result = queries.impute_missing_speeds(spark, data).toArrow()
    sql = """SELECT tmc_code, window_end, speed AS actual_speed,
                    avg(speed) FILTER (NOT is_held_out) OVER (PARTITION BY tmc_code) AS baseline_speed
             FROM (SELECT *, (tmc_code + epoch(window_end)::BIGINT // 300) % 10 = 0 AS is_held_out FROM {{measured}})
             QUALIFY is_held_out AND baseline_speed IS NOT NULL"""
    assert_same_rows(result.drop_columns("imputed_speed"), run_sql(sql, data))
    assert rmse(result, "imputed_speed") < 0.7 * rmse(result, "baseline_speed")


def later_than(cutoff: str):
    return lambda code, end: end > at(cutoff)


def is_held_out(code: int, end) -> bool:
    return (code + end.timestamp() // 300) % 10 == 0


@pytest.mark.parametrize(
    ("query", "column", "is_secret", "last_compared"),
    [
        (
            queries.forecast_speed_15_minutes,
            "predicted_speed",
            later_than("2025-03-12 23:45"),
            "2025-03-13 00:00",
        ),
        (
            queries.predict_congestion_onset,
            "risk",
            later_than("2025-03-13 08:00"),
            "2025-03-13 08:00",
        ),
        (queries.impute_missing_speeds, "imputed_speed", is_held_out, "2025-04-01"),
    ],
)
def test_future_and_held_out_speeds_do_not_leak(
    spark, tmp_path, query, column, is_secret, last_compared
):
    series = generate_rush_hour_series(1, "2025-03-10", 4, random.Random(10)) + samples(
        1, "2025-03-12 23:00", range(50, 74)
    )
    perturbed = [
        (code, end, lat, lon, speed + 40 * is_secret(code, end))
        for code, end, lat, lon, speed in series
    ]
    predictions = []
    for name, variant in (("plain", series), ("changed", perturbed)):
        result = query(
            spark, write_data_folder(tmp_path / name, speed_docs=documents(variant))
        )
        predictions.append(
            [
                value
                for end, value in rows(result, "window_end", column)
                if at(end) <= at(last_compared)
            ]
        )
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1], rel=1e-9)


def test_forecast_falls_back_to_last_speed_without_training_data(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        speed_docs=documents(samples(1, "2025-03-14 08:00", [10, 0, 1e300, 4, 5, 6])),
    )
    assert rows(
        queries.forecast_speed_15_minutes(spark, data_dir), "predicted_speed"
    ) == [(0,), (10,), (1e300,)]


def test_clustering_reduces_variance_and_assigns_nearest_centroid(
    spark, data, tmp_path
):
    sql = """SELECT tmc_code, hour(window_end) AS hour, avg(speed) / any_value(overall) AS value
             FROM (SELECT *, avg(speed) OVER (PARTITION BY tmc_code) AS overall FROM {{series}} WHERE speed > 0)
             GROUP BY ALL"""
    hourly_speeds = (
        run_sql(sql, data)
        .to_pandas()
        .pivot(index="tmc_code", columns="hour", values="value")
    )
    clustered_df = queries.cluster_daily_profiles(
        spark, data, shapes=f"{tmp_path}/shapes"
    )
    actual = clustered_df.toPandas().set_index("tmc_code").sort_index()
    assert actual["n_hours"].to_dict() == hourly_speeds.count(axis=1).to_dict()

    profiles = hourly_speeds.fillna(1.0)
    labels = actual["cluster_no"].to_numpy()
    sq_distances = (
        (profiles.to_numpy()[:, None] - profiles.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).all()
    assert (
        sq_distances.min(axis=1).sum()
        < 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    stored = rows(
        spark.read.parquet(f"{tmp_path}/shapes"),
        "cluster_no",
        "hour_of_day",
        "relative_speed",
    )
    centroids = (
        profiles.groupby(labels)
        .mean()
        .reindex(columns=range(24), fill_value=1.0)
        .stack()
        .to_dict()
    )
    assert {row[:2]: row[2] for row in stored} == pytest.approx(centroids)


def test_proportional_profiles_share_a_cluster(spark):
    speeds_by_code = {1: [30, 60], 2: [50, 100], 3: [60, 30]}
    series = [
        sample
        for code, speeds in speeds_by_code.items()
        for sample in samples(code, "08:55", speeds)
    ]
    labels = dict(
        rows(
            cluster_shapes(daily_shapes(frame(spark, SERIES_SCHEMA, series)), 4),
            "tmc_code",
            "cluster_no",
        )
    )
    assert labels[1] == labels[2] != labels[3]
