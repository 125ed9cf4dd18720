"""Tests that compare approximate aggregates and samples with exact results."""

import pytest

from roadpulse.analytics.maps import sample_per_tile
from roadpulse.plans.events.queries import (
    approx_distinct_coverage,
    approx_speed_percentiles,
)
from roadpulse.plans.maps.queries import (
    approx_trailing_week_percentiles,
    sample_map_points,
)
from roadpulse.sources.data_folder import DataFolder
from tests.odd_data import write_edge_case_folder
from tests.support import rows, run_sql, require_sample_data_dir


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request, tmp_path_factory) -> str:
    return (
        require_sample_data_dir("sf0.01")
        if request.param == "sample"
        else write_edge_case_folder(tmp_path_factory.mktemp("odd"))
    )


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"{sql} ORDER BY ALL", data_dir).to_pylist()
    ]


def test_approx_percentiles_are_within_one_percentile(spark, data):
    sql = """
        SELECT tmc_code, count(*), quantile_disc(speed, [.14, .49, .84]), quantile_disc(speed, [.16, .51, .86])
        FROM speed_events WHERE speed >= 0 GROUP BY ALL"""
    for actual, (*key, lower_bounds, upper_bounds) in zip(
        rows(approx_speed_percentiles(spark, data)),
        query_exact_rows(sql, data),
        strict=True,
    ):
        assert list(actual[:2]) == key
        assert all(
            lower <= estimate <= upper
            for lower, estimate, upper in zip(lower_bounds, actual[2:], upper_bounds)
        )


def test_distinct_counts_are_within_five_percent(spark, data):
    sql = """
        SELECT hash[:3], period, count(*), count(DISTINCT tmc_code), count(DISTINCT mid),
               count(DISTINCT (mid, tmc_code, ts_ms))
        FROM (SELECT *, unnest([epoch_ms(ts_ms)::DATE::VARCHAR, 'all']) AS period
              FROM {{with_geohash rows=speed_events}})
        GROUP BY ALL"""
    for actual, expected in zip(
        rows(approx_distinct_coverage(spark, data)),
        query_exact_rows(sql, data),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_trailing_week_percentiles_are_within_a_quarter_kmh(spark, data):
    sql = """
        WITH samples AS {{measured}},
        tiled AS (SELECT hash[:5] AS tile, window_end::DATE AS day, speed FROM {{with_geohash rows=samples}})
        SELECT tile, period.day, count(*), quantile_disc(speed, 0.5), quantile_disc(speed, 0.85)
        FROM (SELECT DISTINCT tile, day FROM tiled) period JOIN tiled USING (tile)
        WHERE tiled.day BETWEEN period.day - 6 AND period.day GROUP BY ALL"""
    for actual, expected in zip(
        rows(approx_trailing_week_percentiles(spark, data)),
        query_exact_rows(sql, data),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], abs=0.25)


def test_stratified_sample_is_complete_weighted_and_unbiased(spark, data):
    sql = """
        WITH readable AS {{documents}},
        tiled AS (SELECT *, hash[:5] AS geohash, count(*) OVER (PARTITION BY geohash) AS n
                  FROM {{with_geohash rows=readable}}),
        tiles AS (
            SELECT list_sort(list(pick_no) FILTER (pick_no > 0)) = range(1, least(n, 50) + 1)
                   AND count(*) = n AND abs(sum(weight) - n) < 1e-6 AS is_whole
            FROM tiled LEFT JOIN drawn USING (geohash, doc_id, speed) GROUP BY geohash, n)
        SELECT (SELECT bool_and(coalesce(is_whole, false)) FROM tiles) AS is_whole,
               sum(weight * speed) / sum(weight) - (SELECT avg(speed) FROM tiled) AS bias,
               sqrt(sum(weight ** 2)) / sum(weight) * (SELECT stddev(speed) FROM tiled) AS standard_error
        FROM drawn"""
    (sample_stats,) = run_sql(
        sql, data, drawn=sample_map_points(spark, data).toArrow()
    ).to_pylist()
    assert sample_stats["is_whole"]
    assert abs(sample_stats["bias"]) < 3 * sample_stats["standard_error"]


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    documents_df = DataFolder(spark, require_sample_data_dir("sf0.001")).documents()
    sampled_rows = rows(sample_per_tile(documents_df, chars=5, size=20))
    assert (
        rows(sample_per_tile(documents_df.repartition(7, "speed"), chars=5, size=20))
        == sampled_rows
    )
    assert rows(sample_per_tile(documents_df, chars=5, size=20, seed=1)) != sampled_rows
