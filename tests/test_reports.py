"""Test reports on inputs small enough to verify by hand."""

import pytest

from roadpulse.plans.feed.queries import feed_staleness
from roadpulse.plans.maps.queries import district_congestion_level, tile_pyramid_by_hour
from roadpulse.plans.network.queries import active_bottlenecks
from tests.builders import (
    at,
    body,
    documents,
    item,
    make_roadway,
    samples,
    write_data_folder,
)
from tests.support import rows


def poll(snapshot_id: int, fetched_at: str, measured_at: str, *items) -> tuple:
    return (
        snapshot_id,
        1,
        at(fetched_at),
        body(make_roadway("m", at(measured_at).isoformat(), *items)),
    )


def test_reading_is_stale_only_when_age_exceeds_tolerance(spark, tmp_path):
    snapshots = [
        poll(1, "10:01", "10:00", item(1, 50, 50)),
        poll(2, "10:03", "10:00", item(1, 50)),
    ]
    report_df = feed_staleness(
        spark, write_data_folder(tmp_path, flow_snapshots=snapshots)
    )
    assert rows(report_df, "n_readings", "n_stale", "avg_age_s", "max_age_s") == [
        (3, 1, 100, 180)
    ]


def test_bottleneck_is_detected_where_speed_recovers(spark, tmp_path):
    snapshots = [
        poll(1, "10:01", "10:01", item(1, 10), item(2, 12), item(3, 62)),
        poll(2, "10:06", "10:06", item(1, 60), item(2, 60), item(3, 90)),
    ]
    catalog = [(code, code, 48.0, 11 + code / 100) for code in (1, 2, 3)]
    report_df = active_bottlenecks(
        spark,
        write_data_folder(tmp_path, flow_snapshots=snapshots, tmc_catalog=catalog),
    )
    assert rows(
        report_df, "from_code", "to_code", "n_windows", "n_active", "avg_gain"
    ) == [(2, 3, 2, 1, 50)]


def test_congestion_level_is_extra_travel_time_relative_to_free_flow(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, speed_docs=documents(samples(1, "10:00", [60, 60, 40, 20, 0]))
    )
    report_df = district_congestion_level(spark, data_dir)
    assert rows(report_df, "n_samples", "congestion_level", "congested_share") == [
        (4, (0.5 + 2) / 4, 0.25)
    ]


def test_parent_tile_average_is_weighted_by_sample_count(spark, tmp_path):
    series = samples(1, "10:00", [10, 20, 30], (1.0, 1.0)) + samples(
        2, "10:55", [100, 7], (9.0, 1.0)
    )
    tiles_df = tile_pyramid_by_hour(
        spark, write_data_folder(tmp_path, speed_docs=documents(series)), lengths=(1, 2)
    )
    assert rows(
        tiles_df, "geohash", "hour_start", "n_samples", "n_codes", "avg_speed", "lat"
    ) == [
        ("s", "2024-01-01 10:00:00", 4, 2, 40, pytest.approx(3)),
        ("s", "2024-01-01 11:00:00", 1, 1, 7, 9),
        ("s0", "2024-01-01 10:00:00", 3, 1, 20, 1),
        ("s1", "2024-01-01 10:00:00", 1, 1, 100, 9),
        ("s1", "2024-01-01 11:00:00", 1, 1, 7, 9),
    ]
