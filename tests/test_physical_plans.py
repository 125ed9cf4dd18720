"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, rand, when

from roadpulse.operators.catalog import current_points, locate_readings
from roadpulse.operators.layout import prepare_lookup_table, spread
from roadpulse.plans.registry import all_queries
from roadpulse.sources.speed_index import read_speed_index, write_speed_index
from tests.builders import SERIES_SCHEMA, frame, samples
from tests.support import require_sample_data_dir


@pytest.fixture
def explained(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, explained):
    return lambda name: explained(
        all_queries()[name](spark, require_sample_data_dir("sf0.001"))
    )


def count_shuffles(plan: str) -> int:
    """Count required shuffles, excluding the explicit repartition that parallelizes a small file."""
    return plan.count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize(
    "name", ["window_average_speed", "multi_size_windows", "dedup_events"]
)
def test_event_queries_partially_aggregate_before_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 1 and "partial_" in plan.partition("Exchange")[2]
    assert "Python" not in plan


def test_window_average_prunes_roadway_column(plan_of):
    assert "mid" not in re.search("ReadSchema: .*", plan_of("window_average_speed"))[0]


def test_bounding_box_filter_is_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[.*?]", plan_of("filter_events_by_box")
    )[0]
    assert (
        "GreaterThanOrEqual(lat,34.5)" in pushed_filters
        and "LessThanOrEqual(lon,18.0)" in pushed_filters
    )


def test_locate_readings_parses_json_once_without_shuffle(plan_of):
    plan = plan_of("locate_readings")
    assert count_shuffles(plan) == 0 and "BroadcastHashJoin" in plan
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_messages_are_decoded_once(plan_of):
    assert plan_of("to_speed_documents").count("ArrowEvalPython") == 1


def test_document_timestamps_are_parsed_once(plan_of):
    plan = plan_of("search_index_by_date")
    assert (plan.count("as timestamp)"), plan.count("as timestamp_ntz)")) == (1, 1)


def test_time_range_filter_is_pushed_down_for_string_timestamps(plan_of):
    assert "GreaterThanOrEqual(end_text,2025-03-07)" in plan_of("search_index_by_date")


@pytest.mark.parametrize("name", ["daily_slowest_locations", "sample_map_points"])
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["smoothed_speed", "fill_short_gaps", "speed_anomalies", "typical_speed_profile"],
)
def test_series_analyses_add_one_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 2


def test_time_range_prunes_index_partitions(spark, tmp_path, explained):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "23:50", [1, 2, 3])), tmp_path
    )
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "2024-01-03 10:00", [4])), tmp_path
    )
    one_day_df = read_speed_index(
        spark, tmp_path, start="2024-01-02", end="2024-01-02 23:55"
    )
    assert [file.split("/")[-2] for file in one_day_df.inputFiles()] == [
        "index_date=2024-01-02"
    ]
    assert "GreaterThanOrEqual(window_end" in explained(one_day_df)


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**9)
    assert spread(large_df, "id") is large_df
    assert spread(spark.range(100, numPartitions=1), "id").rdd.getNumPartitions() > 1


def test_lookup_table_rejects_variable_width_columns(spark):
    with pytest.raises(TypeError):
        prepare_lookup_table(spark.range(1).select(lit("text")))


def test_hot_key_uses_skew_join_above_broadcast_threshold(large_spark, explained):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_spark.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    large_spark.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_key = (
        when(col("id") % 3 == 0, 7).otherwise(col("id") % 5000).alias("tmc_code")
    )
    readings_df = large_spark.range(60_000, numPartitions=8).select(
        skewed_key, rand(1).alias("speed")
    )
    catalog_df = large_spark.range(5000).selectExpr(
        "id AS entry_id", "id % 4999 AS tmc_code", "1d AS lat", "2d AS lon"
    )
    result_df = (
        locate_readings(readings_df, current_points(catalog_df))
        .groupBy("tmc_code")
        .agg(avg("speed"))
    )
    result_df.collect()
    plan = explained(result_df)
    assert "skew=true" in plan and "Broadcast" not in plan
