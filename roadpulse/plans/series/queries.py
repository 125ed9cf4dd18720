"""Time-series queries on per-location speeds."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.profiles import (
    detect_anomalies,
    detect_congestion,
    compute_reliability,
    compute_speed_profile,
)
from roadpulse.analytics.trends import (
    fill_gaps,
    detect_level_shifts,
    smooth_series,
    compare_week_over_week,
)
from roadpulse.functions.clock import MINUTE_S
from roadpulse.sources.data_folder import DataFolder


def typical_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's typical speed by hour of day, for weekdays and weekends."""
    return compute_speed_profile(DataFolder(spark, data_dir).measured_series())


def speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's free-flow speed, and its average and tail travel times relative to free flow."""
    return compute_reliability(DataFolder(spark, data_dir).series())


def congestion_episodes(
    spark: SparkSession, data_dir: str, min_windows: int = 3
) -> DataFrame:
    """Find periods when a location stayed below half its free-flow speed for at least ``min_windows`` windows."""
    return detect_congestion(DataFolder(spark, data_dir).measured_series(), min_windows)


def week_over_week_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds per location and day with the same windows one week earlier."""
    return compare_week_over_week(DataFolder(spark, data_dir).measured_series())


def speed_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 5
) -> DataFrame:
    """Find windows whose speed is an outlier for the location and time of day."""
    return detect_anomalies(
        DataFolder(spark, data_dir).measured_series(),
        min_samples=10,
        deviations=deviations,
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Fill short gaps in the speed series by interpolating the missing windows."""
    return fill_gaps(
        DataFolder(spark, data_dir).measured_series(), max_gap_minutes * MINUTE_S
    )


def smoothed_speed(
    spark: SparkSession, data_dir: str, half_life_minutes: int = 15
) -> DataFrame:
    """Compute a trailing one-hour moving average and an exponentially smoothed speed for each location."""
    return smooth_series(
        DataFolder(spark, data_dir).measured_series(), half_life_minutes * MINUTE_S
    )


def speed_level_shift(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find the day of each location's largest speed level shift, e.g. due to road works or a new speed limit."""
    return detect_level_shifts(DataFolder(spark, data_dir).measured_series(), min_days)
