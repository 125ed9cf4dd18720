"""Windowed aggregations over an event stream. Each row is emitted once, when its window closes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, try_divide

from roadpulse.functions.clock import WINDOW_MINUTES, hour_of_day
from roadpulse.functions.geo import has_valid_point
from roadpulse.functions.geohash import row_tile_key, tile_key_to_geohash
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.windows import (
    first_point,
    keyed_windows,
    aggregate_per_window,
    time_window,
    window_end,
)


def window_means(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Return the mean speed per location and tumbling window as ``tmc_code, window_end, n_events, speed``."""
    return aggregate_per_window(
        events,
        count("*").alias("n_events"),
        avg("speed").alias("speed"),
        minutes=minutes,
    )


def sliding_means(
    events: DataFrame, minutes: int = 15, slide_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate like :func:`window_means`, but over sliding windows that start every ``slide_minutes``."""
    means = keyed_windows(events, minutes, slide_minutes).agg(
        count("*").alias("n_events"), avg("speed").alias("speed")
    )
    return means.select("tmc_code", window_end(), "n_events", "speed")


def tile_speeds(events: DataFrame, chars: int = 6, minutes: int = 15) -> DataFrame:
    """Average the locations' five-minute mean speeds per geohash tile and window of ``minutes``.

    Averaging the means gives high-volume locations no more weight than low-volume ones.
    """
    location_means = keyed_windows(events).agg(
        first_point("event_id"), avg("speed").alias("speed")
    )
    tile_means = (
        location_means.select("window", "first.lat", "first.lon", "speed")
        .filter(has_valid_point())
        .groupBy(row_tile_key(chars), time_window("window", minutes))
        .agg(count("*").alias("n_docs"), avg("speed").alias("avg_speed"))
    )
    return tile_means.select(
        tile_key_to_geohash(col("tile"), chars), window_end(), "n_docs", "avg_speed"
    )


def versus_typical(events: DataFrame, typical_speeds: DataFrame) -> DataFrame:
    """Left-join each window mean to its ``typical_speed`` on ``tmc_code`` and ``hour_of_day``, and add their ratio."""
    means = window_means(events).withColumn(
        "hour_of_day", hour_of_day(col("window_end"))
    )
    joined = means.join(
        prepare_lookup_table(typical_speeds), ["tmc_code", "hour_of_day"], "left"
    )
    ratio = try_divide("speed", "typical_speed").alias("speed_ratio")
    return joined.select("tmc_code", "window_end", "speed", "typical_speed", ratio)
