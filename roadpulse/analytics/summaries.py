"""Analytics based on mergeable sketches, counts and histograms that are pre-aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    rint,
    sequence,
    timestamp_millis,
    when,
    xxhash64,
)

from roadpulse.functions.clock import utc_date
from roadpulse.functions.geo import has_valid_point
from roadpulse.functions.geohash import row_tile_key, tile_key_to_geohash
from roadpulse.operators.documents import filter_measured_speeds
from roadpulse.operators.events import EVENT_KEY

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
_DISTINCT_KEYS = {"codes": ("tmc_code",), "roadways": ("mid",), "identities": EVENT_KEY}
_BIN_WIDTH_KMH = 0.5


def estimate_percentiles(events: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return the measured event count and approximate speed percentiles (``p<percent>``) per location."""
    estimates = percentile_approx(
        "speed", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    stats = (
        filter_measured_speeds(events)
        .groupBy("tmc_code")
        .agg(count("*").alias("n_events"), estimates.alias("p"))
    )
    percentile_cols = [
        col("p")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return stats.select("tmc_code", "n_events", *percentile_cols)


def find_heavy_hitters(events: DataFrame, k: int) -> DataFrame:
    """Return ``tmc_code, n_events, n_total`` for codes that account for more than ``1 / k`` of all events.

    Counts are exact. Partial aggregation leaves one counter per code in each task, so a sketch would save little.
    """
    counts = events.groupBy("tmc_code").agg(count("*").alias("n_events"))
    with_total = counts.withColumn("n_total", lit(events.count()).cast("bigint"))
    return with_total.filter(col("n_events") * k > col("n_total"))


def coverage_sketches(events: DataFrame, precision: int) -> DataFrame:
    """Return the event count and HyperLogLog sketches of codes, roadways and event keys per tile and date."""
    tiled = events.filter(has_valid_point()).select(
        row_tile_key(precision),
        utc_date(timestamp_millis("ts_ms")).alias("event_date"),
        *[xxhash64(*columns).alias(name) for name, columns in _DISTINCT_KEYS.items()],
    )
    daily_sketches = tiled.groupBy("tile", "event_date").agg(
        count("*").alias("n_events"),
        *[hll_sketch_agg(name, _HLL_BITS).alias(name) for name in _DISTINCT_KEYS],
    )
    return daily_sketches.select(
        tile_key_to_geohash(col("tile"), precision), *daily_sketches.columns[1:]
    )


def estimate_distinct_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from :func:`coverage_sketches` per tile and ``period`` (each date, plus ``all``)."""
    periods = explode(array(col("event_date").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("geohash", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
                for name in _DISTINCT_KEYS
            ],
        )
    )


def daily_histograms(series: DataFrame, precision: int) -> DataFrame:
    """Return histograms as ``geohash, speed_date, speed, n_samples``, with speeds binned to the nearest 0.5 km/h."""
    bins = series.groupBy(
        row_tile_key(precision),
        utc_date(col("window_end")).alias("speed_date"),
        (rint(col("speed") / _BIN_WIDTH_KMH) * _BIN_WIDTH_KMH).alias("speed"),
    ).agg(count("*").alias("n_samples"))
    return bins.select(tile_key_to_geohash(col("tile"), precision), *bins.columns[1:])


def compute_trailing_percentiles(
    histograms: DataFrame, n_days: int, percents: Sequence[int]
) -> DataFrame:
    """Compute percentiles over the trailing ``n_days`` for each tile and date in :func:`daily_histograms`.

    The window includes the date itself. Ranks are exact, so estimates are within 0.25 km/h of the true percentile.
    """
    tile_date_key = ["geohash", "speed_date"]
    merged = (
        histograms.withColumn("age", explode(sequence(lit(0), lit(n_days - 1))))
        .groupBy("geohash", date_add("speed_date", "age").alias("speed_date"), "speed")
        .agg(F.sum("n_samples").alias("n"), F.min("age").alias("age"))
        .withColumn(
            "at_or_below",
            F.sum("n").over(Window.partitionBy(*tile_date_key).orderBy("speed")),
        )
        .withColumn("n_samples", F.sum("n").over(Window.partitionBy(*tile_date_key)))
    )
    estimates = [
        F.min(
            when(100 * col("at_or_below") >= percent * col("n_samples"), col("speed"))
        ).alias(f"p{percent}")
        for percent in percents
    ]
    trailing_stats = merged.groupBy(*tile_date_key, "n_samples").agg(
        *estimates, F.min("age").alias("youngest")
    )
    return trailing_stats.filter("youngest = 0").drop("youngest")
