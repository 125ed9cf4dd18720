"""Per-location speed baselines, anomalies and congestion metrics. All functions take a speed series.

A *slot* is a combination of location, weekday/weekend flag and hour of day. A slot grows by only one hour of
samples per day, so a plain sort is enough for its percentiles, unlike those over a location's full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, greatest, lit, when

from roadpulse.functions.clock import hour_of_day, hour_start, is_weekend, utc_date
from roadpulse.functions.geohash import row_tile_key, tile_key_to_geohash
from roadpulse.operators.documents import SAMPLE_KEY
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.percentiles import percentile, speed_percentiles, with_rank
from roadpulse.operators.timeline import find_runs
from roadpulse.session import staged

_SLOT_KEY = ["tmc_code", "is_weekend", "hour_of_day"]
# Tolerance for floating-point rounding error in speed comparisons.
_EPSILON_KMH = 1e-6


def compute_speed_profile(series: DataFrame) -> DataFrame:
    """Return the sample count, day count, mean speed and exact p15, p50 and p85 speeds for each slot."""
    return (
        with_rank(_with_slot_columns(series), _SLOT_KEY, "speed")
        .groupBy(*_SLOT_KEY)
        .agg(
            count("*").alias("n_samples"),
            count_distinct(utc_date(col("window_end"))).alias("n_days"),
            avg("speed").alias("avg_speed"),
            *[
                percentile("speed", percent).alias(f"p{percent}")
                for percent in (15, 50, 85)
            ],
        )
    )


def compute_hourly_means(series: DataFrame) -> DataFrame:
    """Return the mean speed across all dates as ``tmc_code, hour_of_day, typical_speed``."""
    hour = hour_of_day(col("window_end")).alias("hour_of_day")
    return series.groupBy("tmc_code", hour).agg(avg("speed").alias("typical_speed"))


def detect_anomalies(
    series: DataFrame, min_samples: int, deviations: float
) -> DataFrame:
    """Return samples more than ``deviations`` median absolute deviations (MAD) from their slot's median."""
    slot_window = Window.partitionBy(*_SLOT_KEY)
    with_deviation = (
        with_rank(_with_slot_columns(series), _SLOT_KEY, "speed")
        .filter(col("group_size") >= min_samples)
        .withColumn("usual_speed", percentile("speed", 50).over(slot_window))
        .withColumn("deviation", F.abs(col("speed") - col("usual_speed")))
    )
    return (
        with_rank(with_deviation, _SLOT_KEY, "deviation")
        .withColumn("usual_deviation", percentile("deviation", 50).over(slot_window))
        .filter(col("deviation") > deviations * col("usual_deviation") + _EPSILON_KMH)
        .select(*SAMPLE_KEY, "speed", "usual_speed", "usual_deviation")
    )


def compute_reliability(series: DataFrame) -> DataFrame:
    """Compute each location's free-flow speed (p85) and reliability indexes from its positive speeds.

    The travel time index is the ratio of mean to free-flow travel time. The planning time index is the ratio
    of travel time at the p5 speed to free-flow travel time.
    """
    moving = staged(
        series.filter("speed > 0").select("tmc_code", "speed"), "moving-samples"
    )
    paces = moving.groupBy("tmc_code").agg(
        count("*").alias("n_samples"), avg(1 / col("speed")).alias("pace")
    )
    return paces.join(
        speed_percentiles(moving, ["tmc_code"], [5, 85]), "tmc_code"
    ).select(
        "tmc_code",
        "n_samples",
        col("p85").alias("free_flow_speed"),
        (col("p85") * col("pace")).alias("travel_time_index"),
        (col("p85") / col("p5")).alias("planning_time_index"),
    )


def detect_congestion(series: DataFrame, min_windows: int) -> DataFrame:
    """Find runs of at least ``min_windows`` windows in which a location stayed below half its free-flow speed."""
    samples = staged(series.select(*SAMPLE_KEY, "speed"), "samples")
    free_flow = prepare_lookup_table(speed_percentiles(samples, ["tmc_code"], [85]))
    speed = col("speed")
    episodes = find_runs(
        samples.join(free_flow, "tmc_code"),
        state=when(speed < col("p85") / 2, True),
        min_windows=min_windows,
        totals={"min_speed": (F.min, speed), "total": (F.sum, speed)},
    )
    return episodes.withColumn("avg_speed", col("total") / col("n_windows")).drop(
        "total"
    )


def congestion_level(series: DataFrame, precision: int) -> DataFrame:
    """Compute the mean delay relative to free flow and the share of congested samples per tile and hour.

    Each positive speed is normalized by its location's free-flow speed, so streets and motorways are
    comparable. A level of 0.3 means 30% more travel time; speeds above free flow count as zero delay.
    """
    hour = hour_start(col("window_end")).alias("hour_start")
    moving = staged(
        series.filter("speed > 0").select(
            "tmc_code", "speed", row_tile_key(precision), hour
        ),
        "moving-samples",
    )
    speed, free_flow = col("speed"), col("p85")
    levels = (
        moving.join(
            prepare_lookup_table(speed_percentiles(moving, ["tmc_code"], [85])),
            "tmc_code",
        )
        .groupBy("tile", "hour_start")
        .agg(
            count("*").alias("n_samples"),
            avg(greatest(free_flow / speed - 1, lit(0.0))).alias("congestion_level"),
            avg((speed < free_flow / 2).cast("int")).alias("congested_share"),
        )
    )
    return levels.select(
        tile_key_to_geohash(col("tile"), precision), *levels.columns[1:]
    )


def _with_slot_columns(series: DataFrame) -> DataFrame:
    window_end = col("window_end")
    return series.withColumns(
        {"is_weekend": is_weekend(window_end), "hour_of_day": hour_of_day(window_end)}
    )
