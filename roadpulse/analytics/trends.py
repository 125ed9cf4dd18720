"""Time series analysis of per-location speeds. All functions take a speed series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    try_divide,
    unix_seconds,
    when,
)

from roadpulse.functions.clock import (
    DAY_S,
    HOUR_S,
    WEEK_S,
    WINDOW_S,
    add_seconds,
    utc_date,
)
from roadpulse.operators.documents import SAMPLE_KEY
from roadpulse.operators.layout import repartition_by_size
from roadpulse.operators.timeline import by_time, in_time_blocks, with_context

# After this many half-lives a sample's weight decays to 2^-96, far below double precision.
_LOOKBACK_HALF_LIVES = 96
# Weights within a block are no smaller than 2^-(384 + 96), so they cannot underflow a double.
_BLOCK_HALF_LIVES = 384
_FIT_TOLERANCE = 1e-6


def compare_week_over_week(series: DataFrame) -> DataFrame:
    """Compare each location's daily mean speed with the mean of the same windows exactly one week earlier."""
    # Using lag per location and time of week finds all pairs in one scan and avoids a self-join.
    epoch_s = unix_seconds("window_end")
    second_of_week = pmod(epoch_s, lit(WEEK_S))
    with_weekday = series.select(
        *SAMPLE_KEY, "speed", floor(second_of_week / DAY_S).alias("weekday")
    )
    weekly_window = Window.partitionBy("tmc_code", "weekday", second_of_week).orderBy(
        "window_end"
    )
    prior_speed = when(
        epoch_s - lag(epoch_s).over(weekly_window) == WEEK_S,
        lag("speed").over(weekly_window),
    )
    pairs = (
        repartition_by_size(with_weekday, "tmc_code", "weekday")
        .select(*SAMPLE_KEY, col("speed").alias("now"), prior_speed.alias("prior"))
        .dropna()
    )
    daily_means = pairs.groupBy(
        "tmc_code", utc_date(col("window_end")).alias("speed_date")
    ).agg(
        count("*").alias("n_pairs"),
        avg("now").alias("speed"),
        avg("prior").alias("prior_speed"),
    )
    return daily_means.withColumn("speed_ratio", try_divide("speed", "prior_speed"))


def fill_gaps(series: DataFrame, max_gap_s: int) -> DataFrame:
    """Fill gaps of up to ``max_gap_s`` by linear interpolation, flagging the added rows with ``is_filled``."""
    lead_cols = {
        "gap_s": lead("second").over(by_time()) - col("second"),
        "next_speed": lead("speed").over(by_time()),
    }
    gap = col("gap_s")
    offset = col("step_s")
    speed = col("speed")
    offsets = sequence(
        lit(0), when(gap <= max_gap_s, gap - 1).otherwise(0), lit(WINDOW_S)
    )
    interpolated = speed + (col("next_speed") - speed) * offset / gap
    return (
        with_context(series, lead_cols, after_s=max_gap_s)
        .withColumn("step_s", explode(offsets))
        .select(
            "tmc_code",
            add_seconds(col("window_end"), offset).alias("window_end"),
            when(offset > 0, interpolated).otherwise(speed).alias("speed"),
            (offset > 0).alias("is_filled"),
        )
    )


def smooth_series(
    series: DataFrame, half_life_s: int, reset_gap_s: int = HOUR_S
) -> DataFrame:
    """Compute each sample's trailing ``hour_mean`` and exponentially weighted moving average ``smooth_speed``.

    Smoothing resets after a gap longer than ``reset_gap_s``. The recurrence is unrolled into a running
    sum: each sample's contribution is scaled to the end of its block, summed, and scaled back.
    """
    block_s = _BLOCK_HALF_LIVES * half_life_s
    epoch_s = col("second")
    gap = col("gap_s")
    decay = when(gap <= reset_gap_s, F.pow(0.5, gap / half_life_s))
    scale = F.pow(0.5, ((col("block") + 1) * block_s - epoch_s) / half_life_s)
    cumulative_window = by_time("stretch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        in_time_blocks(
            series,
            before_s=max(_LOOKBACK_HALF_LIVES * half_life_s, HOUR_S),
            block_s=block_s,
        )
        .withColumns(
            {
                "gap_s": epoch_s - lag(epoch_s).over(by_time()),
                "hour_mean": avg("speed").over(by_time().rangeBetween(1 - HOUR_S, 0)),
            }
        )
        .withColumns({"scale": scale, "carried": decay})
        .withColumn("stretch", count_if(col("carried").isNull()).over(by_time()))
        .withColumn(
            "part", (1 - coalesce("carried", lit(0.0))) * col("speed") * col("scale")
        )
        .withColumn(
            "smooth_speed", F.sum("part").over(cumulative_window) / col("scale")
        )
        .filter("is_own")
        .select(*SAMPLE_KEY, "hour_mean", "smooth_speed")
    )


def detect_level_shifts(series: DataFrame, min_days: int) -> DataFrame:
    """Find the best change point in each location's daily mean speed, with at least ``min_days`` on each side.

    Minimizing the within-segment squared error is equivalent to maximizing the between-segment sum of squares,
    which running sums give for all splits in one pass. Ties go to the earliest date. The window functions
    process only one row per location and day.
    """
    daily_means = series.groupBy(
        "tmc_code", utc_date(col("window_end")).alias("shift_date")
    ).agg(avg("speed").alias("speed"))
    location_window = Window.partitionBy("tmc_code")
    preceding_window = location_window.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = daily_means.withColumns(
        {
            "n_days": count("*").over(location_window),
            "total": F.sum("speed").over(location_window),
            "n_before": count("*").over(preceding_window),
            "total_before": F.sum("speed").over(preceding_window),
        }
    )
    n_before = col("n_before")
    n_after = col("n_days") - col("n_before")
    mean_before = col("total_before") / n_before
    mean_after = (col("total") - col("total_before")) / n_after
    return (
        sums.filter(least(n_before, n_after) >= min_days)
        .withColumn(
            "gain",
            n_before * n_after / col("n_days") * F.pow(mean_before - mean_after, 2),
        )
        .withColumn("best_gain", F.max("gain").over(location_window))
        .filter(col("gain") >= col("best_gain") - _FIT_TOLERANCE)
        .groupBy("tmc_code", "n_days")
        .agg(
            F.min("shift_date").alias("shift_date"),
            min_by(mean_before, "shift_date").alias("speed_before"),
            min_by(mean_after, "shift_date").alias("speed_after"),
        )
    )
