"""Exact nearest-rank percentiles: percentile p is the smallest value with at least p% of values at or below it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from roadpulse.operators.layout import prepare_lookup_table

_TOP_BAND_KMH = 255.0


def with_rank(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add each row's ``rank`` by ``value_column`` and its ``group_size``. Each group is sorted in a single task."""
    window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {"rank": row_number().over(window), "group_size": count("*").over(full_window)}
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for a percentile of ``value_column``. Requires ``rank`` and ``group_size``."""
    return F.min(when(col("rank") == _percentile_rank(percent), col(value_column)))


def speed_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return ``keys`` and a ``p<percent>`` column for each percentile of ``speed``, for groups of any size.

    A histogram with 1 km/h bins locates each percentile, so only the distinct speeds in the matching
    bins are shuffled and sorted. ``df`` is scanned twice.
    """
    speed_bin = floor(least(greatest("speed", lit(0.0)), lit(_TOP_BAND_KMH)))
    binned = df.select(*keys, "speed", speed_bin.alias("band"))
    bin_window = Window.partitionBy(*keys).orderBy("band")
    histogram = (
        binned.groupBy(*keys, "band")
        .count()
        .select(
            *keys,
            "band",
            (F.sum("count").over(bin_window) - col("count")).alias("below"),
            col("count").alias("in_band"),
            F.sum("count").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    rank_in_bin = [
        (_percentile_rank(percent) - col("below")).between(1, col("in_band"))
        for percent in percents
    ]
    target_bins = prepare_lookup_table(
        histogram.filter(array_contains(array(*rank_in_bin), True))
    )
    counts = (
        binned.join(target_bins, [*keys, "band"])
        .groupBy(*keys, "band", "below", "group_size", "speed")
        .count()
    )
    speed_window = Window.partitionBy(*keys, "band").orderBy("speed")
    ranked = counts.withColumn(
        "last_rank", col("below") + F.sum("count").over(speed_window)
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                when(col("last_rank") >= _percentile_rank(percent), col("speed"))
            ).alias(f"p{percent}")
            for percent in percents
        ]
    )


def _percentile_rank(percent: int) -> Column:
    if not 1 <= percent <= 100:
        raise ValueError(f"a percentile lies from 1 to 100, not {percent}")
    return expr(f"(group_size * {percent} + 99) div 100")
