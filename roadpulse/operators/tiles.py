"""Geohash aggregations of speed documents for tile maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, explode, left, lit

from roadpulse.functions.clock import hour_start
from roadpulse.functions.geohash import (
    parent_tile_key,
    row_tile_key,
    tile_key_to_geohash,
)


def speed_tiles(documents: DataFrame, chars: int, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate documents per tile into ``geohash, *by, n_docs, avg_speed, lat, lon``, using unweighted means."""
    tiles = documents.groupBy(row_tile_key(chars), *by).agg(
        count("*").alias("n_docs"),
        avg("speed").alias("avg_speed"),
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
    )
    return tiles.select(
        tile_key_to_geohash(col("tile"), chars),
        *by,
        "n_docs",
        "avg_speed",
        "lat",
        "lon"
    )


def tile_pyramid(series: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Aggregate a speed series into hourly tiles at each of the given geohash lengths.

    Samples are pre-aggregated per location, hour and finest tile. Only these partial sums are exploded to the
    coarser levels. Means are computed last, so they are weighted by sample count rather than averaged over tiles.
    """
    max_len = max(lengths)
    sums = series.groupBy(
        row_tile_key(max_len),
        hour_start(col("window_end")).alias("hour_start"),
        "tmc_code",
    ).agg(
        count("*").alias("n"),
        *[F.sum(name).alias(name) for name in ("speed", "lat", "lon")]
    )
    levels = sums.withColumn("tile_chars", explode(lit(sorted(set(lengths)))))
    tile = parent_tile_key(col("tile"), col("tile_chars")).alias("tile")
    tiles = levels.groupBy(tile, "hour_start", "tile_chars").agg(
        F.sum("n").alias("n_samples"),
        count_distinct("tmc_code").alias("n_codes"),
        (F.sum("speed") / F.sum("n")).alias("avg_speed"),
        (F.sum("lat") / F.sum("n")).alias("lat"),
        (F.sum("lon") / F.sum("n")).alias("lon"),
    )
    geohash = left(tile_key_to_geohash(col("tile"), max_len), col("tile_chars"))
    return tiles.withColumn("tile", geohash).withColumnRenamed("tile", "geohash")
