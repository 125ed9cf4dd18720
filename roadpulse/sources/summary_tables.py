"""Pre-aggregated tables that serve maps and reports without rescanning the events or the index.

They are partitioned by date, so a daily job overwrites only the dates it has computed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadpulse.functions.clock import utc_date
from roadpulse.sources.table import Table

_PYRAMID_SCHEMA = (
    "geohash string, hour_start timestamp, tile_chars int, "
    "n_samples bigint, n_codes bigint, avg_speed double, lat double, lon double, tile_date date"
)


def coverage_table(spark: SparkSession, path: str) -> Table:
    """Open the table that stores the output of :func:`roadpulse.analytics.summaries.coverage_sketches`."""
    schema = "geohash string, event_date date, n_events bigint, codes binary, roadways binary, identities binary"
    return Table(spark, path, schema, partition_by="event_date")


def histogram_table(spark: SparkSession, path: str) -> Table:
    """Open the table that stores the output of :func:`roadpulse.analytics.summaries.daily_histograms`."""
    schema = "geohash string, speed_date date, speed double, n_samples bigint"
    return Table(spark, path, schema, partition_by="speed_date")


def write_tile_pyramid(tiles: DataFrame, path: str) -> None:
    """Write :func:`roadpulse.operators.tiles.tile_pyramid` to a new folder, partitioned by geohash length and date."""
    partition_cols = ["tile_chars", "tile_date"]
    dated_tiles = tiles.withColumn("tile_date", utc_date(col("hour_start")))
    # Range partitioning by geohash splits a large partition across tasks and lets readers skip other regions' files.
    n_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = dated_tiles.repartitionByRange(
        n_tasks, *partition_cols, "geohash"
    ).sortWithinPartitions(*partition_cols, "geohash")
    sorted_tiles.write.parquet(path, partitionBy=partition_cols)


def read_tile_pyramid(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_tile_pyramid`. Filters on ``tile_chars`` and ``tile_date`` prune partitions."""
    schema = StructType.fromDDL(_PYRAMID_SCHEMA)
    return spark.read.schema(schema).parquet(path).select(schema.names)
