"""Queries that produce data for maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.maps import (
    sample_per_tile,
    serve_requests,
    find_slowest_locations,
    compute_speed_histogram,
)
from roadpulse.analytics.neighbours import impute_missing_speeds
from roadpulse.analytics.profiles import congestion_level
from roadpulse.analytics.summaries import daily_histograms, compute_trailing_percentiles
from roadpulse.jobs.index import import_documents
from roadpulse.operators.tiles import speed_tiles, tile_pyramid
from roadpulse.session import scratch_folder
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.speed_index import read_speed_index
from roadpulse.sources.summary_tables import (
    histogram_table,
    read_tile_pyramid,
    write_tile_pyramid,
)


def explore_index_tile_map(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-05",
    end: str = "2025-03-12",
    chars: int = 6,
) -> DataFrame:
    """Load the documents into an index and compute the document count, mean speed and centroid of each tile."""
    work_dir = scratch_folder(spark, "tile-map")
    index_path = f"{work_dir}/index"
    import_documents(
        spark,
        DataFolder(spark, data_dir).path("speed_docs"),
        index_path,
        f"{work_dir}/unreadable",
    )
    return speed_tiles(read_speed_index(spark, index_path, start, end), chars)


def tile_pyramid_by_hour(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (3, 4, 5, 6, 7)
) -> DataFrame:
    """Precompute hourly tiles at every zoom level for the animated speed map, partitioned by level and date."""
    output_dir = scratch_folder(spark, "tile-pyramid")
    write_tile_pyramid(
        tile_pyramid(DataFolder(spark, data_dir).series(), lengths), output_dir
    )
    return read_tile_pyramid(spark, output_dir).drop("tile_date")


def serve_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all map requests in one run, each with its own bounding box, time range and zoom level."""
    data = DataFolder(spark, data_dir)
    return serve_requests(data.read("map_requests"), data.documents())


def speed_histogram_by_tile(
    spark: SparkSession, data_dir: str, chars: int = 5
) -> DataFrame:
    """Compute a histogram of raw speeds per tile and hour of day, showing variation that window means hide."""
    return compute_speed_histogram(DataFolder(spark, data_dir).events(), chars)


def estimate_unmeasured_speeds(
    spark: SparkSession, data_dir: str, radius_m: float = 1_000
) -> DataFrame:
    """Impute speeds for unmeasured locations from nearby locations in the same window."""
    data = DataFolder(spark, data_dir)
    return impute_missing_speeds(data.measured_series(), data.points(), radius_m)


def daily_slowest_locations(
    spark: SparkSession, data_dir: str, chars: int = 4, top: int = 5
) -> DataFrame:
    """Find the slowest locations per district and day, among those with at least half an hour of samples."""
    return find_slowest_locations(
        DataFolder(spark, data_dir).measured_series(), chars, top, min_samples=6
    )


def district_congestion_level(
    spark: SparkSession, data_dir: str, chars: int = 4
) -> DataFrame:
    """Compute the extra travel time relative to free-flow conditions per district and hour."""
    return congestion_level(DataFolder(spark, data_dir).series(), chars)


def approx_trailing_week_percentiles(
    spark: SparkSession, data_dir: str, chars: int = 5
) -> DataFrame:
    """Estimate each tile's trailing seven-day median and 85th percentile speed from stored daily histograms."""
    histograms = histogram_table(spark, scratch_folder(spark, "daily-histograms"))
    histograms.replace_partitions(
        daily_histograms(DataFolder(spark, data_dir).measured_series(), chars)
    )
    return compute_trailing_percentiles(histograms.read(), n_days=7, percents=(50, 85))


def sample_map_points(
    spark: SparkSession, data_dir: str, chars: int = 5, size: int = 50
) -> DataFrame:
    """Downsample the index for rendering with an unbiased, deterministic, weighted sample of documents per tile."""
    return sample_per_tile(DataFolder(spark, data_dir).documents(), chars, size)
