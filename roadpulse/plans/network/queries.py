"""Queries on road connectivity and spatial proximity between locations."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.detours import (
    find_detours,
    get_valid_reports,
    get_valid_streets,
)
from roadpulse.analytics.neighbours import find_jams, compute_lag_correlation
from roadpulse.analytics.network import (
    find_bottlenecks,
    build_link_table,
    find_reachable_pairs,
    find_road_networks,
    compute_travel_times,
)
from roadpulse.operators.routes import betweenness
from roadpulse.sources.data_folder import DataFolder


def road_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed road graph from the order of locations in the feeds' roadways."""
    data = DataFolder(spark, data_dir)
    return build_link_table(data.snapshots(), data.points())


def roadway_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time per roadway and five-minute window."""
    data = DataFolder(spark, data_dir)
    return compute_travel_times(data.snapshots(), data.points())


def active_bottlenecks(
    spark: SparkSession, data_dir: str, min_gain_kmh: float = 20
) -> DataFrame:
    """Find bottleneck links, where queued traffic speeds up again, and report how often each is active."""
    data = DataFolder(spark, data_dir)
    return find_bottlenecks(data.snapshots(), data.points(), min_gain_kmh)


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observed locations into connected components of the road network to find isolated coverage areas."""
    return find_road_networks(DataFolder(spark, data_dir).events())


def reachable_within_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time at observed speeds for all location pairs reachable within five minutes."""
    data = DataFolder(spark, data_dir)
    return find_reachable_pairs(data.snapshots(), data.points(), limit_s=300)


def critical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's betweenness centrality to show where a closure would have the most impact."""
    return betweenness(road_links(spark, data_dir))


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest detour in the full city graph for each reported closure, and the routes it disconnects."""
    data = DataFolder(spark, data_dir)
    closures = get_valid_reports(data.read("city_reports")).filter("kind = 'closure'")
    return find_detours(get_valid_streets(data.read("city_links")), closures)


def neighbour_lag_correlation(
    spark: SparkSession, data_dir: str, radius_m: float = 500
) -> DataFrame:
    """Compute lagged speed correlations between nearby locations to show which leads and by how many minutes."""
    data = DataFolder(spark, data_dir)
    return compute_lag_correlation(
        data.series(),
        data.points(),
        radius_m,
        lags_minutes=(0, 5, 10, 15),
        min_pairs=20,
    )


def track_jams(spark: SparkSession, data_dir: str, radius_m: float = 600) -> DataFrame:
    """Cluster slow windows adjacent in space or time into traffic jams, with the extent and duration of each."""
    return find_jams(DataFolder(spark, data_dir).series(), radius_m)
