"""Road graph inference from feed snapshots, and travel time analytics on that graph.

A *link* is a directed edge between consecutive flow items in a list. Their codes must be distinct and catalogued,
and both must have a valid reading. An invalid item breaks the chain: its neighbours are not linked across it.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    size,
    timestamp_millis,
    transform,
    try_divide,
    when,
)

from roadpulse.functions.clock import WINDOW_MINUTES, window_end_ms
from roadpulse.functions.geo import distance_m
from roadpulse.functions.speeds import is_slow, travel_seconds
from roadpulse.operators.components import connected_components
from roadpulse.operators.feed import valid_item_lists
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.operators.routes import fastest_routes
from roadpulse.session import checkpointed


def build_link_table(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per link: ``from_code, to_code, n_seen, n_roadways, length_m``."""
    pairs = (
        _pair_consecutive_items(snapshots)
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("n_seen"), count_distinct("mid").alias("n_roadways"))
    )
    return _to_valid_links(pairs, points)


def compute_travel_times(
    snapshots: DataFrame, points: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Compute the link count, total length and travel time for each roadway and window.

    A link's speed is the mean of the positive readings at its destination. Links with none are excluded.
    """
    window_end = timestamp_millis(window_end_ms(col("ts_ms"), minutes))
    pairs = (
        _pair_consecutive_items(snapshots)
        .withColumn("speed", explode("speeds"))
        .filter("speed > 0")
        .groupBy("mid", window_end.alias("window_end"), "from_code", "to_code")
        .agg(avg("speed").alias("speed"))
    )
    return (
        _to_valid_links(pairs, points)
        .groupBy("mid", "window_end")
        .agg(
            count("*").alias("n_links"),
            F.sum("length_m").alias("length_m"),
            F.sum(travel_seconds(col("length_m"), col("speed"))).alias("travel_s"),
        )
    )


def find_reachable_pairs(
    snapshots: DataFrame, points: DataFrame, limit_s: float
) -> DataFrame:
    """Return the shortest travel time for every pair of locations at most ``limit_s`` apart by road.

    A link's speed is the mean of all positive readings for its destination code, across all roadways.
    """
    positive_speed = when(col("speed") > 0, col("speed"))
    pairs = checkpointed(
        _pair_consecutive_items(snapshots)
        .withColumn("speed", explode("speeds"))
        .groupBy("from_code", "to_code")
        .agg(count(positive_speed).alias("n"), F.sum(positive_speed).alias("total"))
    )
    avg_speeds = (
        pairs.filter("n > 0")
        .groupBy("to_code")
        .agg((F.sum("total") / F.sum("n")).alias("speed"))
    )
    links = _to_valid_links(pairs, points).join(
        prepare_lookup_table(avg_speeds), "to_code"
    )
    weighted_links = links.withColumn(
        "travel_s", travel_seconds(col("length_m"), col("speed"))
    )
    return fastest_routes(weighted_links, limit_s)


def find_bottlenecks(
    snapshots: DataFrame, points: DataFrame, min_gain_kmh: float
) -> DataFrame:
    """Find bottleneck links, where traffic is slow upstream and at least ``min_gain_kmh`` faster downstream.

    A slow location may only reflect congestion further downstream; the bottleneck is where the queue clears
    (Chen, Skabardonis and Varaiya, 2004). Returns each link that was an active bottleneck in any window, with
    its observed and active window counts and its mean speed gain while active.
    """

    def compute_avg_speed(speeds_col: str) -> Column:
        valid_speeds = F.filter(speeds_col, lambda speed: speed >= 0)
        return try_divide(
            F.sum(aggregate(valid_speeds, lit(0.0), operator.add)),
            F.sum(size(valid_speeds)),
        )

    window_speeds = (
        _pair_consecutive_items(snapshots)
        .groupBy("from_code", "to_code", window_end_ms(col("ts_ms")))
        .agg(
            compute_avg_speed("from_speeds").alias("start_speed"),
            compute_avg_speed("speeds").alias("end_speed"),
        )
    )
    gain = col("end_speed") - col("start_speed")
    active_gain = when(
        is_slow(F.round("start_speed", 6)) & (F.round(gain, 6) >= min_gain_kmh), gain
    )
    pairs = window_speeds.groupBy("from_code", "to_code").agg(
        count(gain).alias("n_windows"),
        count(active_gain).alias("n_active"),
        avg(active_gain).alias("avg_gain"),
    )
    return _to_valid_links(pairs.filter("n_active > 0"), points)


def find_road_networks(events: DataFrame) -> DataFrame:
    """Find connected components of codes that share a roadway. Returns ``tmc_code, network_code, n_codes``.

    Each code is linked to its roadway's smallest code, which gives the same components as linking all pairs.
    """
    roadway_codes = checkpointed(events.select("mid", "tmc_code").distinct())
    min_codes = checkpointed(
        roadway_codes.groupBy("mid").agg(F.min("tmc_code").alias("a"))
    )
    edges = (
        roadway_codes.join(min_codes, "mid")
        .select("a", col("tmc_code").alias("b"))
        .distinct()
    )
    components = connected_components(edges)
    networks = components.groupBy("component").agg(
        F.min("node").alias("network_code"), count("*").alias("n_codes")
    )
    node_networks = components.join(prepare_lookup_table(networks), "component")
    return node_networks.select(
        col("node").alias("tmc_code"), "network_code", "n_codes"
    )


def _pair_consecutive_items(snapshots: DataFrame) -> DataFrame:
    """Return ``mid, ts_ms, to_code, speeds`` for each flow item that has a code and a valid reading.

    ``from_code`` and ``from_speeds`` come from the previous item; ``from_code`` is null unless that item also has
    a code and a valid reading. Items are paired within their array to avoid a shuffle.
    """
    codes = transform(
        "items", lambda item: when(size(item["speeds"]) > 0, item["tmc_code"])
    )
    zipped_items = arrays_zip(
        array_prepend("codes", None).alias("from_code"),
        col("codes").alias("to_code"),
        array_prepend("items.speeds", None).alias("from_speeds"),
        col("items.speeds").alias("speeds"),
    )
    pairs = (
        valid_item_lists(snapshots)
        .withColumn("codes", codes)
        .select("mid", "ts_ms", inline(zipped_items))
    )
    return pairs.filter("to_code IS NOT NULL")


def _to_valid_links(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Keep pairs whose codes are distinct and both in the catalog, and add ``length_m``."""
    point_lookup = prepare_lookup_table(points)
    length_m = distance_m(*map(col, ("from_lat", "from_lon", "to_lat", "to_lon")))
    return (
        pairs.filter("from_code != to_code")
        .join(point_lookup.toDF("from_code", "from_lat", "from_lon"), "from_code")
        .join(point_lookup.toDF("to_code", "to_lat", "to_lon"), "to_code")
        .select(*pairs.columns, length_m.alias("length_m"))
    )
