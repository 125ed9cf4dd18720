"""Distributed shortest-path search for detours around reported road closures.

A passage is a pair of entry and exit nodes adjacent to a closed location. Its detour is found by bidirectional search,
implemented as joins with the street table. The frontiers meet after a few hops, and a search in a small disconnected
area terminates early, so the cost scales with the detours rather than with the size of the network.

Searches around the same TMC code form a search group (the ``team`` column). Each iteration prefetches the edges near
a group's frontier and traverses them within one task, which avoids a shuffle at every hop.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadpulse.operators.layout import copartitioned_joins, prepare_lookup_table
from roadpulse.operators.routes import expand_frontier
from roadpulse.session import staged

# Reports with the same closure key have the same detours.
_CLOSURE_KEY = ["tmc_code", "from_ts", "to_ts"]
_SEARCH_KEY = [*_CLOSURE_KEY, "origin", "is_forward"]
_PASSAGE_KEY = [*_CLOSURE_KEY, "from_code", "to_code"]
_HOPS_PER_ITERATION = 3
_CLOSURES_PER_GROUP = 50
# Kept low because one iteration can increase the label count by a large factor.
_LABELS_PER_TASK = 20_000
_EXPAND_CONDITION = "is_open AND travel_s < reach"


def get_valid_streets(city_links: DataFrame) -> DataFrame:
    """Return ``from_code, to_code, travel_s`` for the fastest valid street per directed pair, at the speed limit."""
    valid_links = city_links.dropna().filter(
        "from_code != to_code AND length_m > 0 AND limit_kmh > 0"
    )
    travel_s = 3.6 * col("length_m") / col("limit_kmh")
    return valid_links.groupBy("from_code", "to_code").agg(
        F.min(travel_s).alias("travel_s")
    )


def get_valid_reports(city_reports: DataFrame) -> DataFrame:
    """Return distinct reports with no nulls, a known ``kind`` and ``from_ts <= to_ts``."""
    is_known_kind = col("kind").isin("accident", "closure", "sensor_fault", "ordinary")
    return (
        city_reports.dropna()
        .filter(is_known_kind & (col("from_ts") <= col("to_ts")))
        .distinct()
    )


def find_detours(streets: DataFrame, closures: DataFrame) -> DataFrame:
    """Return ``report_id, from_code, to_code, through_s, detour_s`` for each passage through a closed location.

    ``closures`` has columns ``report_id, tmc_code, from_ts, to_ts``. Passage endpoints and detours exclude any node
    that is closed at any time during the closure period. ``detour_s`` is null if no detour exists.
    """
    streets = staged(streets, "streets")
    periods = prepare_lookup_table(closures.select(*_CLOSURE_KEY).distinct())
    forward_links = streets.select("from_code", "to_code", "travel_s", lit(True))
    backward_links = streets.select("to_code", "from_code", "travel_s", lit(False))
    links = forward_links.union(backward_links).toDF(
        "node", "next_node", "cost", "is_forward"
    )

    # Endpoints are found by traversing outwards from the closure, so flip the direction for their own searches.
    neighbours = links.toDF("tmc_code", "node", "travel_s", "is_forward").join(
        _assign_search_groups(periods), "tmc_code"
    )
    endpoints = _exclude_closed_nodes(neighbours, periods).withColumns(
        {"origin": col("node"), "is_forward": ~col("is_forward")}
    )
    endpoints = staged(endpoints, "passage-ends")
    passages = (
        _join_opposite_labels(endpoints, [])
        .filter("from_code != to_code")
        .withColumnRenamed("travel_s", "through_s")
    )
    labels = endpoints.withColumns(
        {"travel_s": lit(0.0), "is_open": lit(True), "reach": lit(math.inf)}
    )
    results = []
    while True:
        labels = _run_search_iteration(labels, links, periods)
        best_detours = staged(_with_best_detour(passages, labels), "passages")
        results.append(best_detours.filter("is_final"))
        pending = best_detours.filter("NOT is_final")
        if pending.isEmpty():
            detours = closures.join(reduce(DataFrame.union, results), _CLOSURE_KEY)
            return detours.select(
                "report_id", "from_code", "to_code", "through_s", "detour_s"
            )
        passages = pending.select(*_PASSAGE_KEY, "through_s")
        labels = staged(
            labels.join(_compute_search_bounds(pending), _SEARCH_KEY), "pending-labels"
        )


def _assign_search_groups(periods: DataFrame) -> DataFrame:
    """Add the search group ID ``team``, salting TMC codes with many closures to limit skew."""
    salt = pmod(xxhash64(*_CLOSURE_KEY), ceil(col("count") / _CLOSURES_PER_GROUP))
    with_counts = periods.join(periods.groupBy("tmc_code").count(), "tmc_code")
    return prepare_lookup_table(
        with_counts.select(*_CLOSURE_KEY, xxhash64("tmc_code", salt).alias("team"))
    )


def _get_candidate_edges(
    labels: DataFrame, links: DataFrame, n_partitions: int
) -> DataFrame:
    """Return all edges each search group can traverse in one iteration, partitioned by ``team``."""
    node_key = ["team", "is_forward", "node"]
    nodes = labels.filter(_EXPAND_CONDITION)
    for _ in range(_HOPS_PER_ITERATION):
        reachable_links = links.join(
            prepare_lookup_table(nodes.select(node_key).distinct()),
            ["node", "is_forward"],
        )
        nodes = reachable_links.withColumn("node", explode(array("node", "next_node")))
    out_edges = collect_list(expr("struct(next_node, cost, false AS stays)"))
    with_self_loop = array_append(
        out_edges, expr("struct(node AS next_node, 0d AS cost, true AS stays)")
    )
    adjacency = (
        reachable_links.repartition(n_partitions, "team")
        .groupBy(node_key)
        .agg(with_self_loop.alias("steps"))
    )
    return adjacency.select(*node_key, inline("steps"), lit(True).alias("moves"))


def _run_search_iteration(
    labels: DataFrame, links: DataFrame, periods: DataFrame
) -> DataFrame:
    n_partitions = max(
        labels.sparkSession.sparkContext.defaultParallelism,
        math.ceil(labels.count() / _LABELS_PER_TASK),
    )
    edges = _get_candidate_edges(labels, links, n_partitions).hint("shuffle_hash")
    labels = labels.repartition(n_partitions, "team")
    for _ in range(_HOPS_PER_ITERATION):
        labels = _expand_frontier(labels, edges, periods)
    with copartitioned_joins(labels.sparkSession, n_partitions):
        return staged(labels.drop("reach"), "detour-labels")


def _exclude_closed_nodes(labels: DataFrame, periods: DataFrame) -> DataFrame:
    is_closed = expr("node = shut_code AND shut_from <= to_ts AND from_ts <= shut_to")
    return labels.filter("node != tmc_code").join(
        periods.toDF("shut_code", "shut_from", "shut_to"), is_closed, "anti"
    )


def _expand_frontier(
    labels: DataFrame, edges: DataFrame, periods: DataFrame
) -> DataFrame:
    """Relax the edges of open labels within the search bound ``reach``, reopening any label whose cost improves."""
    candidates = _exclude_closed_nodes(
        expand_frontier(labels, edges, expr(_EXPAND_CONDITION)), periods
    )
    candidate_cost = col("travel_s") + col("cost")
    expanded_cost = F.min(
        when(expr("stays AND (moves OR NOT is_open)"), candidate_cost)
    )
    is_open = ~F.min(candidate_cost).eqNullSafe(expanded_cost)
    by_node = candidates.groupBy("team", *_SEARCH_KEY, "reach", "node")
    return by_node.agg(
        F.min(candidate_cost).alias("travel_s"), is_open.alias("is_open")
    )


def _join_opposite_labels(labels: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Join forward and backward labels on the closure key and ``extra_keys``, summing their travel times."""
    join_keys = [*_CLOSURE_KEY, *extra_keys]
    forward_labels = labels.filter("is_forward").selectExpr(
        *join_keys, "origin AS from_code", "travel_s AS first_s"
    )
    backward_labels = labels.filter("NOT is_forward").selectExpr(
        *join_keys, "origin AS to_code", "travel_s"
    )
    return forward_labels.join(backward_labels, join_keys).selectExpr(
        *_PASSAGE_KEY, "first_s + travel_s AS travel_s"
    )


def _with_best_detour(passages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the best detour so far, marked final once a frontier is empty or their summed minimum costs cannot beat it."""
    best_detours = (
        _join_opposite_labels(labels, ["node"])
        .groupBy(*_PASSAGE_KEY)
        .agg(F.min("travel_s").alias("detour_s"))
    )
    frontier_min = labels.filter("is_open").groupBy(*_SEARCH_KEY).agg(F.min("travel_s"))
    forward_min = (
        frontier_min.filter("is_forward")
        .drop("is_forward")
        .toDF(*_CLOSURE_KEY, "from_code", "ahead")
    )
    backward_min = (
        frontier_min.filter("NOT is_forward")
        .drop("is_forward")
        .toDF(*_CLOSURE_KEY, "to_code", "behind")
    )
    joined = passages.join(best_detours, _PASSAGE_KEY, "left").join(
        forward_min, forward_min.columns[:-1], "left"
    )
    joined = joined.join(backward_min, backward_min.columns[:-1], "left")
    is_final = expr(
        "ahead IS NULL OR behind IS NULL OR coalesce(detour_s, double('inf')) <= ahead + behind"
    )
    return joined.select(
        *_PASSAGE_KEY, "through_s", "detour_s", is_final.alias("is_final")
    )


def _compute_search_bounds(passages: DataFrame) -> DataFrame:
    """Compute each search's cost bound: half the longest current detour among its pending passages."""
    endpoints = expr(
        "stack(2, from_code, true, to_code, false) AS (origin, is_forward)"
    )
    cost_bound = F.max(coalesce(col("detour_s") / 2, lit(math.inf)))
    return (
        passages.select(*_CLOSURE_KEY, "detour_s", endpoints)
        .groupBy(*_SEARCH_KEY)
        .agg(cost_bound.alias("reach"))
    )
