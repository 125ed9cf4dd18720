"""All-pairs shortest path searches on a directed graph of ``from_code, to_code`` links.

Searches expand their frontiers by joining with the links, so no task has to build the whole graph. Rows are
partitioned by source node. As long as the links are small enough to broadcast, each iteration can therefore
traverse several hops without a shuffle before its result is checkpointed.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from roadpulse.operators.components import connected_components, with_component
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed

MAX_STORED_PAIRS = 2_000_000_000
_LINKS_PER_PASS = 6
# The frontier fans out after the shuffle, so Spark's sizing by shuffle bytes would create far too few tasks.
_FRONTIER_PER_TASK = 10_000


def fastest_routes(links: DataFrame, limit_s: float) -> DataFrame:
    """Return the minimum ``travel_s`` for each ``from_code, to_code`` pair reachable within ``limit_s``.

    Links are weighted by ``travel_s``. Once a source has converged, later iterations neither read nor rewrite it.
    """
    links = checkpointed(
        links.filter(col("travel_s") <= limit_s).select(
            "from_code", "to_code", "travel_s"
        )
    )
    steps = build_step_lookup(links.toDF("node", "next_node", "cost"))
    routes = links.toDF("start", "node", "travel_s").withColumn("is_new", lit(True))
    converged = []
    while True:
        routes = routes.repartition("start")
        for _ in range(_LINKS_PER_PASS):
            candidates = expand_frontier(routes, steps, col("is_new")).withColumn(
                "offer", col("travel_s") + col("cost")
            )
            prev_s = F.min(when(col("stays"), col("offer")))
            by_pair = candidates.filter(col("offer") <= limit_s).groupBy(
                "start", "node"
            )
            routes = by_pair.agg(
                F.min("offer").alias("travel_s"),
                (~F.min("offer").eqNullSafe(prev_s)).alias("is_new"),
            )
        checkpoint = checkpointed(
            routes.withColumn(
                "goes_on", F.max("is_new").over(Window.partitionBy("start"))
            )
        )
        converged.append(
            checkpoint.filter("NOT goes_on AND start != node").select(
                "start", "node", "travel_s"
            )
        )
        routes = checkpoint.filter("goes_on").drop("goes_on")
        if routes.isEmpty():
            return reduce(DataFrame.union, converged).toDF(*links.columns)


def betweenness(
    links: DataFrame, max_stored_pairs: int = MAX_STORED_PAIRS
) -> DataFrame:
    """Compute ``tmc_code, n_reachable, betweenness`` over unweighted shortest paths. ``links`` must be distinct.

    Betweenness centrality sums, over all pairs of other nodes, the fraction of shortest paths through the node
    (Brandes, 2001). Every source is searched, in batches of up to roughly ``max_stored_pairs`` reachable pairs.
    Only the per-node totals are retained after each batch.
    """
    links = checkpointed(links.select("from_code", "to_code"))
    steps = build_step_lookup(
        links.select("from_code", "to_code", lit(1)).toDF("node", "next_node", "cost")
    )
    sources = links.select(col("from_code").alias("start")).distinct()
    n_batches = max(1, math.ceil(_max_reachable_pairs(links) / max_stored_pairs))
    totals = []
    for batch in range(n_batches):
        blocks = _count_routes(
            sources.filter(pmod(xxhash64("start"), lit(n_batches)) == batch), steps
        )
        reached = reduce(DataFrame.union, _accumulate_dependencies(blocks))
        counts = reached.select(
            col("start").alias("tmc_code"), lit(1).alias("n_reachable"), lit(0.0)
        )
        dependencies = reached.select("node", lit(0), col("n_routes") * col("credit"))
        parts = reduce(DataFrame.union, [counts, dependencies, *totals]).toDF(
            "tmc_code", "n_reachable", "betweenness"
        )
        totals = [
            checkpointed(
                parts.groupBy("tmc_code").agg(
                    *[F.sum(name).alias(name) for name in parts.columns[1:]]
                )
            )
        ]
    return totals[0]


def build_step_lookup(links: DataFrame) -> DataFrame:
    """Build a lookup table from ``node, next_node, cost`` links, adding zero-cost self-loops flagged as ``stays``.

    Any additional columns become join keys, so a link applies only to rows that match on them.
    """
    loops = links.withColumns(
        {"next_node": col("node"), "cost": lit(0), "stays": lit(True)}
    ).distinct()
    return prepare_lookup_table(
        links.withColumn("stays", lit(False))
        .union(loops)
        .withColumn("moves", lit(True))
    )


def expand_frontier(df: DataFrame, steps: DataFrame, is_frontier: Column) -> DataFrame:
    """Keep every input row and, where ``is_frontier`` is true, add a row for each link leaving its ``node``."""
    join_keys = steps.drop("next_node", "cost", "stays").columns
    expanded = df.withColumn("moves", is_frontier).join(steps, join_keys, "left")
    return expanded.withColumn("node", coalesce("next_node", "node")).fillna(
        {"cost": 0, "stays": True}
    )


def _max_reachable_pairs(links: DataFrame) -> float:
    """Return an upper bound on reachable pairs. No path passes through a sink, so sinks do not merge components."""
    non_sink_links = links.join(
        links.select(col("from_code").alias("to_code")), "to_code", "left_semi"
    )
    labelled = with_component(
        links, "from_code", connected_components(non_sink_links.toDF("a", "b"))
    )
    component_sizes = labelled.groupBy("component").agg(
        *[count_distinct(name).alias(name) for name in links.columns]
    )
    return (
        component_sizes.agg(
            F.sum(col("from_code").cast("double") * col("to_code"))
        ).first()[0]
        or 0
    )


def _count_routes(sources: DataFrame, steps: DataFrame) -> list[DataFrame]:
    """Count shortest paths by BFS, returning ``start, node, level, n_routes, parents`` in blocks of a few levels.

    A node's ``parents`` are its predecessors on shortest paths from the source. Levels are relative to each block,
    whose level 0 repeats the last level of the previous block. A path back through an earlier block is never a
    shortest path, so counting needs no earlier blocks. Visited nodes are removed at the end of each iteration.
    """
    frontier = sources.select(
        "start", col("start").alias("node"), lit(1.0).alias("n_routes")
    )
    frontier = frontier.withColumn("parents", array().cast("array<bigint>"))
    blocks = []
    n_active = max(1, sources.count())
    while n_active:
        block = frontier.withColumn("level", lit(0)).repartition(
            math.ceil(n_active / _FRONTIER_PER_TASK), "start"
        )
        for level in range(_LINKS_PER_PASS):
            candidates = expand_frontier(
                block.withColumn("parent", col("node")), steps, col("level") == level
            )
            block = candidates.groupBy("start", "node").agg(
                expr("min(level + cost) AS level"),
                coalesce(_existing_value("n_routes"), F.sum("n_routes")).alias(
                    "n_routes"
                ),
                coalesce(_existing_value("parents"), collect_list("parent")).alias(
                    "parents"
                ),
            )
        if blocks:
            visited = reduce(DataFrame.union, blocks).filter(
                col("level") < _LINKS_PER_PASS
            )
            block = block.join(
                visited.join(frontier, "start", "left_semi"),
                ["start", "node"],
                "left_anti",
            )
        blocks.append(checkpointed(block))
        frontier = blocks[-1].filter(col("level") == _LINKS_PER_PASS)
        n_active = frontier.count()
    return blocks


def _accumulate_dependencies(blocks: list[DataFrame]) -> list[DataFrame]:
    """Add each reached node's ``credit``: its Brandes dependency divided by its shortest path count.

    Starting at the deepest level, each node propagates ``credit + 1 / n_routes`` to its parents. Joining on
    reversed links instead would pair every source that reaches an interchange with all of its incoming links.
    """
    results, carryover = [], []
    for block in reversed(blocks):
        initial = block.filter(col("level") < _LINKS_PER_PASS).withColumn(
            "credit", lit(0.0)
        )
        block = reduce(DataFrame.unionByName, [initial, *carryover]).repartition(
            "start"
        )
        for level in range(_LINKS_PER_PASS, 0, -1):
            credit = col("credit") + when(col("stays"), 0).otherwise(
                1 / col("n_routes")
            )
            current_node = array("node")
            targets = when(
                col("level") == level, concat(current_node, "parents")
            ).otherwise(current_node)
            exploded = block.select("*", posexplode(targets)).withColumn(
                "stays", col("pos") == 0
            )
            existing = [
                _existing_value(name).alias(name)
                for name in ("level", "n_routes", "parents")
            ]
            block = exploded.groupBy("start", col("col").alias("node")).agg(
                *existing, F.sum(credit).alias("credit")
            )
        block = checkpointed(block)
        results.append(block.filter("level > 0"))
        carryover = [
            block.filter("level = 0").withColumn("level", lit(_LINKS_PER_PASS))
        ]
    return results


def _existing_value(name: str) -> Column:
    """Return an aggregate that takes column ``name`` from the ``stays`` row, or null if the node is new."""
    return first(when(col("stays"), col(name)), ignorenulls=True)
