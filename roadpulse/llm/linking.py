"""Find connected components under a pairwise predicate within groups of any size, without materialising all pairs.

Each group is partitioned into blocks of bounded weight. A task flood-fills a tile of one or two blocks and returns
only a spanning forest. The first pass pairs adjacent blocks in a ring, which is linear work and resolves small groups
and groups of near-duplicates. The second covers every tile that could still merge two components, so the result is
exact.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpulse.operators.components import connected_components
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed

# Takes a row index and an array of candidate row indices, and returns a mask of the candidates linked to that row.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEY = ("group", "low", "high")


def find_linked_components(
    members: DataFrame, test_for: Callable[[pa.Table], PairPredicate]
) -> DataFrame:
    """Return ``node, component`` for each node that is linked to another member of one of its groups.

    ``members`` must be materialised and contain ``group, node, weight`` plus any columns the predicate needs. A block
    holds a total weight of about 1. ``test_for`` builds the predicate for the rows of one tile.
    """
    block_counts = prepare_lookup_table(
        members.groupBy("group")
        .agg(_count_blocks().alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64("node"), n_blocks)
    adjacent_blocks = array_distinct(
        array(pmod(block - 1, n_blocks), pmod(block + 1, n_blocks))
    )
    components = connected_components(
        _links(
            members.join(block_counts, "group", "left"),
            block,
            adjacent_blocks,
            test_for,
        )
    )
    # With three blocks or fewer, the ring already covers every pair of blocks.
    large_groups = block_counts.filter("n_blocks > 3")
    if large_groups.isEmpty():
        return components
    components = checkpointed(components)
    remaining_links = _find_remaining_links(
        members.join(large_groups, "group", "left_semi"), components, test_for
    )
    return connected_components(components.toDF("a", "b").union(remaining_links))


def _find_remaining_links(
    members: DataFrame,
    components: DataFrame,
    test_for: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Compare members outside a group's largest component (by weight) with each other and with that component."""
    members = members.join(prepare_lookup_table(components), "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    weights = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    largest_components = weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest")
    )
    members = members.join(prepare_lookup_table(largest_components), "group")
    is_unresolved = col("component") != col("heaviest")
    block_counts = members.groupBy("group").agg(
        _count_blocks(is_unresolved).alias("n_loose"),
        _count_blocks(~is_unresolved).alias("n_settled"),
    )
    members = members.join(
        prepare_lookup_table(block_counts.filter("n_loose > 0")), "group"
    )
    n_unresolved = col("n_loose")
    n_resolved = col("n_settled")
    node_hash = xxhash64("node")
    block = when(is_unresolved, pmod(node_hash, n_unresolved)).otherwise(
        n_unresolved + pmod(node_hash, n_resolved)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unresolved, n_unresolved + n_resolved).otherwise(n_unresolved) - 1,
    )
    return _links(members, block, partner_blocks, test_for)


def _count_blocks(condition: Column | None = None) -> Column:
    return ceil(
        F.sum("weight" if condition is None else when(condition, col("weight")))
    )


def _links(
    members: DataFrame,
    block: Column,
    partner_blocks: Column,
    test_for: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    exploded = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tiles = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, test_for=test_for), "a bigint, b bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], test_for: Callable[[pa.Table], PairPredicate]
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_complete_tiles(batches):
        links = [
            _build_spanning_forest(tile, test_for(tile))
            for tile in tiles
            if tile.num_rows > 1
        ]
        if links:
            a, b = np.concatenate(links, axis=1)
            yield pa.record_batch({"a": a, "b": b})


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield the tiles completed by each sorted batch. Most tiles are too small to justify a separate UDF call."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        keys = np.stack([table[name].to_numpy() for name in _TILE_KEY])
        starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        tiles = [
            table.slice(start, end - start)
            for start, end in pairwise([0, *starts, table.num_rows])
        ]
        pending = tiles[-1:]
        yield tiles[:-1]
    yield pending


def _build_spanning_forest(tile: pa.Table, is_linked: PairPredicate) -> np.ndarray:
    """Return links from each node to the root (first node) of its component. Visited nodes are dropped as candidates."""
    roots = np.arange(tile.num_rows)
    unvisited, frontier = roots.copy(), []
    while len(unvisited) > (0 if frontier else 1):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        row = frontier.pop()
        is_match = is_linked(row, unvisited)
        if is_match.any():
            roots[unvisited[is_match]] = roots[row]
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    nodes = tile["node"].to_numpy()
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
