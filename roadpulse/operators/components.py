"""Connected components of an undirected graph with 64-bit node ids.

Each iteration sorts the edges, runs union-find on bounded batches, and contracts the graph to the roots
of those batches. Roots are chosen by a hash that is reseeded on every iteration, which eliminates a
constant fraction of the nodes per iteration on any graph (randomised contraction: Bögeholz, Brand and
Todor, ICDE 2020). The final iteration runs once the remaining edges fit in a single batch.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, batch_edges: int = 1_000_000) -> DataFrame:
    """Return ``node, component`` for every node in the edges ``a, b``. A component's id is one of its node ids."""
    mappings = []
    edges = checkpointed(edges.select("a", "b"))
    while edges.count() > batch_edges:
        roots = checkpointed(_batch_roots(edges, len(mappings), batch_edges))
        mappings.append(roots.filter("is_first").select("node", "component"))
        edges = checkpointed(
            roots.filter("root != component")
            .select("root", "component")
            .toDF("a", "b")
            .distinct()
        )
    labels = checkpointed(
        _merged(edges.coalesce(1), len(mappings), batch_edges).toDF("node", "component")
    )
    for mapping in reversed(mappings):
        label_lookup = prepare_lookup_table(labels.toDF("component", "merged_into"))
        labels = mapping.join(label_lookup, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_column``. An isolated node is its own component."""
    labelled = df.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return labelled.withColumn("component", coalesce("component", node_column))


def _batch_roots(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Return each node's ``root`` per batch, with its minimum root across batches as ``component``."""
    arcs = edges.union(edges.select("b", "a"))
    # Range partitioning colocates a node's edges but still splits a high-degree node across tasks.
    # Sorting on both columns keeps the batches deterministic when a task is retried.
    roots = _merged(
        arcs.repartitionByRange("a", "b").sortWithinPartitions("a", "b"),
        seed,
        batch_edges,
    )
    node_window = Window.partitionBy("node").orderBy("root")
    return roots.withColumns(
        {
            "component": first("root").over(node_window),
            "is_first": row_number().over(node_window) == 1,
        }
    )


def _merged(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    with_priorities = edges.select(
        "a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed))
    )
    return with_priorities.mapInArrow(
        partial(_merge_batches, batch_edges=batch_edges), "node bigint, root bigint"
    )


def _merge_batches(
    batches: Iterator[pa.RecordBatch], batch_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= batch_edges:
            yield _union_find(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on edge endpoints and their priorities. The smallest priority value determines the root."""
    a, b, priority_a, priority_b = (column.to_numpy() for column in edges.columns)
    nodes, first_seen, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    by_priority = np.argsort(
        np.concatenate([priority_a, priority_b])[first_seen], kind="stable"
    )
    nodes = nodes[by_priority]
    endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
