"""Partitioning and broadcast helpers. They can reorder rows, so results must not depend on row order."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from roadpulse.session import checkpointed, overridden_settings

BROADCAST_BYTES = "spark.roadpulse.broadcastBytes"
TASK_BYTES = "spark.roadpulse.taskBytes"
_DEFAULT_BROADCAST_BYTES = 128 << 20
# About 300,000 speed samples on disk, which expand roughly 50x in task memory.
_DEFAULT_TASK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 16
_SMALL_BYTES_PER_CORE = 2 << 20
# The size Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. ``key`` should be nearly unique.

    A large input has enough row groups to keep every core busy, and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores, key) if n_bytes < cores * _SMALL_BYTES_PER_CORE else df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count: one per ``spark.roadpulse.taskBytes`` of source files, and at least one per core."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = [
        source.computeStats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    n_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    bytes_per_task = int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / bytes_per_task)
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by ``keys`` into :func:`estimate_task_count` partitions.

    Use before a sort or an aggregation that barely reduces the data. Spark sizes tasks by compressed bytes, and
    samples compress so well that one task would hold millions. A small input is left for Spark to partition.
    """
    n_tasks = estimate_task_count(df)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def copartitioned_joins(
    spark: SparkSession, n_tasks: int
) -> AbstractContextManager[None]:
    """Return a context manager in which co-partitioned inputs are joined without a shuffle.

    Both sides must have ``n_tasks`` partitions on the same subset of the join keys. The join must be executed
    inside the block, not just defined there.
    """
    # Spark would reshuffle both sides if they had fewer partitions than spark.sql.shuffle.partitions.
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.shuffle.partitions": str(n_tasks),
    }
    return overridden_settings(spark, settings)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain projection, Catalyst inlines the expression into every downstream filter on the column.
    A generator acts as an optimization barrier.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(fields)))


def prepare_lookup_table(
    table: DataFrame, max_elements: int | None = None
) -> DataFrame:
    """Prepare the small side of a join whose large side may have skewed keys.

    The table is checkpointed and, if its estimated size is within ``spark.roadpulse.broadcastBytes``, broadcast
    to avoid shuffling the large side. Otherwise the join shuffles; because the table is then a plain scan
    rather than an aggregate, adaptive query execution can split the skewed partitions.

    Row size must be bounded: strings are unsupported, and array or binary columns require ``max_elements``.
    """
    return broadcast_if_small(checkpointed(table), max_elements)


def broadcast_if_small(table: DataFrame, max_elements: int | None = None) -> DataFrame:
    """Broadcast an already materialized table if it is small enough. See :func:`prepare_lookup_table`."""
    row_bytes = _ROW_OVERHEAD_BYTES + _estimate_max_bytes(table.schema, max_elements)
    threshold = int(
        table.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    # Coalesce first: a single task reads a small table faster than one task per nearly empty partition.
    return (
        broadcast(table.coalesce(1))
        if table.count() * row_bytes <= threshold
        else table
    )


def _estimate_max_bytes(data_type: DataType, max_elements: int | None) -> int:
    if isinstance(data_type, NumericType | BooleanType | DateType | TimestampType):
        return 8
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_max_bytes(field.dataType, max_elements) for field in data_type
        )
    if isinstance(data_type, BinaryType) and max_elements is not None:
        return 16 + max_elements
    if isinstance(data_type, ArrayType) and max_elements is not None:
        return 24 + max_elements * (
            1 + _estimate_max_bytes(data_type.elementType, max_elements)
        )
    raise TypeError(
        f"the size of a lookup table with a column of {data_type.simpleString()} is not known"
    )
