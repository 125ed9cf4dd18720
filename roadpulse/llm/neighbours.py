"""Approximate nearest neighbour search by Euclidean distance, using a forest index and exact reranking.

The forest is fitted on a bounded sample and broadcast. Each vector is assigned to one leaf per tree, each query to
the leaves it probes, and the two sides are cogrouped by leaf. The number of probes is calibrated to reach the target
recall against brute-force results for a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from roadpulse.llm.corpus import sample_by_hash
from roadpulse.llm.forest import Forest
from roadpulse.llm.words import to_list_array, to_matrix
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed, configure, staged

_NEAREST_SCHEMA = "search_id bigint, score array<double>, vec_id array<bigint>"
_MIN_SAMPLE_ROWS_PER_LEAF = 4
_PAIRS_PER_BATCH = 1 << 14
_MERGE_WAYS = 16


@dataclass(frozen=True)
class ForestConfig:
    """Index parameters and per-machine memory limits.

    ``sample_bytes`` limits the training sample, ``forest_bytes`` the broadcast forest, and ``recall_queries`` the
    number of queries answered by brute force. If these limits leave more than ``block_rows`` vectors or queries in a
    leaf, it is searched in blocks without dropping any rows.
    """

    n_trees: int = 8
    leaf_rows: int = 256
    recall: float = 0.98
    sample_bytes: int = 32 << 20
    forest_bytes: int = 128 << 20
    recall_queries: int = 256
    block_rows: int = 2048
    seed: int = 0


class NeighbourSearchResult(NamedTuple):
    """Result rows (``query_id, rank, vec_id, score``), the number of probes per query, and the measured recall."""

    rows: DataFrame
    n_probes: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: ForestConfig = ForestConfig(),
) -> NeighbourSearchResult:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs have ``vec_id, embedding`` columns.

    ``score`` is the exact distance in double precision, ``rank`` starts at 1, and ties are broken by the smaller id.
    A query never matches its own id. Rows are ignored if the id is null, or if the vector is null, is zero, has a null
    or non-finite component, or does not have the most common dimension. For duplicate ids, the lexicographically
    smallest vector is used. Empty inputs produce no rows.
    """
    spark = configure(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    most_common = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    n_dimensions = most_common["length"] if most_common else 1
    # Fetch one extra neighbour so that k remain after removing the self-match.
    top_k = k + 1
    corpus = staged(
        _limit_duplicate_vectors(_deduplicate_by_id(vectors, n_dimensions), top_k),
        "vectors",
    )
    queries = checkpointed(_deduplicate_by_id(queries, n_dimensions))
    unique_queries = checkpointed(
        queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    )

    forest = _fit_forest(corpus, n_dimensions, top_k, config)
    hyperplanes = spark.sparkContext.broadcast((forest.normals, forest.offsets))
    index = staged(_with_leaves(corpus, hyperplanes, None), "forest-index")
    n_probes, recall = _calibrate_probes(index, unique_queries, forest, top_k, config)
    probes = staged(
        _with_leaves(unique_queries, hyperplanes, n_probes), "forest-probes"
    )
    nearest = checkpointed(
        _merge_top_k(
            _rerank(index, probes, n_dimensions, top_k, config.block_rows), top_k
        )
    )

    id_mapping = queries.withColumnRenamed("vec_id", "query_id").join(
        unique_queries.toDF("vector", "search_id"), "vector"
    )
    pairs = (
        id_mapping.join(nearest, "search_id")
        .select("query_id", inline("nearest"))
        .filter("vec_id != query_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    return NeighbourSearchResult(ranked, n_probes, recall)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Single-precision vectors are shuffled as is and only upcast when distances are computed.
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(vector_type).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame, n_dimensions: int) -> DataFrame:
    return (
        df.filter(size("vector") == n_dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, since no others can appear in a result.

    Spark also applies this limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        df.withColumn("copy", row_number).filter(col("copy") <= max_copies).drop("copy")
    )


def _fit_forest(
    vectors: DataFrame, n_dimensions: int, top_k: int, config: ForestConfig
) -> Forest:
    sample = sample_by_hash(
        vectors, "vec_id", config.sample_bytes // (8 * n_dimensions), config.seed
    ).toArrow()
    n_leaves = min(
        2 * vectors.count() / max(config.leaf_rows, 4 * top_k),
        sample.num_rows / _MIN_SAMPLE_ROWS_PER_LEAF,
        config.forest_bytes / (config.n_trees * (4 * n_dimensions + 8)),
    )
    points = _to_vector_matrix(sample.sort_by("vec_id"), n_dimensions)
    return Forest.fit(
        points, config.n_trees, int(math.log2(max(n_leaves, 1))), config.seed
    )


def _with_leaves(
    df: DataFrame, hyperplanes: Broadcast, n_probes: int | None
) -> DataFrame:
    """Add a ``leaves`` column with the leaves containing each vector or, given ``n_probes``, the leaves to probe."""

    def add_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(*hyperplanes.value)
        for batch in batches:
            points = _to_vector_matrix(batch, forest.n_dimensions)
            if n_probes is None:
                leaves = forest.leaves_of(points)
            else:
                leaves = np.array(
                    [
                        np.fromiter(islice(forest.search(point), n_probes), np.int32)
                        for point in points
                    ]
                )
            yield batch.append_column("leaves", to_list_array(leaves))

    df = df.select("vec_id", "vector")
    return df.mapInArrow(add_leaves, f"{df.schema.toDDL()}, leaves array<int>")


def _calibrate_probes(
    index: DataFrame,
    queries: DataFrame,
    forest: Forest,
    top_k: int,
    config: ForestConfig,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches the target recall on a query sample, and the measured recall.

    The probe count is never less than the number of trees.
    """
    sample = sample_by_hash(
        queries, "vec_id", config.recall_queries, config.seed + 1
    ).toArrow()
    n_dimensions = forest.n_dimensions
    block_rows = config.block_rows

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                yield from _find_exact_neighbours(
                    batch.slice(start, block_rows), sample, n_dimensions, top_k
                ).to_batches()

    nearest = _merge_top_k(
        index.select("vec_id", "vector").mapInArrow(
            brute_force_search, _NEAREST_SCHEMA
        ),
        top_k,
    )
    ground_truth = nearest.select("search_id", inline("nearest")).filter(
        "vec_id != search_id"
    )
    target_leaves = (
        index.join(prepare_lookup_table(ground_truth), "vec_id")
        .groupBy("search_id")
        .agg(collect_list("leaves"))
        .collect()
    )
    points = dict(
        zip(sample["vec_id"].to_pylist(), _to_vector_matrix(sample, n_dimensions))
    )
    probe_counts = [
        n
        for search_id, leaves in target_leaves
        for n in _count_required_probes(forest, points[search_id], leaves)
    ]
    if not probe_counts:
        return config.n_trees, 1.0
    n_probes = max(
        config.n_trees, int(np.quantile(probe_counts, config.recall, method="higher"))
    )
    return n_probes, float(np.mean(np.array(probe_counts) <= n_probes))


def _count_required_probes(
    forest: Forest, query: np.ndarray, neighbour_leaves: list[list[int]]
) -> Iterator[int]:
    remaining = [set(leaves) for leaves in neighbour_leaves]
    for n_probes, leaf in enumerate(forest.search(query), 1):
        yield from (n_probes for leaves in remaining if leaf in leaves)
        if not (remaining := [leaves for leaves in remaining if leaf not in leaves]):
            return


def _rerank(
    index: DataFrame, probes: DataFrame, n_dimensions: int, top_k: int, block_rows: int
) -> DataFrame:
    """Find the nearest vectors in each probed leaf by comparing every vector block with every query block."""
    sides = {
        name: df.select("vec_id", "vector", explode("leaves").alias("leaf"))
        for name, df in {"members": index, "queries": probes}.items()
    }
    counts = [
        df.groupBy("leaf").agg(ceil(count("*") / block_rows).alias(name))
        for name, df in sides.items()
    ]
    block_counts = prepare_lookup_table(counts[0].join(counts[1], "leaf"))

    def group_by_block(side: str, other_side: str) -> GroupedData:
        df = (
            sides[side]
            .join(block_counts, "leaf")
            .withColumn(side, pmod(xxhash64("vec_id"), side))
        )
        df = df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        return df.groupBy("leaf", "members", "queries")

    def search_block(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_exact_neighbours(candidates, queries, n_dimensions, top_k)

    return (
        group_by_block("members", "queries")
        .cogroup(group_by_block("queries", "members"))
        .applyInArrow(search_block, _NEAREST_SCHEMA)
    )


def _find_exact_neighbours(
    candidates: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    n_dimensions: int,
    top_k: int,
) -> pa.Table:
    """Return the ids and exact distances of the ``top_k`` nearest candidates for each query."""
    points = _to_vector_matrix(candidates, n_dimensions)
    query_points = _to_vector_matrix(queries, n_dimensions)
    ids = candidates["vec_id"].to_numpy()
    top_k = min(top_k, candidates.num_rows)
    # The matrix product is fast but prone to cancellation, so only use it to prune pairs beyond its rounding error.
    norms = (query_points**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
    approx_sq_dist = norms - 2 * query_points @ points.T
    error = norms * (4 * n_dimensions * np.finfo(float).eps)
    bound = np.partition(approx_sq_dist + error, top_k - 1, axis=1)[:, :top_k].max(
        axis=1, initial=0, keepdims=True
    )
    query_idx, point_idx = np.nonzero(~(approx_sq_dist - error > bound))
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = np.linalg.norm(
            query_points[query_idx[batch]] - points[point_idx[batch]], axis=1
        )
    order = np.lexsort((ids[point_idx], scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx, np.arange(len(query_points)))[:, None]
        + np.arange(top_k)
    ]
    columns = {
        "search_id": queries["vec_id"],
        "score": to_list_array(scores[top_idx]),
        "vec_id": to_list_array(ids[point_idx[top_idx]]),
    }
    return pa.table(columns)


def _to_vector_matrix(
    table: pa.Table | pa.RecordBatch, n_dimensions: int
) -> np.ndarray:
    return to_matrix(table["vector"], n_dimensions).astype(float)


def _merge_top_k(partial_results: DataFrame, top_k: int) -> DataFrame:
    """Merge partial results into ``search_id, nearest``.

    Uses a salted two-stage aggregation because one query can have many partial results.
    """
    top_k_agg = F.slice(
        sort_array(array_distinct(flatten(collect_list("nearest")))), 1, top_k
    ).alias("nearest")
    salt = pmod(xxhash64("vec_id"), lit(_MERGE_WAYS)).alias("way")
    salted = partial_results.select(
        "search_id", salt, arrays_zip("score", "vec_id").alias("nearest")
    )
    return (
        salted.groupBy("search_id", "way")
        .agg(top_k_agg)
        .groupBy("search_id")
        .agg(top_k_agg)
    )
