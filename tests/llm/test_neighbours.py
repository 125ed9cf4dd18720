"""Tests for nearest neighbour search against a brute-force reference."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.forest import Forest
from roadpulse.llm.neighbours import ForestConfig, find_nearest_neighbours
from tests.llm.texts import add_conflicting_columns
from tests.support import rows


def make_vectors_df(spark, records):
    ids, vectors = zip(*records)
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def brute_force_knn(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(0).standard_normal((256, 8))
    forest = Forest.fit(points, n_trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(points)
    assert (np.bincount(leaves.ravel()) == 16).all()
    assert list(islice(forest.search(points[5]), 3)) == leaves[5].tolist()
    assert sorted(forest.search(points[5])) == list(range(48))


def test_reaches_target_recall_without_probing_all_leaves(large_spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((3000, 12)).tolist())
    )
    df = make_vectors_df(large_spark, vectors.items())
    config = ForestConfig(
        n_trees=4, leaf_rows=48, sample_bytes=96_000, recall_queries=40, block_rows=40
    )
    result = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, config)
    actual = rows(result.rows)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 3000, 20), 10)
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.93 * len(ground_truth)
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)
    assert result.recall >= config.recall and result.n_probes < 64


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    # Use points far from the origin, where rounding error would dominate distances from a matrix product alone.
    valid_vectors = {i: [1e8 + i % 3, 1e8] for i in range(90)} | {
        200: [1e8, 1e8 + 0.5],
        -4: [0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    records = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, valid_vectors[0]),
        *enumerate(invalid_vectors, 300),
    ]
    df = add_conflicting_columns(
        make_vectors_df(spark, records), "vector", "score", "leaf", "rank"
    )
    assert rows(find_nearest_neighbours(df, df, 4).rows) == brute_force_knn(
        valid_vectors, list(valid_vectors), 4
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = make_vectors_df(spark, [(0, [1.0]), (1, [4.0])])
    assert rows(find_nearest_neighbours(df, df.filter("vec_id = 0")).rows) == [
        (0, 1, 1, 3.0)
    ]
