"""Test approximate nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.nearest import ForestSearchConfig, find_nearest_neighbours
from airtally.llm.prefix_forest import RecallTarget, PrefixForest
from tests.llm.support import read_sample_table

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(
    rows, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that each query has k correctly ranked results with exact scores."""
    n_hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-12
        )
        n_hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return n_hits / (k * len(query_ids))


def test_job_recall_is_at_least_90_percent(spark, large_dir):
    vectors = np.array(read_sample_table(large_dir, "embeddings")["embedding"])
    rows = jobs.run_nearest_neighbours(spark, large_dir).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )


def test_recall_holds_with_many_shards_and_skewed_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    config = ForestSearchConfig(count=5, trees=32, task_bytes=64 * 1024)
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
    ).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 10), 5) >= 0.9


class FetchCountingVectors(np.ndarray):
    """An ndarray that counts the vectors fetched for scoring via ``take``."""

    taken = 0

    def take(self, rows, **kwargs):
        self.taken += len(rows)
        return np.asarray(self).take(rows, **kwargs)


def test_forest_scores_few_vectors_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    tracked_vectors = vectors.view(FetchCountingVectors)
    [(neighbours, _)] = PrefixForest(tracked_vectors, trees=32).search(
        vectors[:1], [0], RecallTarget(10, 10, 0.95)
    )
    assert set(neighbours) <= set(range(1, 25))
    assert 10 <= tracked_vectors.taken < 1000


def test_sketches_prune_most_candidates_on_random_vectors():
    vectors = np.random.default_rng(0).normal(size=(10_300, 64))
    vectors, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [10_000]
    )
    tracked_vectors = vectors.view(FetchCountingVectors)
    results = PrefixForest(tracked_vectors, trees=64).search(
        queries, [-1] * 300, RecallTarget(20, 20, 0.95)
    )
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    hits = [
        np.isin(expected, neighbours)
        for expected, (neighbours, _) in zip(ground_truth, results, strict=True)
    ]
    assert np.mean(hits) >= 0.95
    assert tracked_vectors.taken < 0.1 * len(vectors) * len(queries)


def test_score_floor_reduces_fetches_and_keeps_qualifying_rows():
    vectors = np.random.default_rng(0).normal(size=(5200, 64))
    vectors, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [5000]
    )
    meets_floor = queries @ vectors.T >= 0.45
    tracked_vectors = vectors.view(FetchCountingVectors)
    forest = PrefixForest(tracked_vectors, trees=64)
    search_args = (queries, [-1] * 200, RecallTarget(20, 20, 0.95))
    results = zip(meets_floor, forest.search(*search_args, floors=0.45), strict=True)
    hits = np.concatenate([mask[neighbours] for mask, (neighbours, _) in results])
    assert hits.all() and len(hits) >= 0.95 * meets_floor.sum()
    fetches_with_floor, tracked_vectors.taken = tracked_vectors.taken, 0
    list(forest.search(*search_args))
    assert fetches_with_floor < tracked_vectors.taken / 5


def test_external_query_can_match_every_row():
    [(neighbours, _)] = PrefixForest(np.eye(3), trees=1).search(
        np.ones((1, 3)), [-1], RecallTarget(5, 5, 0.95)
    )
    assert neighbours.tolist() == [0, 1, 2]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (4, [2.0, 5.0]),
        (4, [2.0, 5.0]),
        (4, [1.0, 1.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], 10
        ),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("score", "rank", "query_id", "shard", "length")
    }
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (4, 5, 9)")
    ).collect()
    assert sorted(neighbours) == [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1.0)]


def test_heavily_duplicated_vector_returns_smallest_ids(spark):
    vectors_df = (
        spark.range(600).select("id", F.lit([0.1] * 65)).toDF("vec_id", "embedding")
    )
    config = ForestSearchConfig(count=3, task_bytes=256 * 1024)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), config
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [0, 2, 3]


def test_tied_and_fewer_than_k_results_are_complete_across_search_rounds(spark):
    vectors_df = (
        spark.range(100)
        .select("id", F.lit([0.1, 0.7, 0.3]))
        .toDF("vec_id", "embedding")
    )
    for k in (10, 200):
        config = ForestSearchConfig(count=k, trees=4, task_bytes=512)
        neighbours = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 0"), config
        ).collect()
        assert [row.vec_id for row in sorted(neighbours)] == list(range(1, 100))[:k]


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([(0, [1.0])], [])
    )
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
