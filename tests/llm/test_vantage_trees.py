"""Tests for vantage-point tree search, using brute force as the reference."""

import math

import numpy as np
import pytest

from budgetweave.llm.vantage_trees import build_index, recall, search
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_vectors_df


def _brute_force(rows, queries, k):
    for query_id, query in queries:
        candidates = [(n, v) for n, v in rows if n != query_id and len(v) == len(query)]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, n, score) for rank, (score, n) in enumerate(nearest, 1)
        )


@pytest.fixture(scope="module")
def cloud(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(3000, 6)).tolist()))
    return rows, build_index(make_vectors_df(spark, rows), shard_rows=1000, leaf_rows=8)


def test_search_is_exact_when_relaxation_is_one(spark, cloud):
    rows, index = cloud
    result_df = search(
        index, make_vectors_df(spark, rows[::50]), relaxation=1, block_rows=16
    )
    assert_same_rows(result_df, _brute_force(rows, rows[::50], 10))


def test_relaxed_search_stays_within_approximation_bound(spark, cloud):
    rows, index = cloud
    queries_df = make_vectors_df(spark, rows[::50])
    expected = list(_brute_force(rows, rows[::50], 10))
    exact_df = spark.createDataFrame(
        expected, "query_id long, rank int, vec_id long, score double"
    )
    assert recall(search(index, queries_df), exact_df) >= 0.9

    true_distance = {(query_id, rank): score for query_id, rank, _, score in expected}
    approx_rows = search(index, queries_df, relaxation=20).collect()
    ratios = [row.score / true_distance[row.query_id, row.rank] for row in approx_rows]
    assert len(approx_rows) == len(expected) and 1.001 < max(ratios) <= 20


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    grid = [(n, [float(n % 3 + 1), float(n % 5)]) for n in range(200)]
    mixed_dim_rows = [(300, [1.0, 2.0, 3.0]), (301, [1.0, 2.0, 4.0]), (302, [7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 400),
        (None, [1.0, 1.0]),
        grid[0],
        (1, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, grid + mixed_dim_rows + edge_cases)
    result_df = search(
        build_index(vectors_df, shard_rows=70, leaf_rows=2),
        vectors_df,
        k=20,
        relaxation=1,
    )
    assert_same_rows(
        result_df, _brute_force(grid + mixed_dim_rows, grid + mixed_dim_rows, 20)
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert search(build_index(empty_df), empty_df).collect() == []
