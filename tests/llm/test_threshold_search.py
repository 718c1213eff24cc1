"""Tests for the three-phase threshold search, using brute force as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from budgetweave.llm.threshold_search import quantize, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_vectors_df


def _brute_force(rows, queries, k):
    for query_id, query in queries:
        candidates = [(n, v) for n, v in rows if n != query_id and len(v) == len(query)]
        top_k = sorted(
            (-math.sumprod(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("slices", [2, 5])
def test_signed_scores_match_brute_force(spark, slices):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-99, 99, (900, 12)).tolist())
    )
    vectors_df, queries_df = (
        make_vectors_df(spark, data, pa.int64()) for data in (rows, rows[::20])
    )
    result_df = top_inner_products(
        vectors_df, queries_df, slices=slices, shard_rows=300, block_rows=16
    )
    assert_same_rows(result_df, _brute_force(rows, rows[::20], 10))


def test_finds_top_vector_not_ranked_first_in_any_slice(spark):
    skewed_rows = [(n, [90 + n // 2, -50][:: 1 if n % 2 else -1]) for n in range(20)]
    vectors_df = make_vectors_df(spark, [*skewed_rows, (50, [30, 30])], pa.int64())
    result_df = top_inner_products(
        vectors_df, make_vectors_df(spark, [(99, [1, 1])], pa.int64()), k=1
    )
    assert_same_rows(result_df, [(99, 1, 50, 60)])


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    grid = [(n, [n % 3 - 1, n % 2]) for n in range(200)]
    high_precision_rows = [
        (300, [2**30, 1, 0]),
        (301, [2**30, 1, 1]),
        (302, [2**30, 2, 0]),
    ]
    edge_cases = [
        (400, None),
        (401, []),
        (402, [1, None]),
        (None, [1, 1]),
        grid[0],
        (1, [9, 9]),
    ]
    vectors_df = make_vectors_df(
        spark, grid + high_precision_rows + edge_cases, pa.int64()
    )
    expected = _brute_force(grid + high_precision_rows, grid + high_precision_rows, 10)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, shard_rows=20), expected
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [math.inf]),
        (2, [math.nan]),
        (3, [None]),
        (4, None),
    ]
    actual = dict(
        make_vectors_df(spark, rows).select("vec_id", quantize("embedding")).collect()
    )
    assert actual == {0: [512, -1], 1: None, 2: None, 3: None, 4: None}


def test_empty_input_returns_no_scores(spark):
    empty_df = make_vectors_df(spark, [], pa.int64())
    assert top_inner_products(empty_df, empty_df).collect() == []
