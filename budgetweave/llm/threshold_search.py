"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The vector
dimensions are split into slices. Each slice has a list of partial scores per query, distributed
across the row shards, and a row's score is the sum of its partial scores over all slices.

1. Collect the top rows of every list. The k-th highest score among them is a *threshold* that every
   result must reach.
2. A row can reach the threshold only if one of its partial scores is at least
   ``threshold / slices``. Apply that cutoff to all lists to select the candidate rows.
3. Look up the candidates' remaining partial scores to compute their exact scores.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    struct,
    transform,
    when,
)

from budgetweave.llm.vectors import (
    top_k_indices_per_group,
    partition_into_matrices,
    is_finite,
    build_query_blocks,
    build_tiles,
    iter_numpy_rows,
    clean_vectors,
)
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.sources.workspace import materialize

_SCORES_SCHEMA = "width long, block long, query_id long, vec_id long, score long"
_NO_BAR, _LAST_ID = -(2**62), 2**63 - 1
_LOOKUP_BATCH_SIZE = 1 << 14


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    quantized = transform(
        embedding, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite(embedding), quantized)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    slices: int = 2,
    shard_rows: int = 4096,
    block_rows: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs hold integer vectors; see :func:`quantize`. A query never matches its own id, and
    ties go to the smaller ``vec_id``. Rows with a null id, and vectors that are null, empty or
    contain a null, are ignored. Duplicate ids resolve to the lexicographically smallest vector.
    Raises an error if the vector norms are so large that a score might not fit in 63 bits.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1")
    score_order = [desc("score"), "vec_id"]
    # Duplicate vectors tie, so keep only the first k, plus one in case a self-match is excluded.
    candidates = top_n_per_group(
        clean_vectors(vectors, "long"), ["vector"], ["id"], k + 1, "copy"
    )
    shards = materialize(
        partition_into_matrices(candidates.drop("copy"), shard_rows, "shard")
    )
    blocks = build_query_blocks(clean_vectors(queries, "long"), block_rows)

    initial_scores = build_tiles(shards, blocks).mapInArrow(
        partial(_find_initial_top_k, k, slices), _SCORES_SCHEMA
    )
    thresholds = _get_score_thresholds(
        top_n_per_group(initial_scores, ["query_id"], score_order, k, "rank"), k
    )
    blocks_with_thresholds = materialize(blocks.join(thresholds, ["width", "block"]))
    final_scores = build_tiles(shards, blocks_with_thresholds).mapInArrow(
        partial(_search_with_thresholds, k, slices), _SCORES_SCHEMA
    )
    ranked = top_n_per_group(final_scores, ["query_id"], score_order, k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_score_thresholds(top_matches: DataFrame, k: int) -> DataFrame:
    """Collect, per block, the score and id of each query's k-th match, if it has one."""
    kth_match = when(col("rank") == k, struct("query_id", "score", "vec_id"))
    return (
        top_matches.groupBy("width", "block")
        .agg(collect_list(kth_match).alias("bars"))
        .select(
            "width",
            "block",
            col("bars.query_id").alias("barred_ids"),
            col("bars.score").alias("bar_scores"),
            col("bars.vec_id").alias("bar_ids"),
        )
    )


def _iter_partial_scores(tile: dict, slices: int) -> Iterator[np.ndarray]:
    """Yield the tile's query-by-row matrix of partial scores for each slice."""
    queries, vectors = tile["queries"], tile["matrix"]
    score_bound = (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    )
    if score_bound >= 2**62:
        raise OverflowError("inner products of these vectors may not fit in a long")
    # Doubles multiply much faster, and are exact for integers this small.
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    for columns in np.array_split(np.arange(tile["width"]), slices):
        left, right = (
            matrix[:, columns].astype(exact_dtype) for matrix in (queries, vectors)
        )
        yield (left @ right.T).astype(np.int64)


def _exact_top_k(
    tile: dict, candidate_mask: np.ndarray, k: int, thresholds: np.ndarray
) -> pa.RecordBatch:
    """Return each query's top k candidates by exact score, excluding any below its threshold."""
    query_idx, row_idx = np.nonzero(
        candidate_mask & (tile["query_ids"][:, None] != tile["ids"])
    )
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _LOOKUP_BATCH_SIZE):
        batch = slice(start, start + _LOOKUP_BATCH_SIZE)
        scores[batch] = np.vecdot(
            tile["queries"][query_idx[batch]], tile["matrix"][row_idx[batch]]
        )
    query_idx, row_idx, scores = (
        values[scores >= thresholds[query_idx]]
        for values in (query_idx, row_idx, scores)
    )
    top_idx = top_k_indices_per_group(query_idx, k, -scores, row_idx)
    return pa.record_batch(
        {
            "width": np.full(len(top_idx), tile["width"]),
            "block": np.full(len(top_idx), tile["block"]),
            "query_id": tile["query_ids"][query_idx[top_idx]],
            "vec_id": tile["ids"][row_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _find_initial_top_k(
    k: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_numpy_rows(batches):
        # Take k + 1 candidates, since one may be the query's own row.
        num_candidates = min(k + 1, len(tile["ids"]))
        candidate_mask = np.zeros((len(tile["query_ids"]), len(tile["ids"])), bool)
        for partial_scores in _iter_partial_scores(tile, slices):
            np.put_along_axis(
                candidate_mask,
                np.argpartition(partial_scores, -num_candidates)[:, -num_candidates:],
                True,
                axis=1,
            )
        yield _exact_top_k(
            tile, candidate_mask, k, np.full(len(candidate_mask), _NO_BAR)
        )


def _search_with_thresholds(
    k: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_numpy_rows(batches):
        num_queries = len(tile["query_ids"])
        thresholds = np.full(num_queries, _NO_BAR)
        threshold_ids = np.full(num_queries, _LAST_ID)
        query_idx = np.searchsorted(tile["query_ids"], tile["barred_ids"])
        thresholds[query_idx], threshold_ids[query_idx] = (
            tile["bar_scores"],
            tile["bar_ids"],
        )
        # Ties go to the smaller id, so a row with a larger id than the k-th match must exceed the
        # threshold by at least 1.
        min_scores = thresholds[:, None] + (tile["ids"] > threshold_ids[:, None])
        cutoffs = -(-min_scores // slices)
        candidate_mask = np.zeros(cutoffs.shape, bool)
        for partial_scores in _iter_partial_scores(tile, slices):
            candidate_mask |= partial_scores >= cutoffs
        yield _exact_top_k(tile, candidate_mask, k, thresholds)
