"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993). Each node splits its rows at ``radius``, their median distance from a vantage point. By the
triangle inequality, the subtree on the opposite side from a query is at least ``|d - radius|``
away, where ``d`` is the query's distance from the vantage point. That subtree is pruned if this
lower bound, times ``relaxation``, exceeds the distance to the current k-th nearest neighbour.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exists, lit, zeroifnull

from budgetweave.llm.arrays import build_list_array
from budgetweave.llm.vectors import (
    top_k_indices_per_group,
    partition_into_matrices,
    build_query_blocks,
    build_tiles,
    iter_numpy_rows,
    clean_vectors,
)
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.sources.workspace import materialize

_INDEX_SCHEMA = (
    "width long, shard long, ids array<long>, matrix array<double>, "
    "vantages array<long>, radii array<double>"
)
_VANTAGE_TRIALS = 8
_LEAF = -1
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max
# Relative tolerance on distance bounds, so that rounding error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-9


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 256
) -> DataFrame:
    """Build a Parquet-compatible index with one tree (row) per shard of about ``shard_rows`` vectors.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Duplicate ids keep the lexicographically smallest vector.
    """
    if min(shard_rows, leaf_rows) < 1:
        raise ValueError("shards and leaves need at least one row")
    shards = partition_into_matrices(
        _filter_nonzero_vectors(vectors), shard_rows, "shard"
    )
    return materialize(
        shards.mapInArrow(partial(_build_trees, leaf_rows), _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 2.0,
    block_rows: int = 512,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are cleaned as in :func:`build_index` and never match their own id. Ties go to the
    smaller ``vec_id``. A ``relaxation`` of 1 gives an exact search. Larger values prune more, and
    the neighbour at each rank is at most ``relaxation`` times as far as the true one. ``score`` is
    always the exact distance.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    candidates = build_tiles(
        index, build_query_blocks(_filter_nonzero_vectors(queries), block_rows)
    ).mapInArrow(
        partial(_search_tiles, k, relaxation),
        "query_id long, vec_id long, score double",
    )
    ranked = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    recall_row = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("hit")))
        .first()
    )
    return 1.0 if recall_row[0] is None else recall_row[0]


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return clean_vectors(
        vectors.filter(exists("embedding", lambda component: component != 0)), "double"
    )


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=-1))


def _build_trees(
    leaf_rows: int, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_numpy_rows(shards):
        order, vantages, radii = _build_tree(shard["matrix"], leaf_rows)
        list_columns = {
            "ids": shard["ids"][order],
            "matrix": shard["matrix"][order].ravel(),
            "vantages": vantages,
            "radii": radii,
        }
        yield pa.record_batch(
            {"width": [shard["width"]], "shard": [shard["shard"]]}
            | {
                name: build_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
        )


def _build_tree(
    points: np.ndarray, leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree and return its row order and each node's vantage point and radius.

    Vantage points are indices into the reordered rows. The root is node 1, and the near and far
    children of node n are nodes 2n and 2n + 1.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(points))
    vantages = np.full(4 * (len(points) // leaf_rows + 1), _LEAF)
    radii = np.zeros(len(vantages))
    stack = [(1, 0, len(points))]
    while stack:
        node, low, high = stack.pop()
        if high - low <= leaf_rows:
            continue
        rows, middle = order[low:high], (low + high) // 2
        # Pick the candidate with the highest distance variance, since it prunes the most.
        candidates = rng.choice(rows, _VANTAGE_TRIALS)
        sample = rng.choice(rows, 64)
        vantages[node] = candidates[
            _euclidean_distances(points[candidates, None], points[sample])
            .var(1)
            .argmax()
        ]
        distances = _euclidean_distances(points[rows], points[vantages[node]])
        distance_order = np.argsort(distances, kind="stable")
        radii[node] = distances[distance_order[middle - low]]
        order[low:high] = rows[distance_order]
        stack += [(2 * node, low, middle), (2 * node + 1, middle, high)]
    return order, np.where(vantages == _LEAF, _LEAF, np.argsort(order)[vantages]), radii


class _BatchTreeSearch:
    """Vectorized k-nearest-neighbour search of one tree for a block of queries."""

    def __init__(self, tile: dict, k: int, relaxation: float) -> None:
        self._tile = tile
        self._k = k
        self._relaxation = relaxation
        self.distances = np.full((len(tile["queries"]), k), np.inf)
        self.ids = np.full(self.distances.shape, _NO_NEIGHBOUR_ID)
        self._visit(np.arange(len(self.ids)), 1, 0, len(tile["ids"]))

    def _visit(self, active_idx: np.ndarray, node: int, low: int, high: int) -> None:
        if not len(active_idx):
            return
        vantage = self._tile["vantages"][node]
        radius = self._tile["radii"][node]
        if vantage == _LEAF:
            self._scan(active_idx, low, high)
            return
        distances = _euclidean_distances(
            self._tile["queries"][active_idx], self._tile["matrix"][vantage]
        )
        lower_bounds = np.abs(distances - radius) - _ROUNDING_TOLERANCE * (
            distances + radius
        )
        inside = distances < radius
        middle = (low + high) // 2
        near = (2 * node, low, middle)
        far = (2 * node + 1, middle, high)

        def should_visit_other_side(mask: np.ndarray) -> np.ndarray:
            return mask & ~(
                lower_bounds * self._relaxation > self.distances[active_idx, -1]
            )

        # Queries with fewer than k neighbours visit their own side first to get a tight bound.
        far_first = ~inside & (self.ids[active_idx, -1] == _NO_NEIGHBOUR_ID)
        self._visit(active_idx[far_first], *far)
        self._visit(active_idx[inside | should_visit_other_side(~inside)], *near)
        self._visit(
            active_idx[~inside & ~far_first | should_visit_other_side(inside)], *far
        )

    def _scan(self, active_idx: np.ndarray, low: int, high: int) -> None:
        """Prefilter a leaf with one matrix product, then update the top k by exact distance."""
        queries = self._tile["queries"][active_idx]
        k = self._k
        points = self._tile["matrix"][low:high]
        ids = self._tile["ids"][low:high]
        squared_norm_sums = np.square(queries).sum(1)[:, None] + np.square(points).sum(
            1
        )
        squared_lower_bounds = (
            squared_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ points.T
        )
        pruned = squared_lower_bounds > np.square(self.distances[active_idx, -1:])
        query_idx, point_idx = np.nonzero(
            ~pruned & (self._tile["query_ids"][active_idx, None] != ids)
        )

        groups = np.concatenate([np.repeat(np.arange(len(active_idx)), k), query_idx])
        distances = np.append(
            self.distances[active_idx],
            _euclidean_distances(queries[query_idx], points[point_idx]),
        )
        candidate_ids = np.append(self.ids[active_idx], ids[point_idx])
        top_k = top_k_indices_per_group(groups, k, distances, candidate_ids).reshape(
            -1, k
        )
        self.distances[active_idx], self.ids[active_idx] = (
            distances[top_k],
            candidate_ids[top_k],
        )


def _search_tiles(
    k: int, relaxation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_numpy_rows(batches):
        neighbours = _BatchTreeSearch(tile, k, relaxation)
        query_idx, rank = np.nonzero(neighbours.ids != _NO_NEIGHBOUR_ID)
        yield pa.record_batch(
            {
                "query_id": tile["query_ids"][query_idx],
                "vec_id": neighbours.ids[query_idx, rank],
                "score": neighbours.distances[query_idx, rank],
            }
        )
