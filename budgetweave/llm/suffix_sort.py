"""Vectorized suffix sorting within a single bucket."""

import numpy as np

from budgetweave.llm.arrays import sizes_to_offsets


def to_sort_keys(*matrices: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices horizontally into uint64 keys that preserve lexicographic order."""
    width = sum(matrix.shape[1] for matrix in matrices)
    padding = np.zeros((len(matrices[0]), -width % 8), np.uint8)
    return np.hstack([*matrices, padding]).view(">u8").astype(np.uint64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return each row's rank, the number of rows that sort before it. Equal rows share a rank.

    Implements Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997).
    Each partition is split three ways on one character around a random pivot, and only the rows
    equal to the pivot advance to the next character. Each step is vectorized over all active
    partitions.
    """
    num_rows, width = keys.shape
    characters = np.ascontiguousarray(keys.T).ravel()
    rng = np.random.default_rng(0)
    ranks = np.zeros(num_rows, np.int64)
    # Row indices grouped by active partition, and each partition's size, minimum rank and depth.
    rows = np.arange(num_rows)
    sizes = np.array([num_rows])
    base_ranks = np.array([0])
    depths = np.array([0])
    while len(rows):
        offsets = sizes_to_offsets(sizes)
        current_chars = characters.take(rows + np.repeat(depths * num_rows, sizes))
        pivots = np.repeat(current_chars[offsets[:-1] + rng.integers(sizes)], sizes)
        masks = (
            current_chars < pivots,
            current_chars == pivots,
            current_chars > pivots,
        )
        num_less, num_equal = (
            np.add.reduceat(mask, offsets[:-1], dtype=np.int64) for mask in masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + num_less, base_ranks + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])

        partition_done = (sizes <= 1) | (depths == width)
        row_done = np.repeat(partition_done, sizes)
        ranks[rows.compress(row_done)] = np.repeat(
            base_ranks.compress(partition_done), sizes.compress(partition_done)
        )
        rows, active = rows.compress(~row_done), np.flatnonzero(~partition_done)
        sizes = sizes[active]
        base_ranks = base_ranks[active]
        depths = depths[active]
    return ranks


def longest_common_prefix_lengths(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the byte length of each row's longest common prefix with any non-identical row."""
    row_by_rank = np.full(len(keys), -1)
    row_by_rank[ranks] = np.arange(len(keys))
    distinct_ranks = np.flatnonzero(row_by_rank >= 0)
    sorted_bytes = keys[row_by_rank[distinct_ranks]].astype(">u8").view(np.uint8)
    adjacent_lcp = np.pad((sorted_bytes[1:] != sorted_bytes[:-1]).argmax(axis=1), 1)
    lcp_by_rank = np.zeros(len(keys), np.int64)
    lcp_by_rank[distinct_ranks] = np.maximum(adjacent_lcp[:-1], adjacent_lcp[1:])
    return lcp_by_rank[ranks]


def min_per_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value among rows with the same rank."""
    min_values = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_values, ranks, values)
    return min_values[ranks]
