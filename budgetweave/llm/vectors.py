"""Pack vectors into bounded-size matrices for blockwise comparison of every query with every row.

A vector table has an integer ``vec_id`` and an array ``embedding``. Vectors are compared only
with others of the same dimension (``width``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from budgetweave.operators.joins import null_safe_join
from budgetweave.sources.workspace import materialize


def is_finite(embedding: Column | str) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    finite = forall(embedding, lambda component: F.abs(component) < float("inf"))
    return coalesce(finite, lit(False))


def clean_vectors(vectors: DataFrame, component_type: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-empty vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_valid = (
        col("vec_id").isNotNull() & is_finite("embedding") & (size("embedding") > 0)
    )
    vector = F.min("embedding").cast(f"array<{component_type}>").alias("vector")
    return (
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(vector)
    )


def partition_into_matrices(
    vectors: DataFrame, target_rows: int, partition_col: str
) -> DataFrame:
    """Hash-partition :func:`clean_vectors` output into matrices of about ``target_rows`` vectors.

    Each partition becomes one row: ``width``, the partition id in ``partition_col``, ascending
    ``ids``, and their vectors flattened in row-major order in ``matrix``.
    """
    vectors = materialize(vectors).withColumn("width", size("vector"))
    partition_counts = materialize(
        vectors.groupBy("width").agg(ceil(count("*") / target_rows).alias("parts"))
    )
    partition_id = pmod(xxhash64("id"), col("parts")).alias(partition_col)
    members = sort_array(collect_list(struct("id", "vector"))).alias("members")
    partitions = (
        null_safe_join(vectors, partition_counts, ["width"])
        .groupBy("width", partition_id)
        .agg(members)
    )
    ids = col("members.id").alias("ids")
    matrix = flatten("members.vector").alias("matrix")
    return partitions.select("width", partition_col, ids, matrix)


def build_query_blocks(queries: DataFrame, block_rows: int) -> DataFrame:
    """Pack :func:`clean_vectors` output into blocks: ``width``, ``block``, ``query_ids``, ``queries``."""
    blocks = partition_into_matrices(queries, block_rows, "block")
    return materialize(
        blocks.withColumnsRenamed({"ids": "query_ids", "matrix": "queries"})
    )


def build_tiles(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each shard to every query block of the same width, distributed evenly across tasks."""
    join_keys = ["width", "shard", "block"]

    def replicate(df: DataFrame, other_df: DataFrame, partition_col: str) -> DataFrame:
        max_ids = materialize(
            other_df.groupBy("width").agg(F.max(partition_col).alias(partition_col))
        )
        partition_id = explode(sequence(lit(0), col(partition_col)))
        return null_safe_join(df, max_ids, ["width"]).withColumn(
            partition_col, partition_id
        )

    # Tiles are compute-heavy for their size, so set the partition count to prevent coalescing.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = replicate(shards, blocks, "block").repartition(num_partitions, *join_keys)
    return left.join(
        replicate(blocks, shards, "shard").repartition(num_partitions, *join_keys),
        join_keys,
    )


def iter_numpy_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, with lists as NumPy arrays and ``matrix`` and ``queries`` as 2D arrays."""
    for batch in batches:
        for cells in zip(*batch.columns):
            row = {
                name: (
                    cell.values.to_numpy()
                    if pa.types.is_list(cell.type)
                    else cell.as_py()
                )
                for name, cell in zip(batch.schema.names, cells)
            }
            for name in row.keys() & {"matrix", "queries"}:
                row[name] = row[name].reshape(-1, row["width"])
            yield row


def top_k_indices_per_group(
    groups: np.ndarray, k: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's first ``k`` entries, sorted by group, then ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), groups])
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]
