"""Skew-resistant window calculations for groups of any size.

A window function sorts each group in a single task, and one account may hold a third of the ledger.
This module range-partitions the rows into evenly sized slices and runs the window within each one.
The few groups that span a slice boundary are adjusted with a carry from their preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from budgetweave.sources.workspace import COMPACT_CODEC, materialize

_SLICE_COL = "_slice"
_GROUP_COL = "_group"
_CARRY_COL = "_carry"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum, including the current row, for each named expression in ``exprs``.

    Sums are partitioned by ``keys``, or global if there are none. The ``order_by`` columns sort
    ascending and must uniquely identify rows within a group. Expressions must not evaluate to null.
    """
    running_window = _within_slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry_window = _across_slices_window().rowsBetween(Window.unboundedPreceding, -1)
    return _apply_sliced_window(
        df,
        keys,
        order_by,
        local={name: F.sum(expr).over(running_window) for name, expr in exprs.items()},
        summaries={name: F.sum(expr) for name, expr in exprs.items()},
        carry=lambda summary: F.sum(summary).over(carry_window),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers as ``output_col``. ``order_by`` must uniquely identify rows.

    Numbering needs no window within a slice, so it takes one shuffle where a running sum takes two.
    """
    id_cols = {
        _SLICE_COL: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sliced = materialize(df.orderBy(*order_by).withColumns(id_cols), COMPACT_CODEC)
    slice_stats = sliced.groupBy(_SLICE_COL).agg(
        count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = (F.sum("size").over(_across_slices_window()) - col("last")).alias(
        _CARRY_COL
    )
    offsets = slice_stats.withColumn(_GROUP_COL, col(_SLICE_COL).isNotNull()).select(
        _SLICE_COL, offset
    )
    joined = sliced.join(broadcast(offsets), _SLICE_COL)
    return joined.withColumn(output_col, col(output_col) + col(_CARRY_COL)).drop(
        _SLICE_COL, _CARRY_COL
    )


def add_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row (null for a group's first row).

    ``keys`` and ``order_by`` are as in :func:`with_running_sums`.
    """
    row_struct = struct(*columns)
    return _apply_sliced_window(
        df,
        keys,
        order_by,
        local={"previous": lag(row_struct).over(_within_slice_window(keys, order_by))},
        summaries={"previous": max_by(row_struct, struct(*order_by))},
        carry=lambda summary: lag(summary).over(_across_slices_window()),
        combine=coalesce,
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit below the shuffle, so each map task emits at most ``n`` rows even for a
    skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _within_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE_COL, *keys).orderBy(*order_by)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_COL).orderBy(_SLICE_COL)


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    local: dict[str, Column],
    summaries: dict[str, Column],
    carry: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the ``local`` columns, each combined with the carry from the group's preceding slices.

    ``summaries`` are aggregates per group and slice, and ``carry`` applies a window over them.
    """
    # Spark samples the data to choose range boundaries, so materialize to keep the slices stable.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COL, spark_partition_id()
    )
    sliced = materialize(partitioned)
    slice_count = max(len(sliced.inputFiles()), 1)
    local_results = sliced.repartitionById(slice_count, _SLICE_COL).withColumns(local)
    if slice_count == 1:
        return local_results.drop(_SLICE_COL)

    # Only a slice's last group can continue into the next slice, so both broadcast tables have
    # at most two rows per slice, regardless of data size.
    group_key = struct(*keys) if keys else col(_SLICE_COL).isNotNull()
    boundary_groups = (
        sliced.groupBy(_SLICE_COL)
        .agg(F.max(group_key).alias(_GROUP_COL))
        .select(_GROUP_COL)
    )
    carry_struct = struct(*(carry(col(name)).alias(name) for name in local))
    carries = (
        sliced.withColumn(_GROUP_COL, group_key)
        .join(broadcast(boundary_groups), _GROUP_COL, "left_semi")
        .groupBy(_GROUP_COL, _SLICE_COL)
        .agg(*(summary.alias(name) for name, summary in summaries.items()))
        .select(_GROUP_COL, _SLICE_COL, carry_struct.alias(_CARRY_COL))
    )
    return (
        local_results.withColumn(_GROUP_COL, group_key)
        .join(broadcast(carries), [_GROUP_COL, _SLICE_COL], "left")
        .withColumns(
            {name: combine(col(name), col(_CARRY_COL)[name]) for name in local}
        )
        .drop(_GROUP_COL, _SLICE_COL, _CARRY_COL)
    )
