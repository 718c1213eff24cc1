"""Hierarchy rollups and connected components, in a number of iterations logarithmic in graph depth.

Each iteration is materialized to shared storage, so losing an executor costs at most part of one
iteration. High-degree nodes are pre-aggregated or rely on skew handling in :func:`null_safe_join`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.sources.workspace import materialize


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up measures through a hierarchy of any depth, which may contain cycles.

    ``nodes`` has a unique ``node``, its ``parent`` (an existing node, or null) and the measures.
    The result has ``node``, ``root``, ``depth`` and each measure summed over the node and its
    descendants. Root and depth are null on and below a cycle, whose members share one subtree.

    Uses pointer jumping: each iteration doubles the ancestor and descendant levels covered. The
    state stays at one row per node, so the transitive closure is never built.
    """
    nodes = materialize(nodes)
    state = nodes.select(
        "node",
        col("parent").alias("ahead"),
        col("node").alias("top"),
        lit(0).alias("links"),
        col("node").alias("least"),
        *measures,
    )
    target_count = None
    while True:
        state = materialize(_pointer_jump(state, measures))
        prev_target_count = target_count
        target_count, min_updates = state.agg(
            count_distinct("ahead"), count_if("lowered")
        ).first()
        # Once the set of pointer targets stops shrinking, it contains exactly the cycle members.
        if target_count == 0 or (target_count == prev_target_count and not min_updates):
            break

    has_root = col("ahead").isNull()
    return state.join(_cycle_sums(nodes, state, measures), "node", "left").select(
        "node",
        when(has_root, col("top")).alias("root"),
        when(has_root, col("links")).alias("depth"),
        *(coalesce(col("shared")[name], name).alias(name) for name in measures),
    )


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping step, extending each path from n nodes to 2n.

    Each row describes the upward path of n nodes starting at ``node``: ``top`` is the last node,
    ``links`` the distance to it, ``least`` the minimum node ID on the path and ``ahead`` the next
    ancestor. The measures cover n levels of the subtree, starting at ``node``.
    """
    active = state.filter(col("ahead").isNotNull())
    finished = state.filter(col("ahead").isNull()).withColumn("lowered", lit(False))
    ancestor_state = state.select(
        col("node").alias("ahead"),
        struct("ahead", "top", "links", "least").alias("beyond"),
    )
    extended = null_safe_join(active, ancestor_state, ["ahead"]).select(
        "node",
        "beyond.ahead",
        "beyond.top",
        (col("links") + 1 + col("beyond.links")).alias("links"),
        least("least", "beyond.least").alias("least"),
        (col("beyond.least") < col("least")).alias("lowered"),
        *measures,
    )
    contributions = active.select(col("ahead").alias("node"), *measures)
    return (
        union_by_name(finished, extended, contributions)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ahead", "top", "links", "least", "lowered")
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def _cycle_sums(
    nodes: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each cycle member with ``shared``, the totals over its cycle and all descendants.

    Pointer jumping recounts these nodes on every traversal of the cycle, so their totals are
    recomputed from the input.
    """
    rootless = state.filter(col("ahead").isNotNull())
    cycle_ids = rootless.select(col("node").alias("ahead"), col("least").alias("cycle"))
    node_cycles = null_safe_join(rootless.select("node", "ahead"), cycle_ids, ["ahead"])
    totals_struct = struct(*(F.sum(name).alias(name) for name in measures))
    cycle_totals = (
        node_cycles.join(nodes, "node")
        .groupBy("cycle")
        .agg(totals_struct.alias("shared"))
    )
    members = node_cycles.select(col("ahead").alias("node"), "cycle").distinct()
    return null_safe_join(members, cycle_totals, ["cycle"]).drop("cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the minimum node ID in its component.

    ``edges`` has the columns ``node`` and ``other``; self-loops are ignored. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until each component is a star around its minimum node. The edge count never
    grows.
    """
    canonical_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    leaves = canonical_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots = canonical_edges.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return union_by_name(leaves, roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
