"""The mapping from a plan line's nature to its report group and flow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, lower, when

from budgetweave import schemas
from budgetweave.functions.text import empty_to_null, normalize_key
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.submissions import get_latest_records
from budgetweave.scope import EXPENSE, FLOWS, REVENUE
from budgetweave.sources.workspace import materialize


def normalize_join_key(mapping: DataFrame) -> DataFrame:
    """Convert empty mapping fields to null and normalise the ``nature`` join key."""
    cleaned = mapping.withColumns(
        {name: empty_to_null(name) for name in schemas.MAPPING_SCHEMA.names}
    )
    return cleaned.withColumn("nature", normalize_key("nature"))


def normalize_mapping(mapping: DataFrame) -> DataFrame:
    """Apply :func:`normalize_join_key`, then normalise ``group_name`` and lower-case ``flow``."""
    normalized_cols = {"group_name": normalize_key("group_name"), "flow": lower("flow")}
    return normalize_join_key(mapping).withColumns(normalized_cols)


def filter_valid_mappings(
    mapping: DataFrame, flows: Sequence[str] = FLOWS
) -> DataFrame:
    """Filter :func:`normalize_mapping` output to rows with a group and a flow in ``flows``."""
    return mapping.filter(col("group_name").isNotNull() & col("flow").isin(*flows))


def compute_coverage(mapping: DataFrame) -> DataFrame:
    """Count the mapping rows with a non-null group for each ``nature``, in total and per flow."""
    has_group = col("group_name").isNotNull()
    return (
        normalize_mapping(mapping)
        .groupBy("nature")
        .agg(
            count_if(has_group).alias("grouped_rows"),
            count_if(has_group & (col("flow") == REVENUE)).alias("revenue_rows"),
            count_if(has_group & (col("flow") == EXPENSE)).alias("expense_rows"),
        )
    )


def coverage_gap_reason() -> Column:
    """Return the reason a nature has no valid mapping, or null if it has one.

    Use after an outer join to the output of :func:`compute_coverage`.
    """
    return (
        when(col("grouped_rows").isNull(), "unmapped")
        .when(col("grouped_rows") == 0, "no_group")
        .when(col("revenue_rows") + col("expense_rows") == 0, "bad_flow")
    )


def upsert_proposals(mapping: DataFrame, proposals: DataFrame) -> DataFrame:
    """Upsert proposed records into the mapping and return the normalised result.

    The latest valid proposal for a nature replaces all of that nature's rows. ``status`` records
    whether a row was ``inserted``, ``updated`` or ``kept``, and ``file_id`` its source file.
    """
    current = normalize_mapping(mapping)
    valid_proposals = filter_valid_mappings(normalize_mapping(proposals)).filter(
        col("nature").isNotNull()
    )
    latest_proposals = materialize(get_latest_records(valid_proposals, ["nature"]))
    existing_keys = current.select("nature", lit("updated").alias("status")).distinct()
    upserts = latest_proposals.join(existing_keys, "nature", "left").fillna(
        {"status": "inserted"}
    )
    unchanged = current.join(latest_proposals, "nature", "left_anti").withColumn(
        "status", lit("kept")
    )
    return union_by_name(upserts, unchanged).select(
        *schemas.MAPPING_SCHEMA.names, "status", "file_id"
    )
