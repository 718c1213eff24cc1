"""Planning cube operations: slicing, totals, flat export conversion and plan reconciliation."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id, when

from budgetweave import schemas
from budgetweave.functions.money import amount_or_zero, sum_or_zero, sum_or_null
from budgetweave.functions.text import whole_number
from budgetweave.operators.joins import union_by_name

ATTRIBUTES = (
    "snapshot_name",
    "org_unit",
    "initiative",
    "action_name",
    "nature_code",
    "nature",
    "year_num",
    "month_num",
)

# Maps each column of the common plan schema to its name in the standard flat export.
EXPORT_COLUMNS = dict(
    zip(schemas.PLAN_SCHEMA.names, schemas.CUBE_EXPORT_SCHEMA.names, strict=True)
)

_CUBE_DIMENSIONS = ("entity_code", "year_num", "nature_code")


def convert_export_to_plan(
    export: DataFrame, column_mapping: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Convert a flat export to the common plan schema. Non-numeric years become null.

    ``column_mapping`` maps each plan column to its name in the export. Names are quoted, so they
    may contain the dots and brackets that cube tools generate.
    """
    renamed = export.select(
        [
            _quoted_col(column_mapping[name]).alias(name)
            for name in schemas.PLAN_SCHEMA.names
        ]
    )
    return renamed.withColumn("year_num", whole_number(col("year_num").cast("string")))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def slice_facts(
    facts: DataFrame, entity: int, first_month: int, last_month: int
) -> DataFrame:
    """Aggregate one entity's budget by all attributes over an inclusive ``yyyyMM`` range.

    As in a cube browser, cells with only null amounts are dropped and cells summing to zero remain.
    """
    in_months = col("year_month").between(first_month, last_month)
    in_slice = (col("entity_code") == entity) & in_months
    return (
        facts.filter(in_slice & col("amount").isNotNull())
        .groupBy(*ATTRIBUTES)
        .agg(sum_or_zero("amount").alias("amount"))
    )


def compute_cube_totals(facts: DataFrame) -> DataFrame:
    """Compute each snapshot's amount and action count for every subset of entity, year and nature.

    ``total_mask`` is a bitmask of the rolled-up dimensions: 4 for entity, 2 for year and 1 for
    nature. Facts are pre-aggregated per action before being expanded into the eight grouping sets.
    """
    group_cols = ["snapshot_name", *_CUBE_DIMENSIONS]
    grouping_sets = [
        ["snapshot_name", *dimensions]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(_CUBE_DIMENSIONS, size)
    ]
    return (
        facts.filter(col("amount").isNotNull())
        .groupBy(*group_cols, "action_name")
        .agg(F.sum("amount").alias("amount"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            sum_or_zero("amount").alias("amount"),
            count_distinct("action_name").alias("action_count"),
        )
        .select(
            "snapshot_name", "total_mask", *_CUBE_DIMENSIONS, "amount", "action_count"
        )
    )


def reconcile_to_plan(facts: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the cells where the facts and plan for the same entity, snapshot and year differ."""
    cell_keys = ["org_unit", "action_name", "nature_code", "month_num"]
    has_amount = col("amount").isNotNull()
    plan_with_month = plan.withColumn("month_num", whole_number("month_text"))
    combined = union_by_name(
        facts.filter(has_amount).select(*cell_keys, col("amount").alias("cube_amount")),
        plan_with_month.filter(has_amount).select(
            *cell_keys, col("amount").alias("plan_amount")
        ),
    )
    status = (
        when(col("plan_amount").isNull(), "cube_only")
        .when(col("cube_amount").isNull(), "plan_only")
        .otherwise("differs")
    )
    return (
        combined.groupBy(*cell_keys)
        .agg(
            *(sum_or_null(name).alias(name) for name in ("cube_amount", "plan_amount"))
        )
        .withColumn(
            "difference", amount_or_zero("cube_amount") - amount_or_zero("plan_amount")
        )
        .filter(col("difference") != 0)
        .withColumn("status", status)
    )
