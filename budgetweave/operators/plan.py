"""Join the expense and revenue plans to the nature mapping and aggregate by report group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when

from budgetweave import schemas
from budgetweave.functions.money import sum_or_zero
from budgetweave.functions.months import is_valid_month
from budgetweave.functions.text import normalize_key, whole_number
from budgetweave.operators import mapping as mappings
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.scope import FLOWS

# Identifies one version of one year's budget.
SNAPSHOT_YEAR_KEYS = ("snapshot_name", "year_num")


def to_common_schema(plan: DataFrame) -> DataFrame:
    """Cast a plan to the expense plan schema, filling missing expense-only columns with null."""
    types = {field.name: field.dataType.simpleString() for field in schemas.PLAN_SCHEMA}
    missing_cols = (
        set(types) - set(schemas.REVENUE_PLAN_SCHEMA.names) - set(plan.columns)
    )
    exprs = {name: "NULL" if name in missing_cols else name for name in types}
    return plan.selectExpr(
        *(f"CAST({exprs[name]} AS {types[name]}) AS {name}" for name in types)
    )


def union_plans(expense_plan: DataFrame, revenue_plan: DataFrame) -> DataFrame:
    """Union both plans in the common schema, keeping duplicates."""
    return union_by_name(to_common_schema(expense_plan), to_common_schema(revenue_plan))


def filter_snapshot_year(plan: DataFrame, snapshot: str, year: int) -> DataFrame:
    """Filter the plan to one snapshot and year."""
    return plan.filter((col("snapshot_name") == snapshot) & (col("year_num") == year))


def pre_aggregate(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum plan amounts by the raw values of ``by``, ``nature`` and ``month_text``.

    Downstream steps then normalise and map each distinct key once instead of once per line. A sum
    is null if all its amounts are null, so it passes or fails validation just as its lines would.
    """
    return plan.groupBy(*by, "nature", "month_text").agg(
        F.sum("amount").alias("amount")
    )


def join_targets(plan: DataFrame, targets: DataFrame, how: str = "inner") -> DataFrame:
    """Normalise the plan's ``nature`` and null-safe join to all matching rows in ``targets``."""
    return null_safe_join(
        plan.withColumn("nature", normalize_key("nature")), targets, ["nature"], how
    )


def sum_by_group(
    plan: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum amounts into ``planned`` by the raw ``group_name``, ``flow`` and ``month_text``.

    Unmapped lines and lines with a null key are dropped. Duplicate mapping rows fan out the join,
    counting a line once per match. The flow comes from the mapping, not the line's source table.
    """
    keys = ["group_name", "flow", "month_text"]
    mapped = join_targets(pre_aggregate(plan, by), mappings.normalize_join_key(mapping))
    return (
        mapped.dropna(subset=keys)
        .groupBy(*by, *keys)
        .agg(sum_or_zero("amount").alias("planned"))
    )


def map_plan(plan: DataFrame, mapping: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`sum_by_group`, then parse the month. ``1`` and ``01`` remain separate rows."""
    month = whole_number("month_text").alias("month_num")
    return sum_by_group(plan, mapping, by).select(
        *by, "group_name", "flow", month, "planned"
    )


def normalise_and_filter_flows(mapped_plan: DataFrame) -> DataFrame:
    """Lower-case the ``flow`` of a mapped plan and keep only revenue and expense rows."""
    return mapped_plan.withColumn("flow", lower("flow")).filter(
        col("flow").isin(*FLOWS)
    )


def build_budget_lines(
    plan: DataFrame, mapping: DataFrame, flows: Sequence[str] = FLOWS
) -> DataFrame:
    """Join valid plan rows to every valid row for their nature in an already normalised mapping.

    Adds ``month_num``, ``flow`` and ``group_name``, and normalises ``nature``.
    """
    lines = plan.withColumn("month_num", whole_number("month_text"))
    for condition in _line_checks().values():
        lines = lines.filter(condition)
    return join_targets(lines, mappings.filter_valid_mappings(mapping, flows))


def find_rejected_lines(plan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return raw plan rows that yield no budget line, with the first failed check as ``reason``."""
    lines = plan.withColumns(
        {"month_num": whole_number("month_text"), "written": col("nature")}
    )
    with_coverage = join_targets(lines, mappings.compute_coverage(mapping), "left")
    reasons = [
        when(check, None).otherwise(reason) for reason, check in _line_checks().items()
    ]
    return (
        with_coverage.withColumn("nature", col("written"))
        .select(
            *plan.columns,
            coalesce(*reasons, mappings.coverage_gap_reason()).alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def _line_checks() -> dict[str, Column]:
    """Return the validation conditions a plan row must meet, keyed by rejection reason."""
    return {
        "no_snapshot": col("snapshot_name").isNotNull(),
        "no_year": col("year_num").isNotNull(),
        "no_amount": col("amount").isNotNull(),
        "bad_month": is_valid_month(col("month_num")),
    }
