"""Jobs that compare plan snapshots, roll up plan hierarchies and propose budget adjustments."""

from pyspark.sql import DataFrame, SparkSession

from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators import (
    allocation,
    cube,
    plan,
    plan_audits,
    plan_versions,
    units,
)
from budgetweave.plans.books import BudgetDataset
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, Scope
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    new_snapshot: str = "PPA 2026 - 2026/Jul",
) -> DataFrame:
    """Compare the year's expense budget between ``scope.snapshot`` and ``new_snapshot``."""
    expense_plan = read_table(spark, data_dir, "plan_expense")
    return plan_versions.compare_snapshots(
        expense_plan, scope.year, scope.snapshot, new_snapshot
    )


def plan_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the revision history of each expense budget line from full snapshots."""
    history = plan_versions.build_revision_history(
        read_table(spark, data_dir, "plan_expense")
    )
    return TableStore(spark, output).publish("revision_history", history)


def plan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the expense budget by unit, initiative and action for each snapshot and year."""
    return plan_versions.rollup(read_table(spark, data_dir, "plan_expense"))


def cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OLAP cube totals for each combination of entity, year and nature."""
    return cube.compute_cube_totals(read_table(spark, data_dir, "plan_cube"))


def plan_in_force(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare monthly actuals for all years with the plan snapshot effective in each month."""
    dataset = BudgetDataset(spark, data_dir, scope)
    aggregated_plan = plan.pre_aggregate(
        dataset.whole_plan(), by=plan.SNAPSHOT_YEAR_KEYS
    )
    budget = plan.build_budget_lines(aggregated_plan, dataset.targets())
    return plan_versions.compare_to_effective_plan(budget, dataset.postings())


def nature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace natures across name and code changes so their group mapping can be recovered."""
    dataset = BudgetDataset(spark, data_dir)
    return plan_audits.nature_families(
        dataset.whole_plan(), dataset.table("nature_map")
    )


def actuals_to_actions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Allocate each unit's monthly spending to its planned actions, preserving totals."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return allocation.allocate_to_actions(
        dataset.unit_budget(), dataset.unit_spending()
    )


def plan_rephasing(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rephase each unit's monthly budget towards the prior year's spending pattern."""
    dataset = BudgetDataset(spark, data_dir, scope)
    prior_year_expenses = dataset.postings([EXPENSE]).filter(
        is_posted_in_months(scope.year - 1)
    )
    return allocation.rephase(dataset.unit_budget(), prior_year_expenses)


def budget_cut(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    percent: int = 10,
) -> DataFrame:
    """Distribute each expense group's cut evenly across units, reducing only unspent budget."""
    dataset = BudgetDataset(spark, data_dir, scope)
    ytd_totals = units.compute_year_to_date(
        dataset.unit_budget(), dataset.unit_spending()
    )
    return allocation.cut_budgets(ytd_totals, percent)
