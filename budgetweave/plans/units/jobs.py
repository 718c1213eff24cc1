"""Jobs that compare expenses with budget and forecast across all organisational units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators import explanation, forecast, report, units
from budgetweave.plans.books import BudgetDataset
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, Scope
from budgetweave.sources.store import TableStore


def unit_reconcile(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile each unit's expenses with its budget and latest forecast, and publish the result."""
    reconciled_df = BudgetDataset(spark, data_dir, scope).unit_reconciled()
    return TableStore(spark, output).publish("unit_reconciled", reconciled_df)


def unit_reports(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish one month-by-metric expense report per unit, each with its own total row."""
    reconciled_df = BudgetDataset(spark, data_dir, scope).unit_reconciled()
    in_period_df = reconciled_df.filter(col("month_num") <= scope.month_end)
    reports_df = report.pivot_with_totals(in_period_df, "org_unit", scope.month_end)
    return TableStore(spark, output).publish("unit_reports", reports_df)


def unit_variance(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly and year-to-date budget variance for each unit and group."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return units.compute_budget_variance(dataset.unit_budget(), dataset.unit_spending())


def top_overruns(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, *, count: int = 10
) -> DataFrame:
    """Find the units with the largest budget overruns per group, as of the last closed month."""
    dataset = BudgetDataset(spark, data_dir, scope)
    ytd_df = units.compute_year_to_date(
        dataset.unit_budget(), dataset.unit_spending(), scope.last_closed_month
    )
    return units.top_overruns(ytd_df, count)


def budget_exhaustion(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the remaining annual budget per unit and group, and the date it was exhausted."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return units.compute_budget_exhaustion(
        dataset.unit_budget(), dataset.unit_spending()
    )


def year_end_outlook(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the projected full-year expense and budget headroom for each unit and group."""
    return units.compute_full_year_outlook(
        BudgetDataset(spark, data_dir, scope).unit_reconciled(), scope.last_closed_month
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the units' forecast error against actuals, by group and lead time in months."""
    dataset = BudgetDataset(spark, data_dir, scope)
    forecasts_df = dataset.forecast_records()
    postings_df = dataset.year_postings()
    return forecast.evaluate_accuracy(
        forecasts_df, postings_df, scope.year, scope.last_closed_month
    )


def org_tree_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up budget and spending through a unit hierarchy of any depth."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return units.consolidate(
        dataset.table("org_units"), dataset.unit_budget(), dataset.unit_spending()
    )


def explain_variance(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, *, count: int = 5
) -> DataFrame:
    """Find the organisational slices that best explain each month's variance from the plan.

    ``is_open`` flags months that are not yet closed and so have incomplete actuals.
    """
    dataset = BudgetDataset(spark, data_dir, scope)
    prior_year_df = units.filter_attributed_rows(
        dataset.postings([EXPENSE]).filter(is_posted_in_months(scope.year - 1))
    )
    slices_df = explanation.explain_variance(
        dataset.table("org_units"),
        dataset.unit_budget(),
        dataset.unit_spending(),
        prior_year_df,
        count,
    )
    return slices_df.withColumn("is_open", col("month_num") > scope.last_closed_month)
