"""Jobs that return the intermediate output of each report stage, in pipeline order.

Use them to trace an incorrect figure to the stage that introduced it. They are built from the same
operators as the report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, initcap

from budgetweave.functions.accounts import account_group_label
from budgetweave.functions.display import format_compact, format_currency, result_sign
from budgetweave.functions.money import sum_or_zero
from budgetweave.functions.months import (
    month_from_name,
    month_label,
    is_posted_in_months,
)
from budgetweave.functions.text import normalize_key, whole_number
from budgetweave.operators import ledger, mapping, plan, reconcile, report, submissions
from budgetweave.operators.joins import union_by_name
from budgetweave.plans.books import BudgetDataset
from budgetweave.plans.report.publishing import publish_report
from budgetweave.scope import DEFAULT_SCOPE, REVENUE, Scope
from budgetweave.sources.store import TableStore


def ledger_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum ledger entries by calendar month, which helps to spot mistyped dates."""
    entries_df = ledger.with_period(
        BudgetDataset(spark, data_dir).table("ledger_entries")
    )
    return _count_and_sum(entries_df, "year_num", "month_num")


def ledger_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter ledger entries to the report's year and account classes."""
    entries_df = ledger.filter_by_flows(
        BudgetDataset(spark, data_dir).table("ledger_entries"), scope.chart
    )
    output_columns = [
        "entry_id",
        "posting_date",
        "flow",
        "level1",
        "level3",
        "level4",
        "amount",
    ]
    return entries_df.filter(is_posted_in_months(scope.year)).select(output_columns)


def revenue_labels(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report label of each revenue account."""
    revenue_df = ledger.filter_by_flows(
        BudgetDataset(spark, data_dir).table("ledger_entries"), scope.chart, [REVENUE]
    )
    accounts_df = _count_and_sum(revenue_df, "flow", "level3", "level4")
    return accounts_df.withColumn("group_name", account_group_label(scope.chart)).drop(
        "flow"
    )


def sorted_actuals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sort the actuals of both flows by group and month, so that similar labels are adjacent."""
    return ledger.sort_by_group_and_month(
        BudgetDataset(spark, data_dir, scope).actuals()
    )


def expense_plan_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter the expense plan by snapshot and year."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return dataset.in_scope(plan.to_common_schema(dataset.table("plan_expense")))


def revenue_plan_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter the revenue plan by snapshot and year, and align it to the expense plan's schema."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return dataset.in_scope(plan.to_common_schema(dataset.table("plan_revenue")))


def whole_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the revenue and expense plans across all snapshots and years."""
    return BudgetDataset(spark, data_dir).whole_plan()


def nature_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ``nature`` in the plan with its normalized join key."""
    spellings_df = _count_and_sum(BudgetDataset(spark, data_dir).whole_plan(), "nature")
    return spellings_df.withColumn("nature_key", normalize_key("nature"))


def plan_month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw month in the plan with its parsed month number."""
    spellings_df = _count_and_sum(
        BudgetDataset(spark, data_dir).whole_plan(), "month_text"
    )
    return spellings_df.withColumn("month_num", whole_number("month_text"))


def forecast_month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month name in the active or submitted forecasts with its parsed month number."""
    dataset = BudgetDataset(spark, data_dir)
    parsed_df = submissions.parse_forecast_files(dataset.table("csv_files"))
    valid_df = parsed_df.filter(col("reason").isNull())
    forecasts_df = union_by_name(
        dataset.table("forecast_revenue"), dataset.table("forecast_expense"), valid_df
    )
    return _count_and_sum(forecasts_df, "month_name").withColumn(
        "month_num", month_from_name("month_name")
    )


def mapped_plan_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join each in-scope plan row to every mapping row for its nature."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return plan.join_targets(
        dataset.year_plan(), mapping.normalize_join_key(dataset.table("nature_map"))
    )


def plan_by_group(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum the mapped plan by group, flow and month, before those keys are normalized."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return plan.sum_by_group(dataset.year_plan(), dataset.table("nature_map"))


def plan_by_flow(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the planned amounts that map to the revenue or expense flow."""
    return plan.normalise_and_filter_flows(
        BudgetDataset(spark, data_dir, scope).mapped_plan()
    )


def plan_beside_actuals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Full outer join the plan and actuals, leaving nulls where a source has no match."""
    sources = BudgetDataset(spark, data_dir, scope).sources()
    return reconcile.full_outer_join(
        reconcile.JOIN_KEYS, planned=sources.planned, actual=sources.actual
    )


def sources_lined_up(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Full outer join the plan, actuals and forecasts, leaving nulls where a source has no match."""
    return reconcile.full_outer_join(
        reconcile.JOIN_KEYS, **BudgetDataset(spark, data_dir, scope).sources()._asdict()
    )


def filled_measures(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fill null measures in the joined sources with 0."""
    return reconcile.fill_measures(sources_lined_up(spark, data_dir, scope))


def final_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each row's final value before the month cutoff, including null and invalid months."""
    return reconcile.with_final_value(filled_measures(spark, data_dir, scope))


def closed_months(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the reconciled rows up to and including the last closed month."""
    return reconcile.reconcile(
        BudgetDataset(spark, data_dir, scope).sources(), scope.last_closed_month
    )


def sorted_final_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sort the final values in display order, with null months last within each flow."""
    return reconcile.sort_by_month(final_values(spark, data_dir, scope))


def monthly_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum the four value columns by flow and month."""
    return report.compute_monthly_totals(
        BudgetDataset(spark, data_dir, scope).reconciled()
    )


def flows_side_by_side(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot revenue and expense into columns, with one row per month."""
    return report.pivot_flows(BudgetDataset(spark, data_dir, scope).reconciled())


def net_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each month's revenue, expense and net surplus or deficit."""
    return report.with_net_values(flows_side_by_side(spark, data_dir, scope))


def monthly_results(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each month's final net result and its display sign."""
    net_result = col("final_value")
    monthly_df = net_values(spark, data_dir, scope)
    return monthly_df.select(
        "month_num", net_result, result_sign(net_result).alias("result_sign")
    )


def month_headings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the heading and caption of each month with data. Months with no heading get no column."""
    by_month = final_values(spark, data_dir, scope).groupBy("month_num")
    heading = month_label(col("month_num"))
    totals_df = by_month.agg(sum_or_zero("final_value").alias("final_value"))
    return totals_df.withColumns({"heading": heading, "caption": initcap(heading)})


def kpi_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the three KPIs as unformatted numbers."""
    return report.compute_kpi_totals(BudgetDataset(spark, data_dir, scope).reconciled())


def month_cells(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot each group's actual, planned and forecast amounts by month."""
    labelled_df = report.filter_labelled_rows(
        BudgetDataset(spark, data_dir, scope).reconciled()
    )
    return labelled_df.groupBy("flow", "group_name").agg(
        *report.month_pivot_aggregates(scope.month_end)
    )


def closed_month_cells(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot the closed months into the full report layout, with zeros for open months."""
    labelled_df = report.filter_labelled_rows(closed_months(spark, data_dir, scope))
    return labelled_df.groupBy("flow", "group_name").agg(
        *report.month_pivot_aggregates(scope.month_end)
    )


def period_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum the final values by flow and group."""
    labelled_df = report.filter_labelled_rows(
        BudgetDataset(spark, data_dir, scope).reconciled()
    )
    return labelled_df.groupBy("flow", "group_name").agg(report.period_total())


def flow_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the revenue and expense tables in display order, each ending with its total row."""
    reconciled_df = BudgetDataset(spark, data_dir, scope).reconciled()
    return report.pivot_with_totals(reconciled_df, "flow", scope.month_end).orderBy(
        "flow", "row_no"
    )


def group_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the revenue and expense group rows, with monthly columns and the period total."""
    return (
        flow_tables(spark, data_dir, scope)
        .filter(~col("is_total"))
        .drop("row_no", "is_total")
    )


def total_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the total rows of the revenue and expense tables."""
    return (
        flow_tables(spark, data_dir, scope)
        .filter(col("is_total"))
        .drop("row_no", "is_total")
    )


def compact_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Format the four value columns of each reconciled row in the report's compact notation."""
    formatted_columns = {
        name: format_compact(col(name)) for name in reconcile.VALUE_COLUMNS
    }
    return (
        BudgetDataset(spark, data_dir, scope)
        .reconciled()
        .withColumns(formatted_columns)
    )


def currency_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Format the four value columns of each reconciled row as currency with two decimal places."""
    formatted_columns = {
        name: format_currency(col(name)) for name in reconcile.VALUE_COLUMNS
    }
    return (
        BudgetDataset(spark, data_dir, scope)
        .reconciled()
        .withColumns(formatted_columns)
    )


def published_totals(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish the report from the input tables and join each stored total to its stored KPI.

    ``unlabelled`` is their difference: the amount included in a KPI that has no group label.
    """
    store = TableStore(spark, output)
    totals_df = publish_report(BudgetDataset(spark, data_dir, scope), store).filter(
        col("is_total")
    )
    wide_kpis_df = store.read("kpis").select(
        "revenue_total", "expense_total", "net_result"
    )
    kpis_df = wide_kpis_df.toDF(*report.SECTIONS).unpivot(
        [], list(report.SECTIONS), "section", "kpi"
    )
    unlabelled = (col("kpi") - col("period_total")).alias("unlabelled")
    return totals_df.join(kpis_df, "section").select(
        "section", "period_total", "kpi", unlabelled
    )


def _count_and_sum(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), sum_or_zero("amount").alias("amount")
    )
