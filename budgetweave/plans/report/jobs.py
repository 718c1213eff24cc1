"""Jobs that build the budget report and its intermediate tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from budgetweave import schemas
from budgetweave.operators import kpi_series, ledger, plan, report
from budgetweave.operators.reconcile import sort_by_month
from budgetweave.plans.books import BudgetDataset
from budgetweave.plans.extracts.database import extract_monthly_sums, extract_plan
from budgetweave.plans.report.publishing import (
    backfill_kpis,
    publish_report,
    read_csv_inputs,
)
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, REVENUE, Scope
from budgetweave.sources.csv_files import write_csv
from budgetweave.sources.database import Database, Split
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table

# A preview runs through the first open month.
PREVIEW_SCOPE = Scope(month_end=DEFAULT_SCOPE.last_closed_month + 1)


def budget_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
    *,
    mapping_csv: str,
    revenue_forecast_csv: str | None = None,
    expense_forecast_csv: str | None = None,
    collapse_duplicates: bool = False,
) -> DataFrame:
    """Run the full pipeline and publish the revenue, expense and surplus/deficit reports and KPIs.

    Reads the ledger and plan from ``data_dir``, and the mapping and optional forecasts from CSV
    files. A rerun overwrites the previous output, and a failed run publishes nothing. With
    ``collapse_duplicates``, rows with duplicate keys in a source are summed to avoid join fan-out.
    """
    csv_inputs = read_csv_inputs(
        spark, mapping_csv, revenue_forecast_csv, expense_forecast_csv
    )
    dataset = BudgetDataset(spark, data_dir, scope, **csv_inputs)
    return publish_report(dataset, TableStore(spark, output), collapse_duplicates)


def budget_report_from_database(
    spark: SparkSession,
    url: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
    *,
    mapping_csv: str,
    revenue_forecast_csv: str | None = None,
    expense_forecast_csv: str | None = None,
    collapse_duplicates: bool = False,
    ledger_table: str = "ledger_entries",
    ledger_columns: Mapping[str, str] | None = None,
    expense_table: str = "plan_expense",
    revenue_table: str = "plan_revenue",
    jdbc_options: Mapping[str, str] | None = None,
    plan_split: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Run the full report pipeline, reading the ledger and plan over JDBC.

    Ledger aggregation is pushed down to the database, as in :func:`database_actuals`. For
    partitioned reads of the plan tables, pass ``plan_split`` with a numeric partition ``column``,
    its ``lower`` and ``upper`` bounds, and the number of parallel ``readers``.
    """
    database = Database(url, jdbc_options or {})
    partitioning = Split(**plan_split) if plan_split else None
    dataset = BudgetDataset(
        spark,
        None,
        scope,
        ledger_entries=extract_monthly_sums(
            spark, database, ledger_table, scope.year, ledger_columns
        ),
        plan_expense=extract_plan(spark, database, expense_table, scope, partitioning),
        plan_revenue=extract_plan(spark, database, revenue_table, scope, partitioning),
        **read_csv_inputs(
            spark, mapping_csv, revenue_forecast_csv, expense_forecast_csv
        ),
    )
    return publish_report(dataset, TableStore(spark, output), collapse_duplicates)


def database_actuals(
    spark: SparkSession,
    url: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    ledger_table: str = "ledger_entries",
    ledger_columns: Mapping[str, str] | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the year's monthly actuals and row counts, pushing aggregation down over JDBC.

    Only aggregates are transferred. ``ledger_columns`` maps standard to source column names, e.g.
    ``{"amount": "Valor"}``. Labels are compared exactly, regardless of the database's collation.
    """
    database = Database(url, jdbc_options or {})
    monthly_sums = extract_monthly_sums(
        spark, database, ledger_table, scope.year, ledger_columns
    )
    return ledger.monthly_actuals(
        monthly_sums, scope.year, scope.chart, counts=["row_count"]
    )


def budget_report_display(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = PREVIEW_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish a formatted preview of the three reports and export one CSV per section."""
    with TableStore(spark, output).publishing() as txn:
        report_df = txn.replace("display", display_report(spark, data_dir, scope))
        for section in report.SECTIONS:
            # Sections are small (one row per report group), and users expect a single file.
            section_df = report_df.filter(col("section") == section).coalesce(1)
            write_csv(
                section_df.sortWithinPartitions("row_no"),
                txn.export_folder(f"{section}_csv"),
            )
    return report.sort_report_rows(report_df)


def budget_kpis(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish the period's revenue, expense and net result as numbers and currency strings."""
    kpis = report.build_kpis(
        BudgetDataset(spark, data_dir, scope).reconciled(), scope.month_end
    )
    return TableStore(spark, output).publish("kpis", kpis)


def pivot_report(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the three reports, pivoted by month and metric, without writing output."""
    return report.build_report_tables(
        BudgetDataset(spark, data_dir, scope).reconciled(), scope.month_end
    )


def display_report(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the three reports with amounts formatted as compact strings, without writing output."""
    return report.format_amounts(pivot_report(spark, data_dir, scope))


def monthly_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the monthly surplus or deficit for plan, actual, forecast and final values."""
    return report.build_monthly_summary(
        BudgetDataset(spark, data_dir, scope).reconciled()
    )


def reconcile(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join plan, actuals and forecasts by group and month, and compute each row's final value."""
    return sort_by_month(BudgetDataset(spark, data_dir, scope).reconciled())


def reconcile_collapsed(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile to one row per flow, group and month to avoid double counting."""
    return BudgetDataset(spark, data_dir, scope).reconciled(collapse_duplicates=True)


def revenue_actuals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's revenue by account and month, labelled with the report group."""
    return ledger.sort_by_group_and_month(
        BudgetDataset(spark, data_dir, scope).actuals([REVENUE]).drop("flow")
    )


def expense_actuals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's expenses by report group and month."""
    return ledger.sort_by_group_and_month(
        BudgetDataset(spark, data_dir, scope).actuals([EXPENSE]).drop("flow")
    )


def plan_extract(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    expense_table: str = "plan_expense",
    revenue_table: str = "plan_revenue",
) -> DataFrame:
    """Extract one snapshot and year of the expense and revenue plans into a common schema."""
    combined_plan = plan.union_plans(
        read_table(spark, data_dir, expense_table, schemas.PLAN_SCHEMA),
        read_table(spark, data_dir, revenue_table, schemas.REVENUE_PLAN_SCHEMA),
    )
    return plan.filter_snapshot_year(combined_plan, scope.snapshot, scope.year)


def map_plan(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate planned amounts by report group, flow and month using the nature mapping."""
    return BudgetDataset(spark, data_dir, scope).mapped_plan()


def forecast_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active manual revenue and expense forecasts, keyed by report group and month."""
    return BudgetDataset(spark, data_dir).forecast()


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
    *,
    redo_year: int | None = None,
) -> DataFrame:
    """Backfill KPIs for every snapshot, year and cutoff month.

    Years already in ``output`` are skipped, except ``redo_year``. Forecasts apply only to
    ``scope.year``.
    """
    store = TableStore(spark, output)
    return backfill_kpis(BudgetDataset(spark, data_dir, scope), store, redo_year)


def kpi_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute point-in-time full-year KPIs from the postings loaded as of each month end."""
    dataset = BudgetDataset(spark, data_dir, scope)
    return kpi_series.point_in_time_kpis(
        dataset.table("ledger_entries"),
        dataset.mapped_plan(),
        dataset.forecast(),
        scope.year,
        scope.chart,
    )
