"""Helpers for reading the report's inputs and publishing its tables."""

from collections.abc import Mapping
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from budgetweave.functions.months import first_day_of_month
from budgetweave.operators import kpi_series, report
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.plan import SNAPSHOT_YEAR_KEYS
from budgetweave.plans.books import BudgetDataset
from budgetweave.sources.csv_files import read_forecast_csv, read_mapping_csv
from budgetweave.sources.store import TableStore, partition_values
from budgetweave.sources.workspace import materialize, scratch_scope


def read_csv_inputs(
    spark: SparkSession,
    mapping_csv: str,
    revenue_forecast_csv: str | None = None,
    expense_forecast_csv: str | None = None,
) -> Mapping[str, DataFrame]:
    """Read the manually maintained CSVs, keyed by their :class:`BudgetDataset` table names."""
    return {
        "nature_map": read_mapping_csv(spark, mapping_csv),
        "forecast_revenue": read_forecast_csv(spark, revenue_forecast_csv),
        "forecast_expense": read_forecast_csv(spark, expense_forecast_csv),
    }


def publish_report(
    dataset: BudgetDataset, store: TableStore, collapse_duplicates: bool = False
) -> DataFrame:
    """Atomically publish ``reconciled``, ``kpis`` and one table per section.

    The ledger and plan are scanned once, to build ``reconciled``. Returns the stored sections.
    """
    scope = dataset.scope
    run_metadata = {
        "year": scope.year,
        "snapshot": scope.snapshot,
        "month_end": scope.month_end,
    }
    with scratch_scope(), store.publishing(**run_metadata) as txn:
        reconciled = txn.replace("reconciled", dataset.reconciled(collapse_duplicates))
        txn.replace("kpis", report.build_kpis(reconciled, scope.month_end))
        report_df = materialize(report.build_report_tables(reconciled, scope.month_end))
        for section in report.SECTIONS:
            txn.replace(section, report_df.filter(col("section") == section))
    return report.sort_report_rows(union_by_name(*map(store.read, report.SECTIONS)))


def backfill_kpis(
    dataset: BudgetDataset, store: TableStore, redo_year: int | None = None
) -> DataFrame:
    """Backfill ``kpis_by_edition`` for missing plan years, and recompute ``redo_year`` if given.

    All pending years are computed in a single scan. Each is then committed separately, so an
    interrupted run resumes with the remaining years.
    """
    plan = dataset.whole_plan()
    mapping = dataset.table("nature_map")
    scope = dataset.scope
    snapshot_years = materialize(plan.select(*SNAPSHOT_YEAR_KEYS).dropna().distinct())
    forecast = dataset.forecast().withColumn("year_num", lit(scope.year))
    finished_years = set(store.progress.get("finished_years", []))
    pending_years = set(partition_values(snapshot_years, "year_num")) - finished_years
    if redo_year is not None:
        pending_years.add(redo_year)
    if not pending_years and store.has("kpis_by_edition"):
        return store.read("kpis_by_edition")

    is_pending = col("year_num").isin(*pending_years)
    ledger = _filter_by_years(dataset.table("ledger_entries"), pending_years)
    kpis = kpi_series.kpis_by_edition(
        snapshot_years.filter(is_pending),
        ledger,
        plan.filter(is_pending),
        mapping,
        forecast,
        scope.chart,
    )
    if not pending_years:
        return store.publish("kpis_by_edition", kpis, "year_num")
    kpis = materialize(kpis)
    for year in sorted(pending_years):
        finished_years.add(year)
        with store.publishing(finished_years=sorted(finished_years)) as txn:
            year_kpis = kpis.filter(col("year_num") == year)
            txn.replace_partitions("kpis_by_edition", year_kpis, "year_num", [year])
    return store.read("kpis_by_edition")


def _filter_by_years(ledger: DataFrame, years: set[int]) -> DataFrame:
    """Filter the ledger to the date range spanning ``years`` to enable predicate pushdown.

    The filter is skipped if ``years`` is empty or its bounds cannot be represented as dates.
    """
    if not years or min(years) < MINYEAR or max(years) >= MAXYEAR:
        return ledger
    posting_date = col("posting_date")
    return ledger.filter(
        (posting_date >= first_day_of_month(min(years)))
        & (posting_date < first_day_of_month(max(years) + 1))
    )
