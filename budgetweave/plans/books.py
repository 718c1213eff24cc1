"""Input tables for a run, and the derived views shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators import (
    forecast,
    ledger,
    mapping,
    plan,
    reconcile,
    submissions,
    units,
)
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, FLOWS, Scope
from budgetweave.sources.tables import read_table


class BudgetDataset:
    """Lazy views of one organisation's tables. Nothing is computed until a job triggers an action.

    A table passed as a keyword argument, such as a mapping read from CSV or a ledger read from a
    database, overrides the table of the same name in ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        scope: Scope = DEFAULT_SCOPE,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.scope = scope
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        """Return a raw input table by name."""
        if name not in self._tables and self.data_dir is not None:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def postings(self, flows: Sequence[str] = FLOWS) -> DataFrame:
        """Return the labelled ledger rows for all years."""
        return ledger.postings(self.table("ledger_entries"), self.scope.chart, flows)

    def year_postings(self, flows: Sequence[str] = FLOWS) -> DataFrame:
        """Return the labelled ledger rows for the year in scope."""
        return self.postings(flows).filter(is_posted_in_months(self.scope.year))

    def actuals(self, flows: Sequence[str] = FLOWS) -> DataFrame:
        """Return the monthly actuals for the year in scope."""
        entries = self.table("ledger_entries")
        return ledger.monthly_actuals(entries, self.scope.year, self.scope.chart, flows)

    def entries(self, last_column: str) -> DataFrame:
        """Return each entry's latest version, keeping ``ledger.VERSION_ORDER`` up to ``last_column``.

        Later columns cannot affect the earlier ones, so they are dropped to reduce shuffle size.
        Unlike the other views, this one is partly eager: it resolves duplicate entries immediately.
        """
        unused_columns = ledger.VERSION_ORDER[
            ledger.VERSION_ORDER.index(last_column) + 1 :
        ]
        return ledger.get_latest_entries(
            self.table("ledger_entries").drop(*unused_columns)
        )

    def whole_plan(self) -> DataFrame:
        """Return the union of both plan tables for all snapshots and years."""
        return plan.union_plans(self.table("plan_expense"), self.table("plan_revenue"))

    def in_scope(self, plan_rows: DataFrame) -> DataFrame:
        """Filter plan rows to the snapshot and year in scope."""
        return plan.filter_snapshot_year(
            plan_rows, self.scope.snapshot, self.scope.year
        )

    def year_plan(self) -> DataFrame:
        """Return the union of both plan tables for the snapshot and year in scope."""
        return self.in_scope(self.whole_plan())

    def targets(self) -> DataFrame:
        """Return the active mapping, normalised."""
        return mapping.normalize_mapping(self.table("nature_map"))

    def mapped_plan(self) -> DataFrame:
        """Return the planned amounts in scope by group, flow and month."""
        return plan.map_plan(self.year_plan(), self.table("nature_map"))

    def forecast(self) -> DataFrame:
        """Return the active revenue and expense forecasts with the report's join keys."""
        revenue = self.table("forecast_revenue")
        expense = self.table("forecast_expense")
        return forecast.union_forecasts(revenue, expense)

    def sources(self) -> reconcile.Sources:
        """Return the plan, actuals and forecast, ready for reconciliation."""
        return reconcile.Sources.of(self.mapped_plan(), self.actuals(), self.forecast())

    def reconciled(self, collapse_duplicates: bool = False) -> DataFrame:
        """Return the report's reconciled rows, optionally summing each source per key first."""
        reconcile_fn = (
            reconcile.reconcile_collapsed
            if collapse_duplicates
            else reconcile.reconcile
        )
        return reconcile_fn(self.sources(), self.scope.month_end)

    def unit_budget(self) -> DataFrame:
        """Return the expense budget lines in scope that are attributed to a unit."""
        expense_plan = self.in_scope(self.table("plan_expense"))
        return units.filter_attributed_rows(
            plan.build_budget_lines(expense_plan, self.targets(), [EXPENSE])
        )

    def unit_spending(self) -> DataFrame:
        """Return the expense postings for the year in scope that have a unit and a group."""
        return units.filter_attributed_rows(self.year_postings([EXPENSE]))

    def unit_reconciled(self) -> DataFrame:
        """Reconcile each unit's expenses with its own latest forecast."""
        latest = forecast.last_word(
            self.forecast_records().filter(col("flow") == EXPENSE)
        )
        return units.reconcile(
            self.unit_budget(),
            self.unit_spending(),
            forecast.filter_active_forecasts(latest),
        )

    def forecast_records(self) -> DataFrame:
        """Return the valid records from the forecast files submitted by units."""
        return submissions.get_valid_records(
            submissions.parse_forecast_files(self.table("csv_files"))
        )

    def mapping_proposals(self) -> DataFrame:
        """Return the valid records from the mapping files submitted by units."""
        return submissions.get_valid_records(
            submissions.parse_mapping_files(self.table("csv_files"))
        )
