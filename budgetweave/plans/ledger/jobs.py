"""Jobs that compute ledger balances, trends, data quality checks and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators import balances, entry_checks, ledger, profiles, trends
from budgetweave.operators.joins import union_by_name
from budgetweave.plans.books import BudgetDataset
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, Scope
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly movements and balances at each level of the account hierarchy."""
    return balances.trial_balance(read_table(spark, data_dir, "ledger_entries"))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each entry with its line number and running account balance."""
    return balances.account_statement(BudgetDataset(spark, data_dir).entries("level4"))


def drill_through(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, *, count: int = 5
) -> DataFrame:
    """Return the ``count`` largest postings contributing to each actual in the report."""
    return balances.largest_postings(
        BudgetDataset(spark, data_dir, scope).year_postings(), count
    )


def year_over_year(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare monthly actuals per unit and group with the prior year and trailing 12 months."""
    return trends.compute_year_over_year(
        BudgetDataset(spark, data_dir, scope).postings()
    )


def late_posting_triangle(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build a lag triangle of monthly actuals to show when a preview becomes reliable."""
    return trends.build_arrival_triangle(
        BudgetDataset(spark, data_dir, scope).postings()
    )


def missing_accruals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find closed months with no posting for a unit's recurring expense."""
    expenses = BudgetDataset(spark, data_dir, scope).postings([EXPENSE])
    return trends.missing_accruals(expenses, scope.year, scope.last_closed_month)


def duplicate_postings(
    spark: SparkSession, data_dir: str, *, within_days: int = 3
) -> DataFrame:
    """Find likely duplicates: same unit, account and amount, at most ``within_days`` days apart."""
    raw_entries = read_table(spark, data_dir, "ledger_entries")
    return entry_checks.find_likely_duplicates(raw_entries, within_days)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative entry to the entry it reverses, keeping unmatched negative entries."""
    return entry_checks.match_reversals(read_table(spark, data_dir, "ledger_entries"))


def posting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts per account, such as those caused by a misplaced decimal point."""
    return entry_checks.find_outliers(read_table(spark, data_dir, "ledger_entries"))


def audit_sample(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Draw a deterministic sample of the year's expense entries, weighted by amount."""
    expenses = ledger.filter_by_flows(
        BudgetDataset(spark, data_dir).entries("level1"), scope.chart, [EXPENSE]
    )
    return entry_checks.monetary_unit_sample(
        expenses.filter(is_posted_in_months(scope.year))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per account and year."""
    return profiles.estimate_amount_quantiles(
        read_table(spark, data_dir, "ledger_entries")
    )


def approx_activity_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct entry and unit counts per account group, by month and by year.

    The monthly sketches are stored as ``monthly_activity`` and can be merged over any month range.
    """
    sketches = profiles.monthly_activity(read_table(spark, data_dir, "ledger_entries"))
    stored_sketches = TableStore(spark, output).publish("monthly_activity", sketches)
    return union_by_name(
        profiles.merge_activity_sketches(
            stored_sketches, ["level3", "year_num", "month_num"]
        ),
        profiles.merge_activity_sketches(stored_sketches, ["level3", "year_num"]),
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (unit, account) pairs that make up at least 0.05% of ledger rows."""
    return profiles.find_busiest_accounts(read_table(spark, data_dir, "ledger_entries"))
