"""Jobs that train a model on the organisation's historical data and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from budgetweave import schemas
from budgetweave.functions.money import amount_or_zero
from budgetweave.functions.months import month_label
from budgetweave.models import anomalies, midyear, phasing, suggestions
from budgetweave.operators import ledger, trends, units
from budgetweave.plans.books import BudgetDataset
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, Scope
from budgetweave.sources.csv_files import write_forecast_csv
from budgetweave.sources.store import TableStore


def seasonal_trend_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Forecast each unit's revenue and expenses for the open months from trend and seasonality."""
    postings = BudgetDataset(spark, data_dir, scope).postings()
    return trends.compute_seasonal_projection(
        postings, scope.year, scope.last_closed_month
    )


def learned_expense_forecast(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Forecast each unit's second-half expenses as of June and compare them with actuals.

    Predictions are also summed by group and month and exported as a forecast CSV for the report.
    """
    dataset = BudgetDataset(spark, data_dir, scope)
    predictions = midyear.forecast_second_half(
        _build_midyear_features(dataset), scope.year
    )
    actuals = (
        dataset.unit_spending()
        .groupBy(*units.UNIT_GROUP_MONTH_KEYS)
        .agg(F.sum("amount").alias("actual"))
    )
    comparison = predictions.join(
        actuals, list(units.UNIT_GROUP_MONTH_KEYS), "left"
    ).select(
        *units.UNIT_GROUP_MONTH_KEYS,
        amount_or_zero("actual").alias("actual"),
        "predicted"
    )
    with TableStore(spark, output).publishing() as txn:
        stored_predictions = txn.replace("predictions", comparison)
        month_name = lower(month_label(col("month_num"))).alias("month_name")
        amount = F.sum("predicted").try_cast(schemas.MONEY).alias("amount")
        group_totals = stored_predictions.groupBy("group_name", month_name).agg(amount)
        write_forecast_csv(group_totals, txn.export_folder("expense_forecast_csv"))
    return stored_predictions


def overrun_risk(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict, as of June, the risk of overrun by the last closed month per unit and group."""
    dataset = BudgetDataset(spark, data_dir, scope)
    risks = midyear.predict_overrun_risk(
        _build_midyear_features(dataset), scope.year, scope.last_closed_month
    )
    ytd_totals = units.compute_year_to_date(
        dataset.unit_budget(), dataset.unit_spending(), scope.last_closed_month
    )
    is_over_budget = (col("actual_ytd") > col("planned_ytd")).alias("overran")
    budgeted_totals = ytd_totals.filter(col("planned_ytd") > 0)
    return budgeted_totals.join(risks, list(units.UNIT_GROUP_KEYS)).select(
        *units.UNIT_GROUP_KEYS, is_over_budget, "risk"
    )


def mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a report group for each unmapped nature, training on the text of mapped natures."""
    dataset = BudgetDataset(spark, data_dir)
    return suggestions.suggest_groups_for_natures(
        dataset.whole_plan(), dataset.table("nature_map")
    )


def posting_group_suggestions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Suggest an account group for each entry in the year, training on prior years' memos."""
    entries = BudgetDataset(spark, data_dir).entries("memo")
    return suggestions.suggest_groups_for_entries(
        ledger.filter_by_flows(entries, scope.chart), scope.year
    )


def plan_phasing_clusters(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    clusters: int = 5
) -> DataFrame:
    """Cluster unit expense budgets by their monthly phasing profiles."""
    profiles = phasing.build_phasing_profiles(
        BudgetDataset(spark, data_dir, scope).unit_budget()
    )
    return phasing.cluster_profiles(profiles, clusters)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entries by an anomaly score based on amount, timing, unit, account and memo."""
    return anomalies.rank_entries(BudgetDataset(spark, data_dir).entries("memo"))


def _build_midyear_features(dataset: BudgetDataset) -> DataFrame:
    plan = dataset.table("plan_expense")
    expenses = dataset.postings([EXPENSE])
    return midyear.build_midyear_features(
        plan, dataset.targets(), expenses, dataset.scope
    )
