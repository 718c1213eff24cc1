"""Manual forecasts: the organisation's active revenue and expense forecasts, and unit submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from budgetweave.functions.money import (
    amount_or_zero,
    safe_divide,
    sum_or_zero,
    sum_or_null,
)
from budgetweave.functions.months import (
    is_valid_month,
    month_from_name,
    month_index,
    month_index_from_date,
    month_label,
)
from budgetweave.functions.text import empty_to_null, normalize_key
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.reconcile import JOIN_KEYS, Sources, reconcile
from budgetweave.operators.submissions import get_latest_records
from budgetweave.scope import EXPENSE, REVENUE

UNIT_KEY = ("org_unit", "flow", "group_name", "month_num")


def union_forecasts(
    revenue_forecast: DataFrame, expense_forecast: DataFrame
) -> DataFrame:
    """Union both forecasts as ``flow``, ``group_name``, ``month_num`` and ``amount``.

    A forecast may specify months as ``month_num`` or ``month_name``. An unknown name becomes a
    null month, which excludes the row from the report.
    """
    return union_by_name(
        _normalize_forecast(revenue_forecast, REVENUE),
        _normalize_forecast(expense_forecast, EXPENSE),
    )


def _normalize_forecast(
    forecast: DataFrame, flow: str, value_col: Column | str = "amount"
) -> DataFrame:
    month = (
        col("month_num")
        if "month_num" in forecast.columns
        else month_from_name("month_name")
    )
    return forecast.select(
        lit(flow).alias("flow"),
        normalize_key(empty_to_null("group_name")).alias("group_name"),
        month.alias("month_num"),
        value_col,
    )


def filter_complete_keys(records: DataFrame) -> DataFrame:
    """Keep submitted records with a non-null unit and group and a valid month."""
    has_unit_and_group = col("org_unit").isNotNull() & col("group_name").isNotNull()
    return records.filter(has_unit_and_group & is_valid_month(col("month_num")))


def last_word(records: DataFrame) -> DataFrame:
    """Return the latest submitted record for each unit, flow, group and month.

    A record with a null amount is a tombstone that withdraws a forecast. It is retained so that
    merging an older file later cannot restore the forecast.
    """
    return get_latest_records(filter_complete_keys(records), UNIT_KEY)


def filter_active_forecasts(latest_records: DataFrame) -> DataFrame:
    """Drop withdrawn forecasts from the output of :func:`last_word`."""
    active = latest_records.filter(col("amount").isNotNull())
    return active.select(*UNIT_KEY, "amount", "file_id", "saved_at")


def roll_up_unit_forecasts(unit_forecasts: DataFrame) -> DataFrame:
    """Aggregate active forecasts to ``unit_count`` and ``submitted`` per named group and month."""
    grouped = unit_forecasts.filter(col("group_name") != "").groupBy(*JOIN_KEYS)
    return grouped.agg(
        count("*").alias("unit_count"), sum_or_zero("amount").alias("submitted")
    )


def consolidate_forecast(
    forecast: DataFrame, flow: str, submitted_totals: DataFrame
) -> DataFrame:
    """Upsert the totals from :func:`roll_up_unit_forecasts` into a flow's forecast.

    Each total replaces all rows with its key. Other rows keep their original values.
    """
    normalized = _normalize_forecast(
        forecast, flow, struct("group_name", "month_name", "amount").alias("written")
    )
    unmatched = null_safe_join(
        normalized, submitted_totals.select(*JOIN_KEYS), JOIN_KEYS, "left_anti"
    ).select("written.*")
    flow_totals = submitted_totals.filter(col("flow") == flow)
    return unmatched.union(
        flow_totals.select("group_name", month_label(col("month_num")), "submitted")
    )


def compute_consolidation_effects(
    submitted_totals: DataFrame,
    sources: Sources,
    new_forecast: DataFrame,
    month_end: int = 12,
) -> DataFrame:
    """Return each submitted total with its key's active forecast (``in_force``) and final values.

    ``submitted_totals`` is the output of :func:`roll_up_unit_forecasts`.
    ``final_before`` is reconciled from ``sources``, and ``final_after`` with ``new_forecast``.
    """
    before = reconcile(sources, month_end)
    after = reconcile(sources._replace(forecast=new_forecast), month_end)
    amounts = union_by_name(
        submitted_totals,
        sources.forecast.select(*JOIN_KEYS, col("amount").alias("in_force")),
        before.select(*JOIN_KEYS, col("final_value").alias("final_before")),
        after.select(*JOIN_KEYS, col("final_value").alias("final_after")),
    )
    effects = amounts.groupBy(*JOIN_KEYS).agg(
        F.sum("unit_count").alias("unit_count"),
        *(sum_or_null(name).alias(name) for name in ("submitted", "in_force")),
        *(sum_or_zero(name).alias(name) for name in ("final_before", "final_after")),
    )
    return effects.filter(col("unit_count").isNotNull())


def evaluate_accuracy(
    records: DataFrame, postings: DataFrame, year: int, last_month: int
) -> DataFrame:
    """Compute forecast errors by flow, group and lead time in months, including superseded records.

    ``postings`` must be those of ``year``. Forecasts for months after ``last_month`` are ignored.
    """
    actuals = postings.groupBy(*UNIT_KEY).agg(F.sum("amount").alias("actual"))
    forecasts = filter_complete_keys(records).filter(
        col("amount").isNotNull() & (col("month_num") <= last_month)
    )
    lead_months = month_index(year, col("month_num")) - month_index_from_date(
        "saved_at"
    )
    error = col("amount") - amount_or_zero("actual")
    return (
        null_safe_join(forecasts, actuals, UNIT_KEY, "left")
        .groupBy("flow", "group_name", lead_months.cast("int").alias("lead_months"))
        .agg(
            count("*").alias("forecast_count"),
            sum_or_zero(error).alias("bias"),
            sum_or_zero(F.abs(error)).alias("absolute_error"),
            safe_divide(sum_or_zero(F.abs(error)), sum_or_zero(F.abs("actual"))).alias(
                "error_rate"
            ),
        )
    )
