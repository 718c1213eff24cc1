"""Build the summary, KPIs and month-by-metric tables from reconciled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    initcap,
    lit,
    row_number,
    transform,
)

from budgetweave.functions.display import format_compact, format_currency, result_sign
from budgetweave.functions.money import sum_for_month, sum_or_zero, sum_if
from budgetweave.functions.months import MONTH_NAMES, month_label
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.reconcile import VALUE_COLUMNS
from budgetweave.schemas import TOTAL
from budgetweave.scope import EXPENSE, REVENUE, check_month

# Labels of the published report, and the suffix of each measure's month columns, in column order.
SUMMARY_SECTION = "resumo"
SUMMARY_LABEL = "SUPERÁVIT/DÉFICIT"
TOTAL_LABEL = "TOTAL GERAL"
METRICS = {"exec": "actual", "plan": "planned", "prev": "forecast"}

SECTIONS = (REVENUE, EXPENSE, SUMMARY_SECTION)


def compute_monthly_totals(reconciled: DataFrame) -> DataFrame:
    """Sum the four value columns by ``flow`` and ``month_num``."""
    return reconciled.groupBy("flow", "month_num").agg(
        *(sum_or_zero(v).alias(v) for v in VALUE_COLUMNS)
    )


def pivot_flows(reconciled: DataFrame) -> DataFrame:
    """Pivot to ``revenue_<value>`` and ``expense_<value>`` per month with data, defaulting to 0."""
    aggregates = [
        sum_if(col("flow") == flow, value).alias(f"{prefix}_{value}")
        for prefix, flow in (("revenue", REVENUE), ("expense", EXPENSE))
        for value in VALUE_COLUMNS
    ]
    return reconciled.groupBy("month_num").agg(*aggregates)


def with_net_values(pivoted: DataFrame) -> DataFrame:
    """Add revenue minus expense for each value column, and the summary label as ``group_name``."""
    net = {
        value: col(f"revenue_{value}") - col(f"expense_{value}")
        for value in VALUE_COLUMNS
    }
    return pivoted.withColumns({"group_name": lit(SUMMARY_LABEL), **net})


def build_monthly_summary(reconciled: DataFrame) -> DataFrame:
    """Compute the surplus or deficit per month.

    The net final value is revenue minus expense; the final value rule is not reapplied.
    """
    return with_net_values(pivot_flows(reconciled)).select(
        "group_name", "month_num", *VALUE_COLUMNS
    )


def compute_kpi_totals(reconciled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``revenue_total``, ``expense_total`` and ``net_result``, overall or per ``by`` key."""
    totals = reconciled.groupBy(*by).agg(
        sum_if(col("flow") == REVENUE, "final_value").alias("revenue_total"),
        sum_if(col("flow") == EXPENSE, "final_value").alias("expense_total"),
    )
    return totals.withColumn("net_result", col("revenue_total") - col("expense_total"))


def build_kpis(reconciled: DataFrame, month_end: int = 12) -> DataFrame:
    """Return :func:`compute_kpi_totals` with formatted amounts, the result sign and month label."""
    return compute_kpi_totals(reconciled).withColumns(
        {
            "revenue_text": format_currency(col("revenue_total")),
            "expense_text": format_currency(col("expense_total")),
            "net_text": format_currency(col("net_result")),
            "result_sign": result_sign(col("net_result")),
            "month_label": initcap(month_label(lit(month_end))),
        }
    )


def month_pivot_aggregates(month_end: int) -> list[Column]:
    """Return aggregates ``jan_exec``, ``jan_plan``, ``jan_prev``, etc., including empty months."""
    check_month("month_end", month_end)
    return [
        sum_for_month(measure, month).alias(f"{name}_{suffix}")
        for month, name in enumerate(MONTH_NAMES[:month_end], start=1)
        for suffix, measure in METRICS.items()
    ]


def period_total() -> Column:
    """Return the row total aggregate. It sums final values, which the month columns do not show."""
    return sum_or_zero("final_value").alias("period_total")


def filter_labelled_rows(reconciled: DataFrame) -> DataFrame:
    """Keep rows with a group for the report tables. The rest count only in the summary and KPIs."""
    return reconciled.filter(col("group_name").isNotNull())


def pivot_with_totals(reconciled: DataFrame, by: str, month_end: int = 12) -> DataFrame:
    """Build a month-by-metric table for each value of ``by``: a row per group, then a total row.

    A single aggregation computes cells, row totals and total rows. ``row_no`` orders each table,
    using a window whose partition size is bounded by the number of report groups.
    """
    tables = (
        filter_labelled_rows(reconciled)
        .groupingSets([[by, "group_name"], [by]], by, "group_name")
        .agg(*month_pivot_aggregates(month_end), period_total())
    )
    amount_columns = tables.columns[2:]
    row_order_window = Window.partitionBy(by).orderBy(asc_nulls_last("group_name"))
    return tables.withColumn("row_no", row_number().over(row_order_window)).select(
        by,
        "row_no",
        coalesce("group_name", lit(TOTAL_LABEL)).alias("group_name"),
        *amount_columns,
        col("group_name").isNull().alias("is_total"),
    )


def build_report_tables(reconciled: DataFrame, month_end: int = 12) -> DataFrame:
    """Build the revenue, expense and summary tables in one DataFrame, identified by ``section``."""
    summary = build_monthly_summary(reconciled).withColumn(
        "section", lit(SUMMARY_SECTION)
    )
    combined = union_by_name(reconciled.withColumnRenamed("flow", "section"), summary)
    return pivot_with_totals(combined, "section", month_end)


def format_amounts(tables: DataFrame) -> DataFrame:
    """Format every amount in the report tables as compact text."""
    amount_columns = [
        column.name for column in tables.schema if column.dataType == TOTAL
    ]
    formatted = transform(array(*amount_columns), format_compact)
    text_columns = {
        name: expr(f"texts[{position}]") for position, name in enumerate(amount_columns)
    }
    return tables.withColumn("texts", formatted).withColumns(text_columns).drop("texts")


def sort_report_rows(tables: DataFrame) -> DataFrame:
    """Sort the report tables by section and row number for display."""
    return tables.orderBy("section", "row_no")
