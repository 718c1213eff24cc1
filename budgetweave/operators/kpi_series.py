"""Compute report KPIs for many parameter combinations in one pass over the ledger and the plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, trunc

from budgetweave.functions.months import (
    explode_months,
    month_index,
    month_index_from_date,
    is_posted_in_months,
)
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.ledger import filter_by_flows, monthly_actuals
from budgetweave.operators.plan import SNAPSHOT_YEAR_KEYS, map_plan
from budgetweave.operators.reconcile import Sources, reconcile
from budgetweave.operators.report import compute_kpi_totals
from budgetweave.scope import DEFAULT_CHART, Chart


def kpis_by_edition(
    editions: DataFrame,
    ledger: DataFrame,
    plan: DataFrame,
    mapping: DataFrame,
    forecast: DataFrame,
    chart: Chart = DEFAULT_CHART,
) -> DataFrame:
    """Compute KPIs for each snapshot and year in ``editions``, at every ``month_end``.

    ``forecast`` must have the report's join keys and the ``year_num`` it applies to.
    """
    sources = Sources.of(
        map_plan(plan, mapping, by=SNAPSHOT_YEAR_KEYS).join(
            editions, list(SNAPSHOT_YEAR_KEYS)
        ),
        monthly_actuals(ledger, None, chart, by=["year_num"]).join(
            editions, "year_num"
        ),
        forecast.join(editions, "year_num"),
    )
    # Union in the edition keys so that editions with no data still get twelve rows of zeros.
    reconciled = union_by_name(reconcile(sources, by=SNAPSHOT_YEAR_KEYS), editions)
    exploded = reconciled.withColumn(
        "month_end", explode_months(greatest("month_num", lit(1)))
    )
    return compute_kpi_totals(exploded, by=[*SNAPSHOT_YEAR_KEYS, "month_end"])


def point_in_time_kpis(
    ledger: DataFrame,
    mapped_plan: DataFrame,
    forecast: DataFrame,
    year: int,
    chart: Chart = DEFAULT_CHART,
) -> DataFrame:
    """Compute full-year KPIs from the ledger rows loaded by the end of each ``as_of_month``."""
    load_month = greatest(
        month_index_from_date("loaded_at") - month_index(year, 0), lit(1)
    ).cast("int")
    posting_month = trunc("posting_date", "month")
    monthly_loads = (
        filter_by_flows(
            ledger.filter(is_posted_in_months(year) & (load_month <= 12)), chart
        )
        .withColumns({"posting_date": posting_month, "arrival": load_month})
        .groupBy("level1", "level3", "level4", "posting_date", "arrival")
        .agg(F.sum("amount").alias("amount"))
    )
    as_of_ledger = monthly_loads.withColumn(
        "as_of_month", explode_months(col("arrival"))
    )
    sources = Sources.of(
        mapped_plan.withColumn("as_of_month", explode_months()),
        monthly_actuals(as_of_ledger, year, chart, by=["as_of_month"]),
        forecast.withColumn("as_of_month", explode_months()),
    )
    month_spine = ledger.sparkSession.range(1).select(
        explode_months().alias("as_of_month")
    )
    reconciled = union_by_name(reconcile(sources, by=["as_of_month"]), month_spine)
    month_window = Window.orderBy(
        "as_of_month"
    )  # Unpartitioned, but only covers twelve rows.
    net_change = col("net_result") - lag("net_result").over(month_window)
    return compute_kpi_totals(reconciled, by=["as_of_month"]).withColumn(
        "net_change", net_change
    )
