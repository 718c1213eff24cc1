"""Compare expenses with the budget across all organisational units.

The inputs are one year's expense ``budget`` lines and ``spending`` postings, both filtered by
:func:`filter_attributed_rows`. Every window is partitioned by unit and group after aggregation by
month or day, so partition size is bounded by the number of periods, not the number of input rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    struct,
    when,
)

from budgetweave.functions.money import (
    cast_to_total_type,
    amount_or_zero,
    safe_divide,
    sum_or_zero,
    sum_if,
)
from budgetweave.functions.months import explode_months
from budgetweave.operators.graphs import subtree_sums
from budgetweave.operators.joins import sum_sources_by_key
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.operators.reconcile import with_final_value

UNIT_GROUP_KEYS = ("org_unit", "group_name")
UNIT_GROUP_MONTH_KEYS = (*UNIT_GROUP_KEYS, "month_num")


def filter_attributed_rows(df: DataFrame) -> DataFrame:
    """Keep rows where both the unit and the group are non-null."""
    return df.filter(col("org_unit").isNotNull() & col("group_name").isNotNull())


def reconcile(budget: DataFrame, spending: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return plan, actual, forecast and final value per unit, group and month in any source."""
    return with_final_value(
        sum_sources_by_key(
            UNIT_GROUP_MONTH_KEYS, planned=budget, actual=spending, forecast=forecast
        )
    )


def compute_year_to_date(
    budget: DataFrame, spending: DataFrame, month: int = 12
) -> DataFrame:
    """Compute ``planned_ytd`` and ``actual_ytd`` per unit and group from rows up to ``month``."""
    is_ytd = col("month_num") <= month
    return sum_sources_by_key(
        UNIT_GROUP_KEYS,
        planned_ytd=budget.filter(is_ytd),
        actual_ytd=spending.filter(is_ytd),
    )


def compute_budget_variance(budget: DataFrame, spending: DataFrame) -> DataFrame:
    """Return 12 rows per unit and group with monthly and YTD figures and the execution rate."""
    month_entry = struct("month_num", struct("planned", "actual"))
    amounts = col("months")[col("month_num")]
    ytd_window = Window.partitionBy(*UNIT_GROUP_KEYS).orderBy("month_num")
    return (
        sum_sources_by_key(UNIT_GROUP_MONTH_KEYS, planned=budget, actual=spending)
        .groupBy(*UNIT_GROUP_KEYS)
        .agg(map_from_entries(collect_list(month_entry)).alias("months"))
        .withColumn("month_num", explode_months())
        .select(
            *UNIT_GROUP_MONTH_KEYS,
            *(
                amount_or_zero(amounts[name]).alias(name)
                for name in ("planned", "actual")
            ),
        )
        .withColumns(
            {
                "variance_amount": col("actual") - col("planned"),
                "planned_ytd": F.sum("planned").over(ytd_window),
                "actual_ytd": F.sum("actual").over(ytd_window),
            }
        )
        .withColumn(
            "execution_rate", safe_divide(col("actual_ytd"), col("planned_ytd"))
        )
    )


def top_overruns(ytd_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each group's ``top_n`` units by budget overrun, with their share of its total overrun.

    ``ytd_totals`` is the output of :func:`compute_year_to_date`.
    """
    overruns = ytd_totals.withColumn("overrun", col("actual_ytd") - col("planned_ytd"))
    overruns = overruns.filter(col("overrun") > 0)
    sort_order = [desc("overrun"), "org_unit"]
    top_overruns = top_n_per_group(
        overruns, ["group_name"], sort_order, top_n, "overrun_rank"
    )
    group_totals = overruns.groupBy("group_name").agg(
        F.sum("overrun").alias("group_overrun")
    )
    return top_overruns.join(group_totals, "group_name").select(
        "group_name",
        "overrun_rank",
        "org_unit",
        "planned_ytd",
        "actual_ytd",
        "overrun",
        safe_divide(col("overrun"), col("group_overrun")).alias("overrun_share"),
    )


def compute_budget_exhaustion(budget: DataFrame, spending: DataFrame) -> DataFrame:
    """Return the balance of each positive annual budget and the first date spending exceeded it."""
    # A null date sorts the budget before all spending, so the running sum is the remaining balance.
    undated_budget = budget.withColumn("posting_date", lit(None).cast("date"))
    daily_totals = sum_sources_by_key(
        [*UNIT_GROUP_KEYS, "posting_date"], budget=undated_budget, spent=spending
    )
    running_window = Window.partitionBy(*UNIT_GROUP_KEYS).orderBy(
        asc_nulls_first("posting_date")
    )
    return (
        daily_totals.withColumn(
            "left", F.sum(col("budget") - col("spent")).over(running_window)
        )
        .groupBy(*UNIT_GROUP_KEYS)
        .agg(
            sum_or_zero("budget").alias("budget"),
            sum_or_zero("spent").alias("spent"),
            (sum_or_zero("budget") - sum_or_zero("spent")).alias("remaining"),
            F.min(when(col("left") < 0, col("posting_date"))).alias("exhausted_on"),
        )
        .filter(col("budget") > 0)
    )


def compute_full_year_outlook(
    reconciled: DataFrame, last_closed_month: int
) -> DataFrame:
    """Estimate the full year from actuals for closed months and final values for open months.

    ``reconciled`` is the output of :func:`reconcile`.
    """
    is_closed = col("month_num") <= last_closed_month
    return (
        reconciled.groupBy(*UNIT_GROUP_KEYS)
        .agg(
            sum_or_zero("planned").alias("budget"),
            sum_if(is_closed, "actual").alias("closed_actual"),
            sum_if(~is_closed, "final_value").alias("open_estimate"),
        )
        .withColumn("outlook", col("closed_actual") + col("open_estimate"))
        .withColumn("headroom", col("budget") - col("outlook"))
    )


def to_hierarchy_nodes(org_units: DataFrame) -> DataFrame:
    """Return the hierarchy as ``node`` and ``parent``. A unit with an unlisted parent is a root."""
    parents = org_units.select(col("org_unit").alias("parent"))
    joined = org_units.join(parents, col("parent_unit") == col("parent"), "left")
    return joined.select(col("org_unit").alias("node"), "parent")


def consolidate(
    org_units: DataFrame, budget: DataFrame, spending: DataFrame
) -> DataFrame:
    """Roll up budget and spending over each listed unit's subtree, and add its root and depth."""
    unit_totals = sum_sources_by_key(["org_unit"], planned=budget, actual=spending)
    nodes = (
        to_hierarchy_nodes(org_units)
        .join(unit_totals.withColumnRenamed("org_unit", "node"), "node", "left")
        .withColumns(
            {"planned": amount_or_zero("planned"), "actual": amount_or_zero("actual")}
        )
        .withColumn("unit_count", lit(1))
    )
    return subtree_sums(nodes, ["unit_count", "planned", "actual"]).select(
        col("node").alias("org_unit"),
        col("root").alias("root_unit"),
        "depth",
        "unit_count",
        *(cast_to_total_type(col(name)).alias(name) for name in ("planned", "actual")),
    )
