"""Plan snapshot operations: diffs, version history, rollups and effective-snapshot lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    grouping_id,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from budgetweave.functions.money import amount_or_zero, sum_or_zero, sum_or_null
from budgetweave.functions.months import explode_months, month_index, snapshot_month
from budgetweave.functions.text import whole_number
from budgetweave.operators.joins import sum_sources_by_key
from budgetweave.operators.plan import SNAPSHOT_YEAR_KEYS
from budgetweave.sources.workspace import materialize

_ROLLUP_LEVELS = ("org_unit", "initiative", "action_name")


def compare_snapshots(
    plan: DataFrame, year: int, old_snapshot: str, new_snapshot: str
) -> DataFrame:
    """Return a year's plan cells that were added, removed or changed between two snapshots."""
    snapshot = col("snapshot_name")
    month = whole_number("month_text").alias("month_num")
    amount = coalesce("amount", lit(0))
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    cells = (
        plan.filter(
            snapshot.isin(old_snapshot, new_snapshot) & (col("year_num") == year)
        )
        .groupBy(*_ROLLUP_LEVELS, "nature_code", month)
        .agg(
            sum_or_null(when(snapshot == old_snapshot, amount)).alias("old_amount"),
            sum_or_null(when(snapshot == new_snapshot, amount)).alias("new_amount"),
        )
    )
    status = when(old_amount.isNull(), "added").when(new_amount.isNull(), "removed")
    return cells.filter(~old_amount.eqNullSafe(new_amount)).select(
        *_ROLLUP_LEVELS,
        "nature_code",
        "month_num",
        status.otherwise("changed").alias("status"),
        old_amount,
        new_amount,
        (amount_or_zero(new_amount) - amount_or_zero(old_amount)).alias("difference"),
    )


def build_revision_history(plan: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of budget line amounts.

    Each row covers consecutive snapshots with the same amount, and ``valid_to`` is exclusive.
    Snapshots with no parseable date in their name are excluded. The windows process one row per
    snapshot, regardless of how many plan rows a line has.
    """
    line_keys = ["year_num", "org_unit", "action_name", "nature_code"]
    snapshot_period = snapshot_month("snapshot_name")
    snapshot_window = Window.partitionBy("year_num").orderBy(
        snapshot_period, "snapshot_name"
    )
    snapshots = materialize(
        plan.select(*SNAPSHOT_YEAR_KEYS)
        .distinct()
        .withColumn(
            "position",
            when(snapshot_period.isNotNull(), row_number().over(snapshot_window)),
        )
        .withColumn("successor", lead("snapshot_name").over(snapshot_window))
        .filter(col("position").isNotNull())
    )
    amounts = plan.groupBy(*line_keys, "snapshot_name").agg(
        sum_or_zero("amount").alias("amount")
    )
    line_window = Window.partitionBy(*line_keys).orderBy("position")
    is_consecutive = lag("position").over(line_window) == col("position") - 1
    is_unchanged = lag("amount").over(line_window) == col("amount")
    return (
        amounts.join(snapshots, list(SNAPSHOT_YEAR_KEYS))
        .withColumn(
            "starts_version", when(is_consecutive & is_unchanged, 0).otherwise(1)
        )
        .withColumn("version_no", F.sum("starts_version").over(line_window).cast("int"))
        .groupBy(*line_keys, "version_no")
        .agg(
            min_by("snapshot_name", "position").alias("valid_from"),
            max_by("successor", "position").alias("valid_to"),
            F.max("amount").alias("amount"),
        )
    )


def rollup(plan: DataFrame) -> DataFrame:
    """Total each snapshot and year (``depth`` 0), with subtotals by unit, initiative and action.

    Lines are pre-aggregated by nature code before being expanded into the four grouping sets.
    """
    group_cols = [*SNAPSHOT_YEAR_KEYS, *_ROLLUP_LEVELS]
    grouping_sets = [
        [*SNAPSHOT_YEAR_KEYS, *_ROLLUP_LEVELS[:depth]]
        for depth in range(len(_ROLLUP_LEVELS) + 1)
    ]
    return (
        plan.groupBy(*group_cols, "nature_code")
        .agg(F.sum("amount").alias("amount"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            (len(_ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
            sum_or_zero("amount").alias("amount"),
            count_distinct("nature_code").alias("nature_count"),
        )
        .select(*SNAPSHOT_YEAR_KEYS, "depth", *_ROLLUP_LEVELS, "amount", "nature_count")
    )


def get_effective_snapshots(budget: DataFrame) -> DataFrame:
    """Return the latest snapshot as of each year and month that has a budget for that year.

    This as-of lookup is resolved once per calendar month on the distinct snapshots, so applying it
    to plan or ledger rows is a plain equi-join.
    """
    snapshot_period = snapshot_month("snapshot_name")
    return (
        budget.select(*SNAPSHOT_YEAR_KEYS)
        .distinct()
        .withColumn("month_num", explode_months())
        .filter(snapshot_period <= month_index(col("year_num"), col("month_num")))
        .groupBy("year_num", "month_num")
        .agg(
            max_by("snapshot_name", struct(snapshot_period, "snapshot_name")).alias(
                "snapshot_name"
            )
        )
    )


def compare_to_effective_plan(budget: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare each group's monthly actuals with the budget from that month's effective snapshot."""
    period_keys = ["year_num", "month_num"]
    keys = ["flow", "group_name", *period_keys]
    totals = budget.groupBy("snapshot_name", *keys).agg(F.sum("amount").alias("amount"))
    budgets = materialize(totals)
    effective_snapshots = get_effective_snapshots(budgets)
    planned = budgets.join(effective_snapshots, [*period_keys, "snapshot_name"])
    variance = (col("actual") - col("planned")).alias("variance_amount")
    return (
        sum_sources_by_key(keys, planned=planned, actual=postings)
        .filter(col("group_name").isNotNull())
        .join(effective_snapshots, period_keys, "left")
        .select(*keys, "snapshot_name", "planned", "actual", variance)
    )
