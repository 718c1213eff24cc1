"""Allocation of spending to actions, budgets to months, and budget cuts to units.

``budget`` and ``spending`` are as in :mod:`budgetweave.operators.units`.
"""

from decimal import Decimal
from operator import mul, truediv

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    element_at,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from budgetweave.functions.money import (
    cast_to_total_type,
    amount_or_zero,
    safe_divide,
    sum_or_zero,
)
from budgetweave.functions.months import MONTHS, monthly_sums_array
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.ordered import with_running_sums
from budgetweave.operators.units import UNIT_GROUP_MONTH_KEYS, UNIT_GROUP_KEYS
from budgetweave.sources.workspace import materialize

_ALLOCATION_STEP = Decimal("0.0001")
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_LONG_DIVISION_BASE = 10**10

# Month factors take about 200 bytes per group, so this caps the broadcast at about 10 MB.
_MAX_BROADCAST_GROUPS = 50_000
_PASSES_PER_PLAN = 3


def allocate_to_actions(budget: DataFrame, spending: DataFrame) -> DataFrame:
    """Allocate each cell's spending to its actions in proportion to their positive budgets.

    Shares are truncated to four decimals, and the residual goes, 0.0001 each, to the actions with
    the largest remainders. All arithmetic uses integer steps of 0.0001, so a cell's shares sum
    exactly. Spending in a cell with no such actions is returned as one row with a null action.
    """
    actuals = (
        spending.groupBy(*UNIT_GROUP_MONTH_KEYS)
        .agg(sum_or_zero("amount").alias("actual"))
        .filter(col("actual") != 0)
    )
    weights = (
        budget.filter(col("action_name").isNotNull())
        .groupBy(*UNIT_GROUP_MONTH_KEYS, "action_name")
        .agg(sum_or_zero("amount").alias("weight"))
        .filter(col("weight") > 0)
    )
    cell_weights = weights.groupBy(*UNIT_GROUP_MONTH_KEYS).agg(
        F.sum("weight").alias("cell_weight")
    )
    cells = materialize(actuals.join(cell_weights, list(UNIT_GROUP_MONTH_KEYS), "left"))
    unplanned = cells.filter(col("cell_weight").isNull()).withColumn(
        "allocated", col("actual")
    )
    return union_by_name(
        _apportion(null_safe_join(weights, cells, UNIT_GROUP_MONTH_KEYS)), unplanned
    ).select(
        *UNIT_GROUP_MONTH_KEYS,
        "action_name",
        amount_or_zero("weight").alias("weight"),
        "allocated",
    )


def _apportion(actions: DataFrame) -> DataFrame:
    """Add ``allocated``: ``actual * weight / cell_weight``, using the largest remainder method."""
    total_steps = _amount_to_steps(F.abs("actual"))
    prorated = _with_prorated_share(
        actions,
        total_steps,
        _amount_to_steps(col("weight")),
        _amount_to_steps(col("cell_weight")),
    )
    prorated = prorated.withColumn("shortfall", -col("remainder"))
    ranked = with_running_sums(
        prorated, UNIT_GROUP_MONTH_KEYS, ["shortfall", "action_name"], {"place": lit(1)}
    )
    residuals = ranked.groupBy(*UNIT_GROUP_MONTH_KEYS).agg(
        (F.max(total_steps) - F.sum("steps")).alias("leftover")
    )
    share = (
        col("steps") + when(col("place") <= col("leftover"), 1).otherwise(0)
    ) * _ALLOCATION_STEP
    signed_share = when(col("actual") < 0, -share).otherwise(share)
    joined = null_safe_join(
        ranked, residuals.filter(col("leftover") > 0), UNIT_GROUP_MONTH_KEYS, "left"
    )
    return joined.withColumn("allocated", cast_to_total_type(signed_share))


def _with_prorated_share(
    df: DataFrame, amount: Column, weight: Column, total_weight: Column
) -> DataFrame:
    """Add the quotient (``steps``) and ``remainder`` of ``amount * weight / total_weight``.

    The product may overflow a decimal, so use long division on ten digits of ``amount`` at a time.
    """
    df = df.withColumns(
        dict.fromkeys(["steps", "remainder"], lit(0).cast(_INTEGER_DECIMAL_TYPE))
    )
    for place_value in (_LONG_DIVISION_BASE**2, _LONG_DIVISION_BASE, 1):
        digits = call_function("div", amount, lit(Decimal(place_value)))
        amount = amount % lit(Decimal(place_value))
        dividend = col("remainder") * _LONG_DIVISION_BASE + digits * weight
        quotient = col("steps") * _LONG_DIVISION_BASE + call_function(
            "div", dividend, total_weight
        )
        df = df.withColumns({"steps": quotient, "remainder": dividend % total_weight})
    return df


def _amount_to_steps(amount: Column) -> Column:
    return (amount * int(1 / _ALLOCATION_STEP)).cast(_INTEGER_DECIMAL_TYPE)


def rephase(
    budget: DataFrame, past_spending: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Shift positive monthly budgets towards each group's past seasonality, keeping annual totals.

    Uses iterative proportional fitting: each iteration scales every month to its target, then every
    unit back to its annual total. A cell always equals its budget times a month factor times a unit
    factor, and the unit factor is derived from the month factors. Only the twelve month factors per
    group change between iterations, so the cells are reread but never rewritten.
    """
    monthly_totals = budget.groupBy(*UNIT_GROUP_MONTH_KEYS).agg(
        sum_or_zero("amount").alias("planned")
    )
    cells = materialize(monthly_totals.filter(col("planned") > 0))
    budgets = cells.groupBy(*UNIT_GROUP_KEYS).agg(
        monthly_sums_array("planned").cast("array<double>").alias("budgets")
    )
    unit_groups = materialize(
        null_safe_join(
            budgets, _compute_month_targets(cells, past_spending), ["group_name"]
        )
    )
    month_factor = element_at("factors", col("month_num"))
    rephased = col("planned").cast("double") * month_factor * col("unit_factor")
    fitted = cells.join(
        _fit_factors(unit_groups, num_iterations), list(UNIT_GROUP_KEYS)
    )
    return fitted.select(*UNIT_GROUP_MONTH_KEYS, "planned", rephased.alias("rephased"))


def _fit_factors(unit_groups: DataFrame, num_iterations: int) -> DataFrame:
    """Add each group's month ``factors`` and the ``unit_factor``, fitted iteratively."""
    budgets, targets, factors = (
        [col(name)[month - 1] for month in MONTHS]
        for name in ("budgets", "targets", "factors")
    )
    scaled_budgets = map(mul, budgets, factors)
    unit_factor = sum(map(zeroifnull, budgets)) / sum(map(zeroifnull, scaled_budgets))
    target_shares = map(truediv, budgets, targets)
    next_factors = array(
        *(1 / F.sum(share * col("unit_factor")) for share in target_shares)
    )

    can_broadcast = (
        unit_groups.select("group_name").distinct().count() <= _MAX_BROADCAST_GROUPS
    )
    fitted = unit_groups.withColumns(
        {"factors": lit([1.0] * 12), "unit_factor": lit(1.0)}
    )
    for iteration in range(1, num_iterations + 1):
        group_factors = fitted.groupBy("group_name").agg(next_factors.alias("factors"))
        if iteration % _PASSES_PER_PLAN == 0 or iteration == num_iterations:
            group_factors = materialize(group_factors)
        fitted = null_safe_join(
            unit_groups,
            broadcast(group_factors) if can_broadcast else group_factors,
            ["group_name"],
        )
        fitted = fitted.withColumn("unit_factor", unit_factor)
    return fitted


def _compute_month_targets(cells: DataFrame, past_spending: DataFrame) -> DataFrame:
    """Allocate each group's total to months, weighted by past spending with budget as fallback."""
    join_keys = ["group_name", "month_num"]
    past_totals = past_spending.groupBy(*join_keys).agg(F.sum("amount").alias("past"))
    monthly_totals = (
        cells.groupBy(*join_keys)
        .agg(F.sum("planned").alias("planned"))
        .join(past_totals, join_keys, "left")
    )
    weight = when(col("past") > 0, col("past")).otherwise(col("planned"))
    group_window = Window.partitionBy("group_name")
    target = F.sum("planned").over(group_window).cast("double") * safe_divide(
        weight, F.sum(weight).over(group_window)
    )
    targets = monthly_totals.withColumn("target", target).groupBy("group_name")
    return targets.agg(monthly_sums_array("target").alias("targets"))


def cut_budgets(unit_groups: DataFrame, percent: int = 10) -> DataFrame:
    """Cut each group's budget by a uniform factor, flooring each unit at what it has spent.

    ``unit_groups`` holds the full-year ``planned_ytd`` and ``actual_ytd``. Units are sorted by
    budget utilisation. At each split point, the leading units are cut and the rest keep their
    committed amount, so the factor that meets the target has a closed form. Each candidate factor
    is an upper bound on the true one, and the correct split attains it, so taking the minimum gives
    the result without iterating.
    """
    budget = col("budget")
    committed = col("committed")
    clamped_actual = least(greatest("actual_ytd", lit(0)), "planned_ytd")
    units = materialize(
        unit_groups.filter(col("planned_ytd") > 0).select(
            *UNIT_GROUP_KEYS,
            col("planned_ytd").alias("budget"),
            cast_to_total_type(clamped_actual).alias("committed"),
        )
    )
    # Target minus commitments, scaled by 100 so that rounding cannot affect its sign.
    slack = F.sum(budget) * (100 - percent) - F.sum(committed) * 100
    group_slack = units.groupBy("group_name").agg(slack.alias("slack"))
    tiers = units.groupBy(
        "group_name", safe_divide(committed, budget).alias("used")
    ).agg(F.sum(budget).alias("budget"), F.sum(committed).alias("committed"))
    splits = with_running_sums(
        tiers,
        ["group_name"],
        ["used"],
        {"cut_budget": budget, "cut_committed": committed},
    )
    factor = safe_divide(
        col("slack") + col("cut_committed") * 100, col("cut_budget") * 100
    )
    factors = (
        null_safe_join(splits, group_slack, ["group_name"])
        .groupBy("group_name", "slack")
        .agg(F.min(factor).alias("factor"))
    )
    reduced_budget = when(col("slack") > 0, budget.cast("double") * col("factor"))
    return null_safe_join(units, factors, ["group_name"]).select(
        *units.columns,
        greatest(committed.cast("double"), reduced_budget).alias("new_budget"),
        (col("slack") >= 0).alias("target_met"),
    )
