"""Attribution of plan-versus-actual variance to a few slices of the organisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    element_at,
    greatest,
    grouping_id,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from budgetweave.functions.money import cast_to_total_type, safe_divide, sum_or_zero
from budgetweave.functions.months import explode_months
from budgetweave.operators.graphs import subtree_sums
from budgetweave.operators.joins import (
    null_safe_join,
    sum_sources_by_key,
    union_by_name,
)
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.operators.units import (
    UNIT_GROUP_MONTH_KEYS,
    UNIT_GROUP_KEYS,
    to_hierarchy_nodes,
)
from budgetweave.sources.workspace import materialize

DIMENSIONS = ("branch", "org_unit", "group_name", "level4")

_REST = "rest"

# Slice kinds, simplest first, mapped to the dimensions each one groups by.
SLICE_KINDS = {
    _REST: (),
    "group": ("group_name",),
    "branch": ("branch",),
    "account": ("group_name", "level4"),
    "unit": ("branch", "org_unit"),
    "branch_group": ("branch", "group_name"),
    "unit_group": ("branch", "org_unit", "group_name"),
    "unit_account": DIMENSIONS,
}


def resolve_branches(org_units: DataFrame) -> DataFrame:
    """Map each unit to its ``branch``: its ancestor just below a root, or itself if it is a root."""
    nodes = to_hierarchy_nodes(org_units)
    roots = nodes.filter(col("parent").isNull()).select(col("node").alias("org_unit"))
    non_root_nodes = to_hierarchy_nodes(org_units.join(roots, "org_unit", "left_anti"))
    resolved = subtree_sums(non_root_nodes.withColumn("units", lit(1)), ["units"])
    return union_by_name(
        resolved.select(col("node").alias("org_unit"), col("root").alias("branch")),
        roots.withColumn("branch", col("org_unit")),
    )


def explain_variance(
    org_units: DataFrame,
    budget: DataFrame,
    spending: DataFrame,
    past_spending: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Decompose each month's variance into up to ``top_n`` slices and a residual ``rest`` row.

    A slice's score grows with its variance, both in absolute terms and relative to its planned and
    actual amounts, and is halved if its sign is opposite to the month's. Slices are selected
    greedily by score, skipping any that could overlap an earlier one, to avoid double counting.
    ``past_spending`` is the prior year's spending and provides each account's baseline.

    ``slice_kind`` identifies the dimensions a slice is grouped by; the others are null.
    """
    accounts = _allocate_by_account(budget, spending, past_spending)
    slices = materialize(
        _score_slices(
            null_safe_join(accounts, resolve_branches(org_units), ["org_unit"], "left")
        )
    )
    variance = col("actual") - col("planned")
    is_month_total = col("slice_kind") == _REST
    month_signs = broadcast(
        slices.filter(is_month_total).select("month_num", signum(variance).alias("way"))
    )
    weight = when(signum(variance) == -col("way"), 0.5).otherwise(1)
    candidates = slices.filter(~is_month_total & (col("score") > 0)).join(
        month_signs, "month_num"
    )
    candidates = candidates.withColumn("score", col("score") * weight)
    order_by = [desc("score"), "kind_no", *DIMENSIONS]
    selected = []
    for rank in range(1, top_n + 1):
        top_slices = materialize(
            top_n_per_group(candidates, ["month_num"], order_by, 1, "slice_rank")
        )
        top_by_month = broadcast(
            top_slices.select("month_num", struct("*").alias("taken"))
        )
        candidates = (
            candidates.join(top_by_month, "month_num")
            .filter(_is_disjoint())
            .drop("taken")
        )
        selected.append(top_slices.withColumn("slice_rank", lit(rank)))

    explained = union_by_name(*selected)
    negated = explained.withColumns(
        {name: -col(name) for name in ("planned", "actual")}
    )
    residual = (
        union_by_name(slices.filter(is_month_total), negated)
        .groupBy("month_num")
        .agg(
            lit(_REST).alias("slice_kind"),
            lit(top_n + 1).alias("slice_rank"),
            *_planned_and_actual_sums(),
        )
    )
    month_variance = F.sum(variance).over(Window.partitionBy("month_num"))
    return union_by_name(explained, residual).select(
        "month_num",
        "slice_rank",
        "slice_kind",
        *DIMENSIONS,
        "planned",
        "actual",
        variance.alias("variance_amount"),
        month_variance.alias("month_gap"),
        safe_divide(variance, month_variance).alias("gap_share"),
    )


def _allocate_by_account(
    budget: DataFrame, spending: DataFrame, past_spending: DataFrame
) -> DataFrame:
    """Return ``planned`` and ``actual`` by cell and account.

    The plan has no account dimension. An account's expected share of the cell's budget is its share
    of spending in all earlier months, falling back to the current month. The cell's variance is
    then allocated to the accounts that deviate from expectation in the same direction, in
    proportion to their deviation. Rounding the cumulative share rather than each individual share
    keeps the cell's total exact.
    """
    all_spending = union_by_name(
        spending, past_spending.withColumn("month_num", lit(0))
    )
    month_spine = (
        all_spending.select(*UNIT_GROUP_KEYS, "level4")
        .distinct()
        .withColumn("month_num", explode_months())
    )
    unassigned_budget = budget.withColumn("level4", lit(None).cast("string"))
    accounts = sum_sources_by_key(
        [*UNIT_GROUP_MONTH_KEYS, "level4"],
        planned=unassigned_budget,
        actual=union_by_name(all_spending, month_spine),
    )

    cell_window = Window.partitionBy(*UNIT_GROUP_MONTH_KEYS)
    actual = col("actual")
    weight = col("blame")
    history_window = Window.partitionBy(*UNIT_GROUP_KEYS, "level4").orderBy("month_num")
    prior_total = F.sum(F.abs(actual)).over(history_window) - F.abs(actual)
    baseline = when(F.sum("before").over(cell_window) > 0, col("before")).otherwise(
        F.abs(actual)
    )
    expected = F.sum("planned").over(cell_window) * safe_divide(
        col("usual"), F.sum("usual").over(cell_window)
    )
    deviation = cast_to_total_type(
        greatest((actual - expected) * signum("gap"), lit(0.0))
    )
    running_weight = F.sum(weight).over(cell_window.orderBy("level4"))
    total_weight = F.sum(weight).over(cell_window)

    def prorate_variance(partial_weight: Column) -> Column:
        share = cast_to_total_type(
            col("gap") * safe_divide(partial_weight, total_weight)
        )
        return when(partial_weight == total_weight, col("gap")).otherwise(share)

    account_variance = prorate_variance(running_weight) - prorate_variance(
        running_weight - weight
    )
    planned = when(col("gap") == 0, actual).when(
        total_weight > 0, cast_to_total_type(actual - account_variance)
    )
    return (
        accounts.withColumns(
            {
                "before": prior_total,
                "gap": F.sum(actual - col("planned")).over(cell_window),
            }
        )
        .filter(col("month_num") > 0)
        .withColumn("usual", baseline)
        .withColumn("blame", deviation)
        .withColumn("planned", planned.otherwise(col("planned")))
        .filter((col("planned") != 0) | (actual != 0))
    )


def _planned_and_actual_sums() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in ("planned", "actual")]


def _score_slices(df: DataFrame) -> DataFrame:
    """Compute the totals and score of every slice, for each slice kind and month."""
    # A grouping ID has one bit set for each rolled-up dimension.
    grouping_ids = [
        sum(
            1 << bit
            for bit, name in enumerate(reversed(DIMENSIONS))
            if name not in dimensions
        )
        for dimensions in SLICE_KINDS.values()
    ]
    kind_no = array_position(lit(grouping_ids), grouping_id().cast("int")).cast("int")
    abs_variance = F.abs(sum_or_zero("actual") - sum_or_zero("planned"))
    score = abs_variance * sqrt(
        safe_divide(abs_variance, sum_or_zero(F.abs("planned") + F.abs("actual")))
    )
    grouping_sets = [["month_num", *dimensions] for dimensions in SLICE_KINDS.values()]
    return (
        df.groupingSets(grouping_sets, "month_num", *DIMENSIONS)
        .agg(
            kind_no.alias("kind_no"), score.alias("score"), *_planned_and_actual_sums()
        )
        .withColumn("slice_kind", element_at(lit(list(SLICE_KINDS)), col("kind_no")))
    )


def _is_disjoint() -> Column:
    """Check whether a slice and the one in ``taken`` differ on a dimension that both group by."""
    selected = col("taken")
    is_disjoint = lit(False)
    for name in DIMENSIONS:
        kinds = [kind for kind, dimensions in SLICE_KINDS.items() if name in dimensions]
        is_shared_dimension = col("slice_kind").isin(kinds) & selected[
            "slice_kind"
        ].isin(kinds)
        is_disjoint |= is_shared_dimension & ~col(name).eqNullSafe(selected[name])
    return is_disjoint
