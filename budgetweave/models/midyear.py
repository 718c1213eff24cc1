"""Second-half forecasts from first-half data, trained on prior years across all units.

Both models read their data only through :func:`build_midyear_features`, which applies the midyear
cutoff to prevent data leakage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    element_at,
    exists,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    median,
    posexplode,
    rint,
    shiftright,
    sort_array,
    transform,
    zeroifnull,
)

from budgetweave.functions.months import (
    monthly_sums_array,
    explode_months,
    first_day_of_month,
)
from budgetweave.models.linear import (
    clip,
    fit_logistic_regression,
    fit_linear_regression,
)
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.plan import (
    SNAPSHOT_YEAR_KEYS,
    build_budget_lines,
    filter_snapshot_year,
)
from budgetweave.operators.plan_versions import get_effective_snapshots
from budgetweave.operators.units import (
    UNIT_GROUP_MONTH_KEYS,
    UNIT_GROUP_KEYS,
    filter_attributed_rows,
)
from budgetweave.scope import EXPENSE, Scope
from budgetweave.sources.workspace import materialize

MIDYEAR = 6

# Minimum months with spending for a half year to count as regular, and for a full year to be used
# in seasonality estimates.
_MIN_ACTIVE_MONTHS_HALF_YEAR = 4
_MIN_ACTIVE_MONTHS_FULL_YEAR = 9
# Clip log ratios to this limit so that outliers, such as a misplaced decimal, cannot skew the fit.
_LOG_LIMIT = 0.5


def build_midyear_features(
    plan: DataFrame, targets: DataFrame, expenses: DataFrame, scope: Scope
) -> DataFrame:
    """Build one row per unit-group pair and year, as of the end of June of the year in scope.

    That year's plan comes from the snapshot in scope; prior years use their opening snapshot.
    ``planned`` and ``actual`` are 12-month arrays, with null for months without rows. Amounts are
    whole cents, which sum exactly as doubles, so results are deterministic.
    """
    prior_snapshots = get_effective_snapshots(plan.filter(col("year_num") < scope.year))
    opening_snapshots = materialize(prior_snapshots.filter(col("month_num") == 1))
    as_of_plan = union_by_name(
        plan.join(opening_snapshots, list(SNAPSHOT_YEAR_KEYS), "left_semi"),
        filter_snapshot_year(plan, scope.snapshot, scope.year),
    )
    actuals = expenses.filter(
        col("posting_date") < first_day_of_month(scope.year, MIDYEAR + 1)
    )
    cents = rint(col("amount").cast("double") * 100)
    plan_and_actuals = union_by_name(
        build_budget_lines(as_of_plan, targets, [EXPENSE]).withColumn("planned", cents),
        actuals.withColumn("actual", cents),
    )
    pair_years = filter_attributed_rows(plan_and_actuals).groupBy(
        *UNIT_GROUP_KEYS, "year_num"
    )
    return materialize(
        pair_years.agg(*(monthly_sums_array(v).alias(v) for v in ("planned", "actual")))
    )


def forecast_second_half(features_df: DataFrame, year: int) -> DataFrame:
    """Return ``predicted`` spending for July to December for each pair with first-half postings.

    A pair with regular spending is forecast as its year-to-date level times its group's seasonal
    factor. A regression on prior years then adjusts for the plan and last year's level. A pair
    with intermittent spending falls back to its monthly mean.
    """
    is_past = col("year_num") < year
    is_current = col("year_num") == year
    is_regular = _count_active_months(MIDYEAR) >= _MIN_ACTIVE_MONTHS_HALF_YEAR
    seasonality = materialize(_estimate_seasonality(features_df.filter(is_past)))
    levels = materialize(
        _with_deseasonalized_levels(features_df.filter(is_regular), seasonality)
    )
    months = levels.withColumn("month_num", explode_months(MIDYEAR + 1))

    level = col("level")
    log_planned, log_actual, seasonal_effect = (
        element_at(name, col("month_num"))
        for name in ("log_planned", "log_actual", "shape")
    )
    log_ratios = [
        col("late_plan") - col("early_plan"),
        log_planned - col("late_plan"),
        col("early_plan") - level,
        col("last_year_level") - level,
    ]
    correction = fit_linear_regression(
        months.filter(is_past & log_actual.isNotNull()),
        [clip(log_ratio, _LOG_LIMIT) for log_ratio in log_ratios],
        clip(log_actual - level, _LOG_LIMIT),
    )

    model_forecast = months.withColumn(
        "cents", exp(level + zeroifnull(seasonal_effect) + correction)
    )
    mean_forecast = (
        features_df.filter(
            ~is_regular & exists(_first_n_months("actual", MIDYEAR), isnotnull)
        )
        .withColumn("cents", _array_sum(_first_n_months("actual", MIDYEAR)) / MIDYEAR)
        .withColumn("month_num", explode_months(MIDYEAR + 1))
    )
    predicted = (col("cents") / 100).alias("predicted")
    return (
        union_by_name(model_forecast, mean_forecast)
        .filter(is_current)
        .select(*UNIT_GROUP_MONTH_KEYS, predicted)
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each group's ``shape``: the monthly median log ratio of spending to its yearly level.

    Ratios are computed per pair and rounded to two decimals, so an exact median needs only a small
    frequency table.
    """
    log_actuals = transform("actual", ln)
    return (
        history.filter(_count_active_months(12) >= _MIN_ACTIVE_MONTHS_FULL_YEAR)
        .withColumn("mean", _array_sum(log_actuals) / _count_active_months(12))
        .select(
            "group_name", "mean", posexplode(log_actuals).alias("index", "log_actual")
        )
        .groupBy("group_name", (col("index") + 1).alias("month_num"))
        .agg(
            (median(rint((col("log_actual") - col("mean")) * 100)) / 100).alias(
                "season"
            )
        )
        .groupBy("group_name")
        .agg(monthly_sums_array("season").alias("shape"))
    )


def _with_deseasonalized_levels(
    pair_years: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Add deseasonalized logs of the planned and actual amounts, and their median levels."""

    def deseasonalize(amounts_col: str) -> Column:
        return transform(
            amounts_col, lambda v, index: ln(v) - zeroifnull(col("shape")[index])
        )

    prior_year_window = (
        Window.partitionBy(*UNIT_GROUP_KEYS).orderBy("year_num").rangeBetween(-1, -1)
    )
    return (
        pair_years.join(seasonality, "group_name", "left")
        .withColumns(
            {
                "log_planned": deseasonalize("planned"),
                "log_actual": deseasonalize("actual"),
            }
        )
        .drop("planned", "actual")
        .withColumns(
            {
                "level": _array_median(_first_n_months("log_actual", MIDYEAR)),
                "early_plan": _array_median(_first_n_months("log_planned", MIDYEAR)),
                "late_plan": _array_median(F.slice("log_planned", MIDYEAR + 1, 12)),
                "last_year_level": F.max(_array_median(col("log_actual"))).over(
                    prior_year_window
                ),
            }
        )
    )


def predict_overrun_risk(features_df: DataFrame, year: int, month: int) -> DataFrame:
    """Predict each pair's ``risk`` of being over budget at the end of ``month`` in ``year``."""
    observed_months = min(month, MIDYEAR)
    pair_years = features_df.select(
        *UNIT_GROUP_KEYS,
        "year_num",
        (_count_active_months(observed_months) / observed_months).alias("regularity"),
        _array_sum(_first_n_months("planned", observed_months)).alias("early_budget"),
        _array_sum(_first_n_months("actual", observed_months)).alias("early_spent"),
        _array_sum(_first_n_months("planned", month)).alias("budget"),
        _array_sum(_first_n_months("actual", month)).alias("spent"),
    )
    pacing = _log_ratio("early_spent", "early_budget")
    utilization = _log_ratio("early_spent", "budget")
    features = [
        clip(pacing, 1.0),
        clip(pacing, 0.2),
        clip(utilization, 1.0),
        col("regularity"),
    ]
    examples = pair_years.filter((col("year_num") < year) & (col("budget") > 0))
    risk = fit_logistic_regression(examples, features, col("spent") > col("budget"))
    return pair_years.filter(col("year_num") == year).select(
        *UNIT_GROUP_KEYS, risk.alias("risk")
    )


def _first_n_months(array_col: str, num_months: int) -> Column:
    return F.slice(array_col, 1, num_months)


def _count_active_months(num_months: int) -> Column:
    return F.size(
        F.filter(_first_n_months("actual", num_months), lambda amount: amount > 0)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + zeroifnull(value))


def _array_median(values: Column) -> Column:
    ordered = sort_array(array_compact(values))
    size = F.size(ordered)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def _log_ratio(numerator: str, denominator: str) -> Column:
    return log1p(greatest(numerator, lit(0))) - log1p(greatest(denominator, lit(0)))
