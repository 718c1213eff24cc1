"""Monthly time series analysis of postings.

Postings are aggregated by month before any window function runs, so a window partition holds one
row per month of a series regardless of the number of postings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lead,
    lit,
    size,
    sort_array,
)

from budgetweave.functions.money import safe_divide, sum_or_zero
from budgetweave.functions.months import (
    month_index,
    month_index_from_date,
    is_posted_in_months,
)
from budgetweave.operators.units import filter_attributed_rows

SERIES_KEYS = ("flow", "org_unit", "group_name")


def compute_year_over_year(postings: DataFrame) -> DataFrame:
    """Compute each series' monthly actual, year-over-year change and trailing 12-month total."""
    month = month_index(col("year_num"), col("month_num"))
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy(month)
    actual = col("actual")
    prior = col("prior_year_actual")
    return (
        postings.groupBy(*SERIES_KEYS, "year_num", "month_num")
        .agg(sum_or_zero("amount").alias("actual"))
        .select(
            "*",
            F.max(actual)
            .over(month_window.rangeBetween(-12, -12))
            .alias("prior_year_actual"),
            F.sum(actual)
            .over(month_window.rangeBetween(-11, 0))
            .alias("trailing_year"),
        )
        .select(
            *SERIES_KEYS,
            "year_num",
            "month_num",
            actual,
            prior,
            safe_divide(actual - prior, F.abs(prior)).alias("change_rate"),
            "trailing_year",
        )
    )


def build_arrival_triangle(postings: DataFrame) -> DataFrame:
    """Compute the cumulative amount and share of each month's total by load lag in months."""
    period_keys = ["flow", "year_num", "month_num"]
    lag = greatest(
        month_index_from_date("loaded_at") - month_index_from_date("posting_date"),
        lit(0),
    )
    period_window = Window.partitionBy(*period_keys)
    return (
        postings.groupBy(*period_keys, lag.cast("int").alias("lag_months"))
        .agg(count("*").alias("row_count"), sum_or_zero("amount").alias("amount"))
        .withColumn(
            "known_amount", F.sum("amount").over(period_window.orderBy("lag_months"))
        )
        .withColumn(
            "completeness",
            safe_divide(col("known_amount"), F.sum("amount").over(period_window)),
        )
    )


def missing_accruals(
    expenses: DataFrame, year: int, last_month: int, streak_months: int = 6
) -> DataFrame:
    """Find months up to ``last_month`` in which a unit's recurring account has no postings.

    An account is recurring if it has postings in each of the preceding ``streak_months`` months.
    ``typical_amount`` is the lower median of those monthly totals.
    """
    account_keys = ["org_unit", "level4"]
    history = expenses.filter(
        is_posted_in_months(year, 1 - streak_months, last_month)
    ).dropna(subset=account_keys)
    month = (month_index_from_date("posting_date") - month_index(year, 0)).cast("int")
    month_window = Window.partitionBy(*account_keys).orderBy("month")
    next_month = col("month") + 1
    return (
        history.groupBy(*account_keys, month.alias("month"))
        .agg(sum_or_zero("amount").alias("amount"))
        .withColumn(
            "recent",
            collect_list("amount").over(
                month_window.rangeBetween(1 - streak_months, 0)
            ),
        )
        .withColumn(
            "continues", lead("month").over(month_window).eqNullSafe(next_month)
        )
        .filter(
            (size("recent") == streak_months)
            & ~col("continues")
            & (next_month <= last_month)
        )
        .select(
            *account_keys,
            next_month.alias("month_num"),
            col("amount").alias("last_amount"),
            sort_array("recent")[(streak_months - 1) // 2].alias("typical_amount"),
        )
    )


def compute_seasonal_projection(
    postings: DataFrame,
    year: int,
    last_month: int,
    lookback_years: int = 3,
    min_observations: int = 24,
) -> DataFrame:
    """Project the months after ``last_month`` using a linear trend with monthly intercepts.

    Months without postings are treated as missing, not zero. With one intercept per calendar month,
    the least squares slope is the pooled within-month slope. That needs only sums, so all series
    are fitted by aggregation, and the sums are exact decimals until the last step.
    """
    history = filter_attributed_rows(
        postings.filter(is_posted_in_months(year, 1 - 12 * lookback_years, last_month))
    )
    observations = history.groupBy(*SERIES_KEYS, "month_num", "year_num").agg(
        sum_or_zero("amount").alias("y")
    )
    # t is the offset in months from the same calendar month of the projected year.
    t = (col("year_num") - year) * 12
    y = col("y")
    n = count("*")
    monthly_stats = observations.groupBy(*SERIES_KEYS, "month_num").agg(
        n.alias("n"),
        safe_divide(F.sum(t), n).alias("mean_t"),
        safe_divide(F.sum(y), n).alias("mean_y"),
        safe_divide(n * F.sum(t * y) - F.sum(t) * F.sum(y), n).alias("joint_spread"),
        safe_divide(n * F.sum(t * t) - F.sum(t) * F.sum(t), n).alias("time_spread"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    fitted = monthly_stats.withColumns(
        {
            "observed_months": F.sum("n").over(series_window).cast("int"),
            "slope": safe_divide(
                F.sum("joint_spread").over(series_window),
                F.sum("time_spread").over(series_window),
            ),
        }
    )
    should_project = (col("observed_months") >= min_observations) & (
        col("month_num") > last_month
    )
    predicted = (col("mean_y") - col("slope") * col("mean_t")).alias("predicted")
    return fitted.filter(should_project).select(
        *SERIES_KEYS, "month_num", "observed_months", "slope", predicted
    )
