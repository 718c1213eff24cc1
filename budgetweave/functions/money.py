"""Monetary aggregates, ratios and precedence rules for plan, actual and forecast values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, try_divide, when

from budgetweave.schemas import TOTAL

_TOTAL_SQL_TYPE = TOTAL.simpleString()


def cast_to_total_type(amount: Column) -> Column:
    """Cast an amount to ``TOTAL``, the data type used for sums in all results."""
    return amount.cast(_TOTAL_SQL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL``, replacing null with 0."""
    return cast_to_total_type(coalesce(amount, lit(0)))


def sum_or_null(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null values."""
    return cast_to_total_type(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Aggregate the rows that match the condition with :func:`sum_or_zero`."""
    return sum_or_zero(when(condition, col(amount_col)))


def sum_for_month(amount_col: str, month: int) -> Column:
    """Sum the amounts for one ``month_num``, defaulting to 0 like :func:`sum_or_zero`.

    In a wide table, each input row contributes to only a few of the many sums. ``FILTER``, which is
    only available in SQL, skips the other sums instead of adding a null to each.
    """
    filtered_sum = f"sum({amount_col}) FILTER (WHERE month_num = {month})"
    return expr(f"CAST(coalesce({filtered_sum}, 0) AS {_TOTAL_SQL_TYPE})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0.

    Decimal division would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def final_value(planned: Column, actual: Column, forecast: Column) -> Column:
    """Select the value to report, treating a measure of 0 as missing.

    A positive forecast is used unless the actual exceeds it. A missing forecast falls back to the
    actual, then to the plan. A negative forecast selects the plan regardless of the actual.
    """
    return (
        when(forecast > 0, greatest(forecast, actual))
        .when((forecast == 0) & (actual != 0), actual)
        .otherwise(planned)
    )


def value_source(actual: Column, forecast: Column) -> Column:
    """Return a label identifying which rule :func:`final_value` applies."""
    return (
        when(forecast < 0, "plan_over_negative_forecast")
        .when((forecast > 0) & (forecast >= actual), "forecast")
        .when(forecast > 0, "actual_over_forecast")
        .when(actual != 0, "actual")
        .otherwise("plan")
    )


def actual_first_value(planned: Column, actual: Column, forecast: Column) -> Column:
    """Return the actual if nonzero, else the forecast if nonzero, else the plan.

    This is the alternative precedence rule to :func:`final_value`.
    """
    return when(actual != 0, actual).when(forecast != 0, forecast).otherwise(planned)
