"""Audits that trace report figures to their sources and flag where the rules may distort them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from budgetweave.functions.money import (
    actual_first_value,
    final_value,
    amount_or_zero,
    sum_or_zero,
    value_source,
)
from budgetweave.operators.joins import (
    null_safe_join,
    sum_sources_by_key,
    union_by_name,
)
from budgetweave.operators.reconcile import JOIN_KEYS, MEASURES, Sources, reconcile
from budgetweave.operators.similarity import find_nearest_labels
from budgetweave.sources.workspace import materialize


def compare_rules(collapsed: DataFrame) -> DataFrame:
    """Compare the final value with the documented rule, in which actuals always take precedence.

    ``projection`` is the remaining planned amount where there is an actual but no forecast.
    """
    planned, actual, forecast = (col(name) for name in MEASURES)
    documented_value = actual_first_value(planned, actual, forecast)
    return collapsed.select(
        *JOIN_KEYS,
        "final_value",
        documented_value.alias("documented_value"),
        when((actual != 0) & (forecast == 0), planned - actual).alias("projection"),
        (col("final_value") - documented_value).alias("difference"),
    )


def summarise_value_sources(reconciled: DataFrame) -> DataFrame:
    """Aggregate row counts, actuals and final values by flow, month and the rule branch applied."""
    source = value_source(col("actual"), col("forecast")).alias("value_source")
    return reconciled.groupBy("flow", "month_num", source).agg(
        count("*").alias("row_count"),
        sum_or_zero("actual").alias("actual"),
        sum_or_zero("final_value").alias("final_value"),
    )


def find_double_counts(sources: Sources, month_end: int = 12) -> DataFrame:
    """Find join keys with multiple reconciled rows, and the excess they add to the report."""
    combined, sources = _materialise_sources(sources.up_to(month_end))
    count_columns = dict(
        zip(MEASURES, ("plan_rows", "actual_rows", "forecast_rows"), strict=True)
    )
    amounts = [
        sum_or_zero(when(col("source") == name, col("amount"))) for name in MEASURES
    ]
    key_stats = combined.groupBy(*JOIN_KEYS).agg(
        *(
            count_if(col("source") == name).alias(column)
            for name, column in count_columns.items()
        ),
        final_value(*amounts).alias("collapsed_value"),
    )
    duplicate_keys = key_stats.filter(greatest(*count_columns.values()) > 1)
    reported = (
        reconcile(sources)
        .groupBy(*JOIN_KEYS)
        .agg(sum_or_zero("final_value").alias("reported_value"))
    )
    excess = (col("reported_value") - col("collapsed_value")).alias("excess")
    return null_safe_join(duplicate_keys, reported, JOIN_KEYS).select(
        *JOIN_KEYS, *count_columns.values(), "reported_value", "collapsed_value", excess
    )


def find_label_mismatches(
    sources: Sources, month_end: int = 12, max_distance: int = 3
) -> DataFrame:
    """Find plan and forecast groups missing from the actuals, with the closest actuals label."""
    combined, sources = _materialise_sources(sources)
    group_keys = ["flow", "group_name"]
    flags = dict(zip(MEASURES, ("in_plan", "in_actuals", "in_forecast"), strict=True))
    labels = (
        combined.filter(col("group_name").isNotNull())
        .groupBy(*group_keys)
        .agg(
            *(
                bool_or(col("source") == name).alias(flag)
                for name, flag in flags.items()
            )
        )
    )
    unmatched = labels.filter(~col("in_actuals"))
    actual_labels = labels.filter(col("in_actuals"))
    nearest = find_nearest_labels(
        unmatched, actual_labels, "group_name", ["flow"], max_distance
    )
    totals = (
        reconcile(sources, month_end)
        .groupBy(*group_keys)
        .agg(F.sum("final_value").alias("value"))
    )
    return (
        unmatched.drop("in_actuals")
        .join(nearest, group_keys, "left")
        .join(totals, group_keys, "left")
        .withColumn("final_value", amount_or_zero("value"))
        .drop("value")
    )


def compute_forecast_impact(sources: Sources, month_end: int = 12) -> DataFrame:
    """Classify the outcome of each manual forecast key and measure its impact on the report.

    ``impact`` is the key's reported value minus its value without any forecast. ``effect`` gives
    the reason: the month is ``not_reported``, the forecast is ``ignored_as_zero``, it is
    ``overtaken_by_actual``, it is negative and ``forces_plan``, or it is ``applied``. A key whose
    rows have different effects is ``mixed``.
    """
    _, sources = _materialise_sources(sources)
    actual = col("actual")
    forecast = col("forecast")
    row_effect = (
        when(forecast == 0, "ignored_as_zero")
        .when(forecast < 0, "forces_plan")
        .when(actual > forecast, "overtaken_by_actual")
        .otherwise("applied")
    )
    reported = reconcile(sources, month_end).withColumn("effect", row_effect)
    baseline = reconcile(
        sources._replace(forecast=sources.forecast.limit(0)), month_end
    )
    forecast_entries = sources.forecast.withColumn("is_entered", lit(True))
    key_effect = (
        when(count("effect") == 0, "not_reported")
        .when(F.min("effect") == F.max("effect"), F.min("effect"))
        .otherwise("mixed")
    )
    return (
        union_by_name(
            forecast_entries,
            reported,
            baseline.withColumn("final_value", -col("final_value")),
        )
        .groupBy(*JOIN_KEYS)
        .agg(
            count("is_entered").alias("forecast_rows"),
            sum_or_zero("amount").alias("forecast"),
            key_effect.alias("effect"),
            sum_or_zero("final_value").alias("impact"),
        )
        .filter(col("forecast_rows") > 0)
    )


def compute_redelivery_impact(
    postings: DataFrame, current_postings: DataFrame
) -> DataFrame:
    """Find report cells whose actual would change if only each entry's latest version counted."""
    return (
        sum_sources_by_key(
            JOIN_KEYS, reported_actual=postings, current_actual=current_postings
        )
        .withColumn("excess", col("reported_actual") - col("current_actual"))
        .filter(col("excess") != 0)
    )


def _materialise_sources(sources: Sources) -> tuple[DataFrame, Sources]:
    """Materialise the sources for reuse. Return their union, tagged by ``source``, and each one."""
    named_sources = sources._asdict().items()
    combined = materialize(
        union_by_name(
            *(df.withColumn("source", lit(name)) for name, df in named_sources)
        )
    )
    return combined, Sources(
        *(combined.filter(col("source") == name) for name in MEASURES)
    )
