"""Column expressions that map ledger accounts to flows and report groups."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, upper, when

from budgetweave.functions.text import strip
from budgetweave.scope import FLOWS, REVENUE, Chart


def account_flow(chart: Chart) -> Column:
    """Map the ``level1`` account class to a flow, or null for balance-sheet and unknown classes."""
    return coalesce(
        *(when(col("level1").isin(chart.classes(flow)), flow) for flow in FLOWS)
    )


def account_group_label(chart: Chart) -> Column:
    """Return the chart's revenue label override for ``level4``, or else uppercase ``level3``."""
    return coalesce(_revenue_label_override(chart), upper("level3"))


def account_group_key(chart: Chart) -> Column:
    """Return :func:`account_group_label` with leading and trailing whitespace removed.

    The explicit null condition lets Spark filter on nulls without cleaning every label twice.
    """
    has_label = col("level3").isNotNull() | _revenue_label_override(chart).isNotNull()
    return when(has_label, coalesce(strip(account_group_label(chart)), lit("")))


def _revenue_label_override(chart: Chart) -> Column:
    map_args = [
        lit(name.upper()) for pair in chart.revenue_labels.items() for name in pair
    ]
    label_map = create_map(*map_args).cast("map<string, string>")
    return when(col("flow") == REVENUE, label_map[upper("level4")])
