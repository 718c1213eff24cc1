"""Join plan, actuals and forecasts on flow, group and month, and select the final value.

A source may have several rows per key, such as one for each revenue account in a group. The report
joins the sources many-to-many and counts every resulting row. :func:`reconcile` preserves this
fan-out, while :func:`reconcile_collapsed` avoids it by summing each source by key first.
In both cases the sources are already aggregated, so their size scales with the chart of accounts
rather than the ledger.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from budgetweave.functions.money import cast_to_total_type, final_value, amount_or_zero
from budgetweave.functions.text import normalize_key
from budgetweave.operators.joins import null_safe_join, sum_sources_by_key
from budgetweave.operators.plan import normalise_and_filter_flows
from budgetweave.scope import check_month

JOIN_KEYS = ("flow", "group_name", "month_num")


class Sources(NamedTuple):
    """The three reconciliation inputs, each with the :data:`JOIN_KEYS` columns and ``amount``."""

    planned: DataFrame
    actual: DataFrame
    forecast: DataFrame

    @classmethod
    def of(
        cls, mapped_plan: DataFrame, actuals: DataFrame, forecast: DataFrame
    ) -> "Sources":
        """Build sources from a mapped plan, monthly actuals and forecast, normalising join keys."""
        planned = normalise_and_filter_flows(mapped_plan).withColumnRenamed(
            "planned", "amount"
        )
        normalized_cols = {
            "group_name": normalize_key("group_name"),
            "amount": cast_to_total_type(col("amount")),
        }
        return cls(
            *(df.withColumns(normalized_cols) for df in (planned, actuals, forecast))
        )

    def up_to(self, month_end: int) -> "Sources":
        """Keep months up to ``month_end``, with no lower bound. Rows with a null month are dropped.

        Spark cannot push this filter through an outer join, so it is applied to each source.
        """
        check_month("month_end", month_end)
        return Sources(*(df.filter(col("month_num") <= month_end) for df in self))


MEASURES = Sources._fields
VALUE_COLUMNS = (*MEASURES, "final_value")


def full_outer_join(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Full outer join the sources on ``keys``, renaming each ``amount`` to its source's name."""
    joined, *remaining = (
        df.select(*keys, col("amount").alias(name)) for name, df in sources.items()
    )
    for right in remaining:
        joined = null_safe_join(joined, right, keys, "full")
    return joined


def fill_measures(df: DataFrame) -> DataFrame:
    """Replace null measures with 0."""
    return df.withColumns({name: amount_or_zero(name) for name in MEASURES})


def with_final_value(df: DataFrame) -> DataFrame:
    """Add the ``final_value`` column. The measures must not be null."""
    return df.withColumn("final_value", final_value(*(col(name) for name in MEASURES)))


def reconcile(
    sources: Sources, month_end: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join the sources and add the final value to each combination of matching rows.

    ``by`` lists additional join keys, to run many reconciliations in one query.
    """
    joined = full_outer_join([*by, *JOIN_KEYS], **sources.up_to(month_end)._asdict())
    return with_final_value(fill_measures(joined))


def reconcile_collapsed(sources: Sources, month_end: int = 12) -> DataFrame:
    """Return one row per key, summing each source before selecting the final value."""
    return with_final_value(
        sum_sources_by_key(JOIN_KEYS, **sources.up_to(month_end)._asdict())
    )


def sort_by_month(reconciled: DataFrame) -> DataFrame:
    """Sort by flow, month and group, with null months and groups last."""
    return reconciled.orderBy(
        "flow", asc_nulls_last("month_num"), asc_nulls_last("group_name")
    )
