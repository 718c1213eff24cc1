"""Transform raw ledger rows into labelled postings, monthly actuals and deduplicated entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, struct, when

from budgetweave.functions.accounts import (
    account_flow,
    account_group_key,
    account_group_label,
)
from budgetweave.functions.money import sum_or_null
from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators.sieve import combine_duplicates
from budgetweave.scope import DEFAULT_CHART, FLOWS, REVENUE, Chart

# Deduplication order: keep the latest load, breaking ties by the greatest remaining values.
VERSION_ORDER = (
    "loaded_at",
    "amount",
    "posting_date",
    "level1",
    "level3",
    "level4",
    "org_unit",
    "memo",
)


def filter_by_flows(
    ledger: DataFrame, chart: Chart = DEFAULT_CHART, flows: Sequence[str] = FLOWS
) -> DataFrame:
    """Keep rows whose account class belongs to one of ``flows`` and add a ``flow`` column."""
    filtered = ledger.filter(col("level1").isin(chart.classes(*flows)))
    return filtered.withColumn(
        "flow", lit(flows[0]) if len(flows) == 1 else account_flow(chart)
    )


def filter_booked(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null posting date and amount, regardless of account class."""
    return ledger.filter(col("posting_date").isNotNull() & col("amount").isNotNull())


def with_period(ledger: DataFrame) -> DataFrame:
    """Add the calendar ``year_num`` and ``month_num`` of ``posting_date``."""
    posting_date = col("posting_date")
    return ledger.withColumns(
        {"year_num": F.year(posting_date), "month_num": month(posting_date)}
    )


def monthly_actuals(
    ledger: DataFrame,
    year: int | None,
    chart: Chart = DEFAULT_CHART,
    flows: Sequence[str] = FLOWS,
    by: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ledger into actuals: ``flow``, ``group_name``, ``month_num`` and ``amount``.

    Expenses are summed by account group and revenue by account, using the raw ledger values, before
    labels are applied. A label can therefore have several rows in a month. Both flows share one
    scan.

    ``by`` lists additional grouping columns. To cover several years, pass ``None`` for ``year`` and
    include ``year_num`` in ``by``. The ledger may be a streaming DataFrame. It may also be
    pre-aggregated, with ``counts`` naming the row-count columns to sum alongside the amounts.
    """
    filtered = with_period(filter_by_flows(ledger, chart, flows))
    if year is not None:
        filtered = filtered.filter(is_posted_in_months(year))
    revenue_account = when(col("flow") == REVENUE, col("level4")).alias("level4")
    label = account_group_label(chart).alias("group_name")
    return (
        filtered.groupBy(*by, "flow", "level3", revenue_account, "month_num")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            sum_or_null("amount").alias("amount")
        )
        .select(*by, "flow", label, "month_num", *counts, "amount")
    )


def sort_by_group_and_month(actuals: DataFrame) -> DataFrame:
    """Sort actuals by group (nulls first), then by month."""
    return actuals.orderBy("group_name", "month_num")


def postings(
    ledger: DataFrame, chart: Chart = DEFAULT_CHART, flows: Sequence[str] = FLOWS
) -> DataFrame:
    """Return revenue and expense rows with a non-null date and amount, including duplicates.

    Adds ``flow``, ``year_num``, ``month_num`` and the normalised report ``group_name``.
    """
    booked = with_period(filter_by_flows(filter_booked(ledger), chart, flows))
    return booked.withColumn("group_name", account_group_key(chart))


def get_rejected_postings(ledger: DataFrame, chart: Chart = DEFAULT_CHART) -> DataFrame:
    """Return the rows excluded by :func:`postings`, with the first failed check as ``reason``."""
    reason = (
        when(col("posting_date").isNull(), "no_posting_date")
        .when(col("amount").isNull(), "no_amount")
        .when(account_flow(chart).isNull(), "not_revenue_or_expense")
    )
    return ledger.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by ``entry_id``, keeping the latest version according to :data:`VERSION_ORDER`.

    Uses a max aggregate, so any number of duplicates combine map-side and the result does not
    depend on how the input is batched. Trailing ordering columns may be dropped beforehand without
    affecting the remaining columns.

    Duplicated entries are resolved eagerly. Unique entries are read lazily from ``entries`` with no
    sort or shuffle, so the input must not change while the result is in use.
    """
    order_cols = [name for name in VERSION_ORDER if name in entries.columns]
    other_cols = [
        name for name in entries.columns if name not in ("entry_id", *order_cols)
    ]
    latest = F.max(struct(*order_cols, *other_cols)).alias("latest")

    def keep_latest_version(df: DataFrame) -> DataFrame:
        return df.groupBy("entry_id").agg(latest).select("entry_id", "latest.*")

    return combine_duplicates(entries, "entry_id", keep_latest_version)
