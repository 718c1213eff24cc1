"""Raise alerts when a unit's spending in a group reaches a percentage of its annual budget."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, min_by, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from budgetweave.functions.money import sum_or_zero
from budgetweave.functions.months import is_posted_in_months
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.ledger import postings
from budgetweave.operators.ordered import with_running_sums
from budgetweave.operators.units import UNIT_GROUP_KEYS, filter_attributed_rows
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, Scope
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import Draft, TableStore
from budgetweave.sources.workspace import materialize
from budgetweave.streaming.feeds import publish_batches


def budget_alerts(
    feed: DataFrame,
    store: TableStore,
    budget: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    thresholds: Sequence[int] = (80, 100),
) -> DataStreamWriter:
    """Maintain ``alerts``: the first time each (unit, group) key reached each budget threshold.

    The ``spending`` table holds each key's running total and latest timestamp between batches. Rows
    with the same timestamp are summed together, so an alert at the latest timestamp is re-evaluated
    if the next batch adds rows to it. Late rows are assigned to that latest timestamp.
    """
    annual_budgets = budget.groupBy(*UNIT_GROUP_KEYS).agg(
        sum_or_zero("amount").alias("budget")
    )
    budgets = materialize(annual_budgets.filter(col("budget") > 0))
    expenses = filter_attributed_rows(
        postings(feed.filter(is_posted_in_months(scope.year)), scope.chart, [EXPENSE])
    )

    def aggregate_spending(df: DataFrame) -> DataFrame:
        return df.groupBy(*UNIT_GROUP_KEYS).agg(
            F.max("loaded_at").alias("latest"), sum_or_zero("amount").alias("amount")
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_keys = materialize(batch.select(*UNIT_GROUP_KEYS).distinct())
        key_count = batch_keys.count()

        def read_for_update(
            name: str, schema: StructType
        ) -> tuple[DataFrame, Callable]:
            """Return the stored rows for the batch's keys and a function to replace only those."""
            table = ShardedTable(draft, name, schema, xxhash64("org_unit"))
            shards = table.near(batch_keys)
            unmatched = table.read(shards).join(
                batch_keys, list(UNIT_GROUP_KEYS), "left_anti"
            )
            matched = table.read(shards).join(
                batch_keys, list(UNIT_GROUP_KEYS), "left_semi"
            )
            return matched, lambda df: table.replace(
                shards, union_by_name(df, unmatched), key_count
            )

        previous_spending, write_spending = read_for_update(
            "spending", aggregate_spending(batch).schema
        )
        latest_timestamps = previous_spending.drop("amount")
        combined = union_by_name(
            previous_spending,
            null_safe_join(batch, latest_timestamps, UNIT_GROUP_KEYS, "left"),
        )
        by_timestamp = combined.groupBy(
            *UNIT_GROUP_KEYS, greatest("loaded_at", "latest").alias("loaded_at")
        )
        running_totals = with_running_sums(
            by_timestamp.agg(sum_or_zero("amount").alias("amount")),
            UNIT_GROUP_KEYS,
            ["loaded_at"],
            {"spent": col("amount")},
        )
        breaches = _find_threshold_breaches(
            null_safe_join(running_totals, budgets, UNIT_GROUP_KEYS), thresholds
        )
        previous_alerts, write_alerts = read_for_update("alerts", breaches.schema)
        finalised_alerts = previous_alerts.join(
            latest_timestamps, list(UNIT_GROUP_KEYS)
        ).filter(col("alerted_at") < col("latest"))
        write_alerts(_get_earliest_breaches(union_by_name(breaches, finalised_alerts)))
        write_spending(aggregate_spending(running_totals))

    return publish_batches(
        expenses.select(*UNIT_GROUP_KEYS, "loaded_at", "amount"), store, process_batch
    )


def _find_threshold_breaches(
    running_totals: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return a row for each timestamp and budget threshold that spending meets or exceeds."""
    threshold = explode(lit(list(thresholds))).alias("threshold_pct")
    alerted_at = col("loaded_at").alias("alerted_at")
    candidates = running_totals.select(
        *UNIT_GROUP_KEYS, threshold, alerted_at, "budget", "spent"
    )
    return candidates.filter(col("spent") * 100 >= col("budget") * col("threshold_pct"))


def _get_earliest_breaches(breaches: DataFrame) -> DataFrame:
    value_columns = ("alerted_at", "budget", "spent")
    earliest_values = [min_by(name, "alerted_at").alias(name) for name in value_columns]
    return breaches.groupBy(*UNIT_GROUP_KEYS, "threshold_pct").agg(*earliest_values)
