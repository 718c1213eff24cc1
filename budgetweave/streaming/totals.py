"""Streaming aggregations of the ledger feed, independent of batch boundaries and order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnull,
    last_day,
    lit,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamWriter

from budgetweave.functions.money import sum_or_zero, sum_if
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.ledger import monthly_actuals, postings
from budgetweave.operators.reconcile import Sources, reconcile
from budgetweave.operators.report import build_kpis
from budgetweave.scope import DEFAULT_CHART, DEFAULT_SCOPE, Chart, Scope
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import Draft, TableStore
from budgetweave.sources.workspace import materialize
from budgetweave.streaming.feeds import publish_batches, publish_totals


def unit_actuals(
    feed: DataFrame, store: TableStore, chart: Chart = DEFAULT_CHART
) -> DataStreamWriter:
    """Maintain ``actuals``: monthly totals by flow, unit and group.

    These keys grow with the organisation and never expire, so the totals are not held in Spark's
    state store. Each batch is aggregated and merged into the shards for its months and units.
    """
    group_keys = ["flow", "org_unit", "group_name", "year_num", "month_num"]
    increments = postings(feed, chart).select(
        *group_keys,
        "amount",
        lit(1).alias("row_count"),
        col("loaded_at").alias("last_loaded_at")
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            sum_or_zero("amount").alias("amount"),
            F.sum("row_count").alias("row_count"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        month_index = col("year_num").cast("long") * 12 + col("month_num")
        shard_key = shiftleft(month_index, 32) + F.hash("org_unit")
        actuals_table = ShardedTable(
            draft, "actuals", aggregate_totals(batch).schema, shard_key
        )
        actuals_table.merge(batch, aggregate_totals)

    return publish_batches(increments, store, process_batch)


def live_report(
    feed: DataFrame,
    store: TableStore,
    mapped_plan: DataFrame,
    forecast: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataStreamWriter:
    """Refresh the ``reconciled`` and ``kpis`` report tables after each batch.

    The plan and forecast are materialized once at startup. The state is one sum per account and
    month, so each batch only aggregates its own rows and then reconciles those sums.
    """
    mapped_plan, forecast = materialize(mapped_plan), materialize(forecast)

    def process_batch(draft: Draft, actuals: DataFrame) -> None:
        reconciled = reconcile(
            Sources.of(mapped_plan, actuals, forecast), scope.month_end
        )
        draft.replace(
            "kpis", build_kpis(draft.replace("reconciled", reconciled), scope.month_end)
        )

    return publish_totals(
        monthly_actuals(feed, scope.year, scope.chart), store, process_batch
    )


def month_close(
    feed: DataFrame,
    store: TableStore,
    chart: Chart = DEFAULT_CHART,
    closing_day: int = 11,
) -> DataStreamWriter:
    """Maintain on-time and late totals in ``months``, and append late rows to ``restatements``.

    A month closes at the start of ``closing_day`` of the next month. Lateness is determined by a
    row's ``loaded_at``, never by processing time.
    """
    group_keys = ["flow", "group_name", "year_num", "month_num"]
    close_date = date_add(last_day("posting_date"), closing_day)
    is_late = col("loaded_at").cast("date") >= close_date

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(c).alias(c) for c in df.columns[len(group_keys) :])
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_totals = batch.groupBy(*group_keys).agg(
            count_if(~is_late).alias("on_time_rows"),
            sum_if(~is_late, "amount").alias("on_time_amount"),
            count_if(is_late).alias("late_rows"),
            sum_if(is_late, "amount").alias("late_amount"),
        )
        existing_totals = store.read_or_empty("months", batch_totals.schema)
        draft.replace(
            "months", aggregate_totals(union_by_name(existing_totals, batch_totals))
        )
        ShardedTable(draft, "restatements", batch.schema, "entry_id").append(
            batch.filter(is_late)
        )

    return publish_batches(postings(feed, chart).drop("memo"), store, process_batch)


def feed_health(
    feed: DataFrame, store: TableStore, window_days: int = 7
) -> DataStreamWriter:
    """Maintain ``windows``: row counts, incomplete rows and amount per account class and window.

    Rows are pre-aggregated by day, and only the daily totals are exploded into sliding windows.
    Windowing the raw rows would replicate each one ``window_days`` times.
    """
    is_incomplete = isnull("posting_date") | isnull("level3") | isnull("amount")
    daily_totals = feed.groupBy(
        col("loaded_at").cast("date").alias("day"), "level1"
    ).agg(
        count("*").alias("row_count"),
        count_if(is_incomplete).alias("incomplete_rows"),
        sum_or_zero("amount").alias("amount"),
    )

    def process_batch(draft: Draft, all_daily_totals: DataFrame) -> None:
        window_starts = array(
            *(date_sub("day", offset) for offset in range(window_days))
        )
        exploded = all_daily_totals.withColumn("window_start", explode(window_starts))
        windows = exploded.groupBy("window_start", "level1")
        draft.replace(
            "windows",
            windows.agg(*(F.sum(c).alias(c) for c in daily_totals.columns[2:])),
        )

    return publish_totals(daily_totals, store, process_batch)
