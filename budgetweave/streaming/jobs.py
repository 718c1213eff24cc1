"""Run each streaming job over the stored history in arrival order and return its final table.

Use these for a job's initial backfill. It can then continue live from the same ``output``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from budgetweave.plans.books import BudgetDataset
from budgetweave.scope import DEFAULT_SCOPE, Scope
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table
from budgetweave.streaming import alerts, entries, forecasts, totals
from budgetweave.streaming.feeds import StreamJob, replay

# State partitions for aggregations whose keys are bounded by the calendar and chart of accounts.
_LOW_CARDINALITY_STATE_PARTITIONS = 4


def stream_actuals(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return monthly actuals per unit and group, updated incrementally as ledger rows arrive."""
    job = partial(totals.unit_actuals, chart=scope.chart)
    return _replay_ledger(spark, data_dir, job, output).read("actuals")


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the reconciled table, whose final values switch to actuals as postings arrive."""
    dataset = BudgetDataset(spark, data_dir, scope)
    job = partial(
        totals.live_report,
        mapped_plan=dataset.mapped_plan(),
        forecast=dataset.forecast(),
        scope=scope,
    )
    store = _replay_ledger(
        spark, data_dir, job, output, state_partitions=_LOW_CARDINALITY_STATE_PARTITIONS
    )
    return store.read("reconciled")


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return each month's actuals as of its close, alongside the totals of late postings."""
    job = partial(totals.month_close, chart=scope.chart)
    return _replay_ledger(spark, data_dir, job, output).read("months")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ledger feed's volume and data quality metrics over a seven-day sliding window."""
    job = totals.feed_health
    store = _replay_ledger(
        spark, data_dir, job, output, state_partitions=_LOW_CARDINALITY_STATE_PARTITIONS
    )
    return store.read("windows")


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated ledger feed, preserving corrections."""
    store = _replay_ledger(spark, data_dir, entries.first_deliveries, output, unread=())
    return store.read("deliveries")


def stream_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an audit trail of entries whose amount or date changed after their first delivery."""
    store = _replay_ledger(spark, data_dir, entries.corrections, output)
    return store.read("corrections")


def stream_reversal_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match negative postings to the positive ones they may reverse, once both have arrived."""
    store = _replay_ledger(spark, data_dir, entries.reversal_candidates, output)
    return store.read("pairs")


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return one alert per unit and group for each budget threshold reached (80% and 100%)."""
    budget = BudgetDataset(spark, data_dir, scope).unit_budget()
    job = partial(alerts.budget_alerts, budget=budget, scope=scope)
    return _replay_ledger(spark, data_dir, job, output).read("alerts")


def stream_forecast_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a summary of each unit's forecast revisions, tracked as files are ingested."""
    store = TableStore(spark, output)
    files = read_table(spark, data_dir, "csv_files")
    replay(files, col("file_id"), forecasts.forecast_revisions, store)
    return forecasts.summarise_revisions(store)


def _replay_ledger(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    output: str | None,
    unread: Sequence[str] = ("memo",),
    state_partitions: int | None = None,
) -> TableStore:
    store = TableStore(spark, output)
    history = read_table(spark, data_dir, "ledger_entries").drop(*unread)
    day_loaded = unix_date(col("loaded_at").cast("date"))
    replay(history, day_loaded, job, store, state_partitions=state_partitions)
    return store
