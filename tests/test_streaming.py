"""Tests comparing streaming jobs with their SQL definitions under edge-case batches and failures.

Each job is restarted for every micro-batch, and one batch fails twice: once before its tables are
published, and once after publishing but before Spark commits the batch to the checkpoint.
"""

from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from budgetweave.plans.books import BudgetDataset
from budgetweave.plans.definitions import build_definition_sql
from budgetweave.schemas import TABLE_SCHEMAS
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import TableStore
from budgetweave.sources.workspace import materialize
from budgetweave.streaming import alerts, entries, forecasts, jobs, totals
from budgetweave.streaming.feeds import read_feed
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.costs import measured, measure_ledger_shuffle_bytes, write_ledger
from tests.tables import (
    make_arrow_table,
    entry,
    make_df,
    mapping_row,
    plan_row,
    write_tables,
)

LEDGER = make_edge_case_tables()["ledger_entries"]
OUT_OF_ORDER_BATCHES = [LEDGER[0::2], LEDGER[1::2]]


def _ordered_batches_splitting_timestamps():
    rows = sorted(LEDGER, key=lambda row: row["loaded_at"])
    ties = [
        n
        for n in range(1, len(rows))
        if rows[n]["loaded_at"] == rows[n - 1]["loaded_at"]
    ]
    boundaries = [0, ties[len(ties) * 7 // 10], ties[len(ties) * 9 // 10], len(rows)]
    return [rows[start:end] for start, end in pairwise(boundaries)]


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    """Provide a job runner that injects failures into the second batch and returns the store."""
    original_create_text = SharedPath.create_text

    def fail_before_publish(*_):
        raise InterruptedError

    def fail_after_publish(path, text):
        original_create_text(path, text)
        raise InterruptedError

    def run_batches(
        job,
        batches,
        table="ledger_entries",
        failures=(fail_before_publish, fail_after_publish),
    ):
        def run_query():
            stream_df = read_feed(spark, str(tmp_path / "feed"), TABLE_SCHEMAS[table])
            writer = job(stream_df, TableStore(spark, str(tmp_path / "store")))
            writer.trigger(availableNow=True).start().awaitTermination()

        (tmp_path / "feed").mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(
                make_arrow_table(table, batch),
                tmp_path / "feed" / f"{batch_id}.parquet",
            )
            for failure in failures if batch_id == 1 else ():
                with monkeypatch.context() as patch:
                    patch.setattr(SharedPath, "create_text", failure)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        run_query()
            run_query()
        return TableStore(spark, str(tmp_path / "store"))

    return run_batches


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (totals.unit_actuals, "actuals", "stream_actuals"),
        (totals.feed_health, "windows", "stream_feed_health"),
        (entries.corrections, "corrections", "stream_corrections"),
        (entries.reversal_candidates, "pairs", "stream_reversal_candidates"),
    ],
)
def test_results_are_independent_of_arrival_order(
    stream, awkward_dir, job, table, name
):
    assert_matches_sql(
        stream(job, OUT_OF_ORDER_BATCHES).read(table),
        build_definition_sql(name),
        awkward_dir,
    )


def test_month_close_records_late_rows_exactly_once(stream, awkward_dir):
    store = stream(totals.month_close, OUT_OF_ORDER_BATCHES)
    months = store.read("months")
    assert_matches_sql(months, build_definition_sql("stream_month_close"), awkward_dir)
    assert (
        store.read("restatements").count()
        == sum(row.late_rows for row in months.collect())
        > 0
    )


def test_deduplicates_across_restarts(stream, awkward_dir):
    batches = _ordered_batches_splitting_timestamps()
    store = stream(entries.first_deliveries, [*batches, batches[0]])
    deliveries = store.read("deliveries")
    assert_matches_sql(deliveries, build_definition_sql("stream_dedup"), awkward_dir)


def test_deduplication_shuffles_new_rows_once(spark, tmp_path):
    data_dir = write_ledger(spark, tmp_path, 20_000)
    with measured(spark, tmp_path) as metrics:
        deliveries = jobs.stream_dedup(spark, data_dir)
    assert_same_rows(deliveries.select("entry_id"), [(n,) for n in range(20_000)])
    assert metrics.shuffled_bytes < 1.5 * measure_ledger_shuffle_bytes(spark, tmp_path)


def test_alerts_ignore_batch_boundaries(spark, stream, awkward_dir):
    job = partial(
        alerts.budget_alerts, budget=BudgetDataset(spark, awkward_dir).unit_budget()
    )
    alerts_df = stream(job, _ordered_batches_splitting_timestamps()).read("alerts")
    assert alerts_df.count() > 0
    assert_matches_sql(
        alerts_df, build_definition_sql("stream_budget_alerts"), awkward_dir
    )


def test_alert_is_retracted_only_by_reversal_with_same_timestamp(
    spark, stream, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", plan_expense=[plan_row()], nature_map=[mapping_row()]
    )
    batches = [
        [
            entry(1, amount=80, loaded="2026-02-01"),
            entry(2, amount=30, loaded="2026-02-02"),
        ],
        [
            entry(3, amount=-30, loaded="2026-02-02"),
            entry(4, amount=-70, loaded="2026-02-03"),
        ],
        [entry(5, amount=95, loaded="2026-02-04")],
    ]
    job = partial(
        alerts.budget_alerts, budget=BudgetDataset(spark, data_dir).unit_budget()
    )
    alerts_df = stream(job, batches, failures=()).read("alerts")
    result = alerts_df.selectExpr("threshold_pct", "day(alerted_at)", "spent")
    assert_same_rows(result, [(80, 1, 80), (100, 4, 105)])


def test_out_of_order_forecast_files_are_processed_exactly_once(stream, awkward_dir):
    files = make_edge_case_tables()["csv_files"]
    store = stream(
        forecasts.forecast_revisions, [files[1::2], files[0::2]], "csv_files"
    )
    assert_matches_sql(
        forecasts.summarise_revisions(store),
        build_definition_sql("stream_forecast_files"),
        awkward_dir,
    )
    rejected_df = store.read("set_aside")
    assert (
        rejected_df.count()
        == rejected_df.select("file_id", "line_no").distinct().count()
        > 0
    )


def test_interrupted_replay_resumes_and_continues_as_live_stream(
    spark, tmp_path, monkeypatch
):
    history = [entry(n, loaded=f"2026-02-0{n}") for n in range(1, 7)]
    data_dir = write_tables(tmp_path / "in", ledger_entries=history)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        remaining_writes = [SharedPath.create_text] * 2
        patch.setattr(
            SharedPath, "create_text", lambda *args: remaining_writes.pop()(*args)
        )
        jobs.stream_actuals(spark, data_dir, output=output)
    assert TableStore(spark, output).read("actuals").first().row_count == 2
    for _ in range(2):
        assert (
            jobs.stream_actuals(spark, data_dir, output=output).first().row_count == 6
        )

    make_df(spark, "ledger_entries", [entry(7)]).write.parquet(f"{output}/feed/live")
    store = TableStore(spark, output)
    stream_df = read_feed(spark, f"{output}/feed", TABLE_SCHEMAS["ledger_entries"])
    live_query = (
        totals.unit_actuals(stream_df, store).trigger(processingTime="1 second").start()
    )
    live_query.processAllAvailable()
    live_query.stop()
    assert store.read("actuals").first().row_count == 7

    updated_dir = write_tables(
        tmp_path / "in", ledger_entries=[*history, entry(7), entry(8), history[0]]
    )
    assert jobs.stream_actuals(spark, updated_dir, output=output).first().row_count == 9


def test_single_unit_batch_leaves_most_shards_unchanged(stream):
    rows = [entry(n, org_unit=f"Unit {n}") for n in range(20_000)]
    store = stream(totals.unit_actuals, [rows, rows[1:2]], failures=())
    files_per_write = Counter(Path(file).parent for file in store.folders("actuals"))
    assert max(files_per_write.values()) == 4 and min(files_per_write.values()) <= 2
    assert store.read("actuals").filter("row_count = 2").first().org_unit == "Unit 1"


def test_reversal_pairs_for_skewed_key_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shared_values = {
        "org_unit": "North",
        "level4": "Pay",
        "period": 0,
        "first": 0,
        "last": 0,
    }
    entries_df = spark.range(4000).selectExpr(
        "id AS entry_id", "id % 2 - 0.5 AS amount"
    )
    entries_df = entries_df.withColumns(
        {k: lit(v) for k, v in (shared_values | {"is_new": True}).items()}
    )
    pairs = entries.find_reversal_pairs(materialize(entries_df), span=10)
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000**2
        and len(partition_sizes) == 8
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
