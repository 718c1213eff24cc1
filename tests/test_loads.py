"""Tests for loads and merges: rejected rows, idempotency, and batch and order independence."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from budgetweave.operators.forecast import filter_active_forecasts
from budgetweave.plans.loads import jobs, storing
from budgetweave.schemas import SchemaError
from budgetweave.sources.csv_files import read_mapping_csv
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.costs import measured, measure_ledger_shuffle_bytes, write_ledger
from tests.tables import (
    make_arrow_table,
    entry,
    make_df,
    mapping_row,
    plan_row,
    submitted_file,
    write_tables,
)


def test_ledger_load_stores_or_rejects_each_row_idempotently(spark, tmp_path):
    rows = [
        entry(1),
        entry(1),
        entry(2, day=None),
        entry(3, amount=None),
        entry(4, level1=None),
    ]
    data_dir = write_tables(tmp_path / "in", ledger_entries=rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        jobs.ledger_load(spark, data_dir, output=output_dir)

    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("postings", [2026]).select("entry_id"), [(1,), (1,)])
    expected_rejects = [
        (2, "no_posting_date"),
        (3, "no_amount"),
        (4, "not_revenue_or_expense"),
    ]
    assert_same_rows(
        store.read("ledger_set_aside").select("entry_id", "reason"), expected_rejects
    )


def test_ledger_load_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    table = make_arrow_table("ledger_entries", [entry(1)]).drop_columns(
        ["memo", "amount"]
    )
    invalid_table = table.append_column("amount", pa.array([1.0]))
    pq.write_table(invalid_table, tmp_path / "ledger_entries.parquet")
    with pytest.raises(SchemaError, match="amount is double.*memo is missing"):
        jobs.ledger_load(spark, str(tmp_path))


def test_plan_load_overwrites_only_reloaded_snapshot(spark, tmp_path):
    def load_plan(subdir, *rows):
        data_dir = write_tables(
            tmp_path / subdir, plan_expense=rows, nature_map=[mapping_row()]
        )
        plan_df = jobs.plan_load(spark, data_dir, str(tmp_path / "out"))
        rejected_df = TableStore(spark, str(tmp_path / "out")).read("plan_set_aside")
        return plan_df.select("snapshot_name", "amount"), rejected_df.select(
            "nature", "reason"
        )

    _, rejected_df = load_plan(
        "first",
        plan_row(snapshot_name="a/1"),
        plan_row(snapshot_name="b"),
        plan_row(" new ", snapshot_name="b"),
        plan_row(month="13", snapshot_name="a/1"),
        plan_row(snapshot_name=None),
    )
    retained_rejects = [("Salaries", "bad_month"), ("Salaries", "no_snapshot")]
    assert_same_rows(rejected_df, [*retained_rejects, (" new ", "unmapped")])

    plan_df, rejected_df = load_plan("second", plan_row(amount=7, snapshot_name="b"))
    assert_same_rows(plan_df, [("a/1", 100), ("b", 7)])
    assert_same_rows(rejected_df, retained_rejects)


def test_malformed_files_and_lines_are_rejected_with_reason(spark, tmp_path):
    # These files are intentionally malformed.
    files = [
        submitted_file(1, 'Grupo,Mes,Valor\nA,jan,1\n\n"A,jan,1\nA,jan,12,50\nA,jan,x'),
        submitted_file(2, "\nGrupo;Mes;Valor\nA;jan;1"),
        submitted_file(3, '"Grupo,Mes,Valor'),
        submitted_file(4, ""),
    ]
    data_dir = write_tables(tmp_path / "in", csv_files=files)
    output_dir = str(tmp_path / "out")
    valid_df = jobs.forecast_files_load(spark, data_dir, output_dir)
    assert_same_rows(valid_df.select("file_id", "line_no"), [(1, 2)])
    expected = [
        (1, 4, '"A,jan,1', "broken_quoting"),
        (1, 5, "A,jan,12,50", "too_many_fields"),
        (1, 6, "A,jan,x", "bad_amount"),
        (2, 2, "Grupo;Mes;Valor", "header_lacks_column"),
        (3, 1, '"Grupo,Mes,Valor', "header_broken_quoting"),
    ]
    assert_same_rows(TableStore(spark, output_dir).read("forecast_set_aside"), expected)


def test_merge_ignores_stale_and_replayed_entries(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    other_shard_entry_id = 5 << 26
    newer_batch = [
        entry(1, amount=2, loaded="2026-03-01"),
        entry(other_shard_entry_id, amount=9),
    ]
    older_batch = [entry(1, amount=5, loaded="2026-02-01"), entry(2, amount=3)]
    storing.merge_entries(store, make_df(spark, "ledger_entries", newer_batch))
    initial_dirs = set(store.folders("entries"))
    for _ in range(2):
        storing.merge_entries(store, make_df(spark, "ledger_entries", older_batch))

    entries_df = store.read("entries").select("entry_id", "amount")
    assert_same_rows(entries_df, [(1, 2), (2, 3), (other_shard_entry_id, 9)])
    assert len(initial_dirs & set(store.folders("entries"))) == 1


def test_merge_shuffles_each_entry_once(spark, tmp_path):
    ledger_df = read_table(
        spark, write_ledger(spark, tmp_path, 20_000), "ledger_entries"
    )
    store = TableStore(spark, str(tmp_path / "out"))
    with measured(spark, tmp_path) as metrics:
        storing.merge_entries(store, ledger_df)
    assert_same_rows(store.read("entries"), ledger_df.distinct().collect())
    assert metrics.shuffled_bytes < 1.5 * measure_ledger_shuffle_bytes(spark, tmp_path)


def test_refresh_applies_corrections_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    rows = [
        entry(1, "2026-01-10", 10, "2026-01-11"),
        entry(2, "2026-02-10", 20, "2026-02-11"),
        entry(3, "2026-02-10", 40, "2026-02-11"),
        entry(1, "2026-02-10", 15, "2026-04-01"),
        entry(3, "2026-02-10", None, "2026-04-01"),
    ]

    def refresh(cutoff):
        store = TableStore(spark, str(tmp_path))
        storing.refresh_actuals(store, make_df(spark, "ledger_entries", rows), cutoff)
        return store.read("monthly_actuals").select(
            "month_num", "amount", "entry_count"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert_same_rows(refresh(date(2026, 3, 1)), [(1, 10, 1), (2, 60, 2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "create_text", raise_interrupted)
        refresh(None)
    for cutoff in (None, None, date(2026, 3, 1)):
        assert_same_rows(refresh(cutoff), [(2, 35, 2)])

    rows.append(entry(4, "2026-02-10", 1, "2026-04-01"))
    assert_same_rows(refresh(None), [(2, 36, 3)])

    rows.append(entry(5, "2026-01-05", 5, "2026-01-11"))
    assert_same_rows(refresh(None), [(1, 5, 1), (2, 36, 3)])


def test_late_arriving_file_does_not_undo_newer_updates_or_deletes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    newer_file = submitted_file(
        1, "Grupo,Mes,Valor\nA,jan,5\nA,fev,", saved="2026-02-01"
    )
    older_file = submitted_file(
        2, "Grupo,Mes,Valor\nA,jan,1\nA,fev,2\nA,mar,3", saved="2026-01-01"
    )
    for file in (newer_file, older_file, older_file):
        storing.merge_forecast_files(store, make_df(spark, "csv_files", [file]))
    forecast_df = filter_active_forecasts(store.read("unit_forecasts")).select(
        "month_num", "amount", "file_id"
    )
    assert_same_rows(forecast_df, [(1, 5, 1), (3, 3, 2)])


def test_mapping_upsert_writes_csv_readable_by_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        nature_map=[mapping_row(), mapping_row("Trips", "Travel")],
        csv_files=[submitted_file(1, 'a,b,c\ntrips,"Air, rail",Despesa', "de_para")],
    )
    jobs.mapping_upsert(spark, data_dir, str(tmp_path / "out"))
    (path,) = TableStore(spark, str(tmp_path / "out")).folders("mapping_csv")
    merged_df = read_mapping_csv(spark, path)
    assert_same_rows(
        merged_df, [("SALARIES", "STAFF", "despesa"), ("TRIPS", "AIR, RAIL", "despesa")]
    )
