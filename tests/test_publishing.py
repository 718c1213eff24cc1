"""Tests for report job outputs, reruns and failure handling."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from budgetweave import Scope
from budgetweave.plans.report import jobs
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import TableStore
from tests.tables import entry, mapping_row, plan_row, write_tables


def test_rerun_overwrites_report_and_failed_run_leaves_it_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ledger_entries=[entry(1)], plan_expense=[plan_row(month="2")]
    )
    mapping_path = tmp_path / "mapping.csv"
    forecast_path = tmp_path / "forecast.csv"
    output_dir = str(tmp_path / "out")
    mapping_path.write_text("a,b,c\nSalaries,Staff,Despesa\n")

    def run_report(month_end):
        csv_paths = {
            "mapping_csv": str(mapping_path),
            "expense_forecast_csv": str(forecast_path),
        }
        return jobs.budget_report(
            spark, data_dir, Scope(month_end=month_end), output_dir, **csv_paths
        )

    def read_published_totals():
        store = TableStore(spark, output_dir)
        total_rows = [
            store.read(name).filter("is_total").first()
            for name in ("despesa", "resumo")
        ]
        return store.read("kpis").first().expense_total, *(
            row.period_total for row in total_rows
        )

    rows = [(row.section, row.row_no) for row in run_report(12).collect()]
    assert rows == [("despesa", 1), ("despesa", 2), ("resumo", 1), ("resumo", 2)]
    assert read_published_totals() == (200, 200, -200)

    forecast_path.write_text("Grupo,Mes,Valor\nStaff,jan,150\n")
    assert "fev_exec" not in run_report(1).columns
    assert read_published_totals() == (150, 150, -150)

    forecast_path.write_text("Grupo,Mes,Valor\nStaff,jan,much\n")
    with pytest.raises(SparkRuntimeException):
        run_report(12)
    assert read_published_totals() == (150, 150, -150)

    # The quote in the mapping CSV is intentionally unclosed.
    forecast_path.write_text("Grupo,Mes,Valor\n")
    mapping_path.write_text('a,b,c\n"Trips,Travel,Despesa\nSalaries,Staff,Despesa\n')
    with pytest.raises(SparkRuntimeException, match="bad quoting"):
        run_report(12)
    assert read_published_totals() == (150, 150, -150)


def test_writes_one_ordered_csv_per_section(spark, awkward_dir, tmp_path):
    display_df = jobs.budget_report_display(
        spark, awkward_dir, Scope(month_end=2), str(tmp_path)
    )
    store = TableStore(spark, str(tmp_path))
    rows = display_df.collect()
    for section in ("receita", "despesa", "resumo"):
        (csv_path,) = Path(*store.folders(f"{section}_csv")).glob("*.csv")
        header, *lines = csv.reader(csv_path.read_text().splitlines())
        assert header == display_df.columns
        assert [line[2:-1] for line in lines] == [
            list(r[2:-1]) for r in rows if r[0] == section
        ]


def test_backfill_resumes_and_reprocesses_only_requested_year(
    spark, tmp_path, monkeypatch
):
    def run_backfill(amount, **options):
        plan_rows = [
            plan_row(amount=amount, year_num=year) for year in (2024, 2025, 2026)
        ]
        data_dir = write_tables(
            tmp_path / str(amount), plan_expense=plan_rows, nature_map=[mapping_row()]
        )
        kpis_df = jobs.report_backfill(
            spark, data_dir, output=str(tmp_path / "out"), **options
        )
        return dict(
            kpis_df.filter("month_end = 12")
            .select("year_num", "expense_total")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(IndexError):
        remaining_writes = [SharedPath.create_text]
        patch.setattr(
            SharedPath, "create_text", lambda *args: remaining_writes.pop()(*args)
        )
        run_backfill(1)

    assert run_backfill(2) == {2024: 1, 2025: 2, 2026: 2}
    assert run_backfill(3, redo_year=2025) == {2024: 1, 2025: 3, 2026: 2}
