"""Tests for the command-line interface."""

from itertools import chain

import pytest

from budgetweave.cli import main
from budgetweave.plans.catalog import JOBS
from budgetweave.sources.store import TableStore
from tests.comparing import assert_same_rows
from tests.tables import entry, write_tables


def test_job_applies_options_and_writes_output(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in", ledger_entries=[entry(1), entry(2, "2025-03-01", 7)]
    )
    main(
        [
            "expense_actuals",
            "--data",
            data_dir,
            "--year",
            "2025",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    stored_df = TableStore(spark, str(tmp_path / "out")).read("expense_actuals")
    assert_same_rows(stored_df, [("STAFF", 3, 7)])
    assert "STAFF" in capsys.readouterr().out


def test_report_accepts_chart_and_collapse_duplicates_options(spark, tmp_path):
    sales = [entry(n, amount=10, level1="INCOME", level4=f"Shop {n}") for n in (1, 2)]
    (tmp_path / "mapping.csv").write_text("")
    (tmp_path / "forecast.csv").write_text("Grupo,Mes,Valor\nStaff,jan,50\n")
    options = {
        "--data": write_tables(tmp_path, ledger_entries=sales),
        "--output": str(tmp_path / "out"),
        "--mapping-csv": str(tmp_path / "mapping.csv"),
        "--revenue-forecast-csv": str(tmp_path / "forecast.csv"),
        "--chart": '{"revenue_classes": ["INCOME"], "revenue_labels": {}}',
    }
    main(["budget_report", "--collapse-duplicates", *chain(*options.items())])
    assert (
        TableStore(spark, options["--output"]).read("kpis").first().revenue_total == 50
    )


@pytest.mark.usefixtures("spark")
def test_sql_statement_accepts_json_parameters(empty_dir, capsys):
    options = [
        "--statement",
        "SELECT :year + :more AS due",
        "--parameters",
        '{"more": 4}',
    ]
    main(["named_parameter_query", "--data", empty_dir, *options])
    assert "2030" in capsys.readouterr().out


def test_rejects_invalid_month_before_reading_input(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "budget_report",
                "--data",
                "absent",
                "--mapping-csv",
                "absent",
                "--month-end",
                "13",
            ]
        )
    assert "month_end must be" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
