"""Tests for consolidating unit forecasts into the report's input files."""

from budgetweave.plans.books import BudgetDataset
from budgetweave.plans.loads.jobs import forecast_consolidation
from budgetweave.sources.csv_files import read_forecast_csv
from budgetweave.sources.store import TableStore
from tests.comparing import assert_same_rows
from tests.tables import (
    entry,
    forecast_row,
    mapping_row,
    plan_row,
    submitted_file,
    write_tables,
)


def test_unit_forecasts_overwrite_only_matching_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        ledger_entries=[entry(1, amount=100)],
        plan_expense=[plan_row(month="2", amount=40)],
        nature_map=[mapping_row()],
        forecast_expense=[
            forecast_row("Staff", "jan", 110),
            forecast_row("staff ", "JAN", 120),
            forecast_row("Rent", "jan", 7),
            forecast_row(" ", "someday", 9),
        ],
        csv_files=[
            submitted_file(
                1, "Grupo,Mes,Valor\nStaff,jan,999\nStaff,fev,-5\nTravel,mar,3\n"
            ),
            submitted_file(2, "Grupo,Mes,Valor\nStaff,jan,90\n", saved="2026-01-02"),
            submitted_file(3, "Grupo,Mes,Valor\nStaff,jan,60\n", org_unit="South"),
        ],
    )
    output_dir = str(tmp_path / "store")
    expected = [
        ("despesa", "STAFF", 1, 2, 150, 230, 230, 150),
        ("despesa", "STAFF", 2, 1, -5, None, 40, 40),
        ("despesa", "TRAVEL", 3, 1, 3, None, 0, 3),
    ]
    assert_same_rows(
        forecast_consolidation(spark, data_dir, output=output_dir), expected
    )

    [path] = TableStore(spark, output_dir).folders("expense_forecast_csv")
    forecast_df = read_forecast_csv(spark, path)
    submitted_rows = [("STAFF", "JAN", 150), ("STAFF", "FEV", -5), ("TRAVEL", "MAR", 3)]
    assert_same_rows(
        forecast_df, [*submitted_rows, ("Rent", "jan", 7), (" ", "someday", 9)]
    )
    reconciled_df = BudgetDataset(
        spark, data_dir, forecast_expense=forecast_df
    ).reconciled()
    assert sum(row.final_value for row in reconciled_df.collect()) == 150 + 40 + 3 + 7
