"""Tests for analyses and audits on small datasets with hand-calculated expected values.

In 2026, North plans 100 for staff in January and 100 in February, and South 200 in January. North
spends 150 and 60, the latter as one entry delivered twice. South spends 40 twice under two ids.
"""

import pytest

from budgetweave import Scope
from budgetweave.plans.catalog import JOBS
from tests.comparing import assert_same_rows
from tests.tables import (
    entry,
    forecast_row,
    mapping_row,
    money,
    plan_row,
    submitted_file,
    write_tables,
)

JANUARY = Scope().snapshot
JULY = "PPA 2026 - 2026/Jul"


def _cube_fact(amount, **overrides):
    defaults = {
        "snapshot_name": JANUARY,
        "org_unit": "South",
        "year_num": 2026,
        "month_num": 1,
    }
    return {
        "entity_code": 26,
        "year_month": 202601,
        "amount": money(amount),
        **defaults,
        **overrides,
    }


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small_books"),
        nature_map=[mapping_row(), mapping_row("Trips", "Travel")],
        plan_expense=[
            plan_row(amount=70, action_name="Teach"),
            plan_row(amount=30, action_name="Train"),
            plan_row(month="2"),
            plan_row(amount=200, org_unit="South"),
            plan_row("Gifts", amount=7, org_unit="East"),
            plan_row(month="13", amount=5, org_unit="East"),
            plan_row(month="8", amount=250, org_unit="South", snapshot_name=JULY),
        ],
        ledger_entries=[
            entry(1, "2025-01-10", 100, "2025-01-11"),
            entry(2, "2025-02-10", 300, "2025-02-11"),
            entry(3, "2026-01-10", 150, "2026-01-11"),
            *[entry(4, "2026-02-10", 30, "2026-02-11")] * 2,
            entry(5, "2026-01-20", 40, "2026-03-05", org_unit="South"),
            entry(6, "2026-01-22", 40, "2026-03-05", org_unit="South"),
        ],
        forecast_expense=[
            *[forecast_row("Staff", "fev", 50)] * 2,
            forecast_row("Staff", "mar", 25),
            forecast_row("Staff", "march", 9),
        ],
        csv_files=[submitted_file(1, "Grupo,Mes,Valor\nStaff,fev,90\nStaff,out,45")],
        plan_cube=[
            _cube_fact(220),
            _cube_fact(-10, year_month=202612),
            _cube_fact(1, year_month=202701),
            _cube_fact(1000, entity_code=3),
            _cube_fact(None, month_num=2),
            _cube_fact(0, month_num=3, year_month=202001),
        ],
    )


def test_large_amounts_are_allocated_without_precision_loss(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        nature_map=[mapping_row()],
        plan_expense=[
            plan_row(amount=9 * 10**14, action_name=action) for action in "AAB"
        ],
        ledger_entries=[entry(1, amount="-900000000000000.0001")],
    )
    allocated = JOBS["actuals_to_actions"](spark, data_dir).select(
        "action_name", "allocated"
    )
    assert_same_rows(
        allocated, [("A", money("-600000000000000.0001")), ("B", -3 * 10**14)]
    )


def test_rephasing_follows_prior_year_seasonality_and_preserves_totals(spark, tmp_path):
    monthly_budgets = {"North": 100, "South": 20}
    data_dir = write_tables(
        tmp_path,
        nature_map=[mapping_row()],
        plan_expense=[
            plan_row(month=month, amount=amount, org_unit=unit)
            for unit, amount in monthly_budgets.items()
            for month in "12"
        ],
        ledger_entries=[entry(1, "2025-01-10", 1), entry(2, "2025-02-10", 3)],
    )
    rephased = JOBS["plan_rephasing"](spark, data_dir).select(
        "org_unit", "month_num", "rephased"
    )
    expected = [
        ("North", 1, 50.0),
        ("North", 2, 150.0),
        ("South", 1, 10.0),
        ("South", 2, 30.0),
    ]
    assert_same_rows(rephased, expected)


def test_forecasts_seasonal_trend_and_detects_missing_accrual(spark, tmp_path):
    # Month t (1 = January 2023) has amount 10 * t, plus 500 in December. August 2026 is missing.
    rows = [
        entry(
            t,
            f"{2023 + (t - 1) // 12}-{(t - 1) % 12 + 1:02d}-15",
            10 * t + 500 * (t % 12 == 0),
        )
        for t in range(1, 46)
        if t != 44
    ]
    data_dir = write_tables(tmp_path, ledger_entries=rows)
    forecast = JOBS["seasonal_trend_forecast"](spark, data_dir).select(
        "month_num", "predicted"
    )
    assert_same_rows(forecast, [(10, 460.0), (11, 470.0), (12, 980.0)])
    assert_same_rows(
        JOBS["missing_accruals"](spark, data_dir), [("North", "Pay", 8, 430, 400)]
    )
