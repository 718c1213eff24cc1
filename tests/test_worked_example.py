"""Tests for a small, hand-calculated report that covers every branch of the business rules."""

from decimal import Decimal

import pytest

from budgetweave import Chart, Scope
from budgetweave.plans.report import jobs
from budgetweave.plans.stages import jobs as stages
from tests.comparing import assert_same_rows
from tests.tables import entry, forecast_row, mapping_row, plan_row, write_tables

SCOPE = Scope(snapshot="S1", month_end=3)
LEVY = "CONTRIBUIÇÃO SOCIAL DO NACIONAL(CSN)"
RELABELLED_LEVY = "CONTRIBUIÇÃO SOCIAL DO NACIONAL (CSN)"

LEDGER = [
    ("2026-01-10", "RECEITAS", "Sales", "Online", 600),
    ("2026-01-20", "RECEITAS", "Sales", "Store", 300),
    ("2026-01-15", "RECEITAS EXCLUSIVAS DO ORÇAMENTO", "Grants", LEVY.lower(), 40),
    ("2026-01-05", "DESPESAS", "Staff", "Pay", 500),
    ("2026-01-06", "DESPESAS EXCLUSIVAS DO ORÇAMENTO", "Staff", "Tax", 200),
    ("2026-02-05", "DESPESAS", "Staff", "Pay", 450),
    ("2026-02-07", "DESPESAS", "Travel", "Air", 80),
    ("2026-02-08", "DESPESAS", "Travel", "Air", -80),
    ("2026-03-01", "DESPESAS", "Travel", "Air", -30),
    ("2026-03-02", "DESPESAS", None, "Misc", 7),
    ("2026-04-01", "DESPESAS", "Staff", "Pay", 999),
    ("2025-01-31", "DESPESAS", "Staff", "Pay", 999),
    ("2026-01-01", "ATIVO", "Cash", "Bank", 999),
]
PLAN = [
    ("S1", 2026, "1", " salaries ", 400),
    ("S1", 2026, "1", "Benefits", 100),
    ("S1", 2026, "2", "Salaries", 420),
    ("S1", 2026, "2", "Trips", 60),
    ("S1", 2026, "1", "Products", 1000),
    ("S1", 2026, "1", "Levy", 50),
    ("S1", 2026, "1", "Unmapped", 999),
    ("S1", 2026, "1", "Carry-over", 999),
    ("S0", 2026, "1", "Salaries", 999),
    ("S1", 2025, "1", "Salaries", 999),
]
MAPPING = [
    ("Salaries", "Staff", "Despesa"),
    ("Benefits", "Staff", "Despesa"),
    ("Trips", "Travel", "Despesa"),
    ("Products", "Sales", "Receita"),
    ("Levy", LEVY, "Receita"),
    ("Carry-over", "", "Receita"),
]
EXPENSE_FORECAST = [
    ("staff", "JAN", 650),
    ("Staff", "fev", -1),
    ("Travel", "mar", 0),
    ("Rent", "mar", 1250),
    ("Staff", "feb", 999),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        ledger_entries=[
            entry(
                entry_id,
                posting_date,
                amount,
                level1=level1,
                level3=level3,
                level4=level4,
            )
            for entry_id, (posting_date, level1, level3, level4, amount) in enumerate(
                LEDGER
            )
        ],
        plan_expense=[
            plan_row(nature, month, amount, snapshot_name=snapshot, year_num=year)
            for snapshot, year, month, nature, amount in PLAN
        ],
        nature_map=[mapping_row(*row) for row in MAPPING],
        forecast_expense=[forecast_row(*row) for row in EXPENSE_FORECAST],
        forecast_revenue=[forecast_row("Sales", "jan", 500)],
    )


def test_reconcile_returns_expected_rows_in_order(spark, example):
    expected = [
        ("despesa", "STAFF", 1, 500, 700, 650, 700),
        ("despesa", "STAFF", 2, 420, 450, -1, 420),
        ("despesa", "TRAVEL", 2, 60, 0, 0, 60),
        ("despesa", "RENT", 3, 0, 0, 1250, 1250),
        ("despesa", "TRAVEL", 3, 0, -30, 0, -30),
        ("despesa", None, 3, 0, 7, 0, 7),
        ("receita", RELABELLED_LEVY, 1, 0, 40, 0, 40),
        ("receita", LEVY, 1, 50, 0, 0, 50),
        ("receita", "SALES", 1, 1000, 600, 500, 600),
        ("receita", "SALES", 1, 1000, 300, 500, 500),
    ]
    reconciled = jobs.reconcile(spark, example, SCOPE)
    assert_same_rows(reconciled, expected)
    assert [row[:3] for row in reconciled.collect()] == [row[:3] for row in expected]


def test_null_months_sort_last_before_cutoff_is_applied(spark, example):
    rows = stages.sorted_final_values(spark, example, SCOPE).collect()
    assert [row.month_num for row in rows if row.flow == "despesa"] == [
        1,
        2,
        2,
        3,
        3,
        3,
        4,
        None,
    ]


def test_actuals_sort_null_group_first(spark, example):
    keys = [row[:2] for row in jobs.expense_actuals(spark, example, SCOPE).collect()]
    assert keys == [
        (None, 3),
        *[("STAFF", m) for m in (1, 2, 4)],
        ("TRAVEL", 2),
        ("TRAVEL", 3),
    ]


def test_summary_subtracts_final_values(spark, example):
    summary = jobs.monthly_summary(spark, example, SCOPE).drop("group_name")
    expected = [
        (1, 1550, 240, 350, 490),
        (2, -480, -450, 1, -480),
        (3, 0, 23, -1250, -1227),
    ]
    assert_same_rows(summary, expected)


def test_expense_table_excludes_null_group(spark, example):
    table = (
        jobs.pivot_report(spark, example, SCOPE)
        .filter("section = 'despesa'")
        .drop("section")
    )
    assert table.columns[2:6] == ["jan_exec", "jan_plan", "jan_prev", "fev_exec"]
    expected = [
        (1, "RENT", 0, 0, 0, 0, 0, 0, 0, 0, 1250, 1250, False),
        (2, "STAFF", 700, 500, 650, 450, 420, -1, 0, 0, 0, 1120, False),
        (3, "TRAVEL", 0, 0, 0, 0, 60, 0, -30, 0, 0, 30, False),
        (4, "TOTAL GERAL", 700, 500, 650, 450, 480, -1, -30, 0, 1250, 2400, True),
    ]
    assert_same_rows(table, expected)


def test_kpis_include_null_group(spark, example):
    display_values = ("R$ 1.190,00", "R$ 2.407,00", "R$ -1.217,00", "negative", "Mar")
    assert_same_rows(
        jobs.budget_kpis(spark, example, SCOPE), [(1190, 2407, -1217, *display_values)]
    )


def test_reconcile_collapsed_counts_multi_account_group_once(spark, example):
    sales = jobs.reconcile_collapsed(spark, example, SCOPE).filter(
        "group_name = 'SALES'"
    )
    assert_same_rows(sales, [("receita", "SALES", 1, 1000, 900, 500, 900)])


def test_custom_chart_overrides_classes_and_labels(spark, example):
    chart = Chart(revenue_classes=("ATIVO",), revenue_labels={"bank": "Treasury"})
    actuals = jobs.revenue_actuals(spark, example, Scope(chart=chart))
    assert_same_rows(actuals, [("TREASURY", 1, Decimal(999))])


def test_scope_filters_by_year_and_snapshot(spark, example):
    assert_same_rows(
        jobs.expense_actuals(spark, example, Scope(year=2025)), [("STAFF", 1, 999)]
    )
    planned = jobs.map_plan(spark, example, Scope(snapshot="S0"))
    assert_same_rows(planned, [("Staff", "Despesa", 1, 999)])


@pytest.mark.parametrize("month_end", [0, 13, 1.5, "3", True])
def test_invalid_month_end_raises(month_end):
    with pytest.raises(ValueError, match="month_end"):
        Scope(month_end=month_end)
