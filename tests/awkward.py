"""Random test tables sampled from small pools of edge-case values to force all kinds of collisions.

All labels and malformed CSV lines are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from budgetweave.scope import EXPENSE_CLASSES, REVENUE_CLASSES
from tests.tables import forecast_row, mapping_row, money, submitted_file

UNITS = [
    "Hub",
    "Hub",
    "Hub",
    "North",
    "north",
    "Loop A",
    "Below loop",
    "Unlisted",
    "",
    None,
]
BLANKS = [" ", "", None]
GROUPS = [
    "Água",
    "Água",
    "ÁGUA\t",
    "Agua",
    "Staff",
    "staff",
    "TOTAL GERAL",
    'A, "B"',
    *BLANKS,
]
ACCOUNTS = [
    "Pay",
    "Pay",
    "Pay",
    "pay",
    "Contribuição Social do Nacional(CSN)",
    "",
    None,
]
CLASSES = [
    *EXPENSE_CLASSES,
    *EXPENSE_CLASSES,
    *REVENUE_CLASSES,
    "ATIVO",
    "Despesas",
    None,
]
AMOUNTS = [100, 100, 100, -100, -100, 33.3333, 250, 1150, 0, 0.0001, -0.4, 75_000, None]
NATURES = [
    "Wages",
    " wages\xa0",
    "Ação",
    "AÇÃO",
    "Twice",
    "Fees",
    "Loose",
    "Stray",
    *BLANKS,
]
BAD_MONTHS = ["0", "-1", "13", "1.5", "x", "", None]
MONTH_TEXTS = ["1", "1", "01", " 2", "2.0", "3", "9", "10", "12", *BAD_MONTHS]
MONTH_NAMES = [
    "jan",
    "jan",
    "JAN",
    "fev",
    "Mar",
    "set",
    "out",
    "dez",
    " ago",
    "sep",
    "",
    None,
]
YEAR_CAPTIONS = ["2026", "\xa02026\t", "2026.0", "2026.5", "Indefinido", None]
SNAPSHOTS = [
    *["PPA 2026 - 2026/Jan"] * 5,
    "PPA 2026 - 2026/Abr",
    "PPA 2026 - 2026/Jul",
    "Revisão = 2026/Jul",
    "PPA 2025 - 2025/Jan",
    "undated " * 50,
    "",
    None,
]

HIERARCHY = {
    "Hub": None,
    "North": "Hub",
    "north": "North",
    "": "Gone",
    "Loop A": "Loop B",
    "Loop B": "Loop C",
    "Loop C": "Loop A",
    "Below loop": "Loop B",
    "Own parent": "Own parent",
}

MAPPING = [
    ("Wages", "Staff", "Despesa"),
    ("ação ", "Água", "DESPESA"),
    ("Twice", "Staff", "Despesa"),
    ("Twice", "Staff", "Despesa"),
    ("Twice", " Stuff", "Receita"),
    ("Fees", "Águas", "Receita"),
    ("Fees", "Água", "Despesa "),
    ("Loose", "", "Despesa"),
    ("Stray", "Staff", None),
    ("Unused", "Staff", "Despesa"),
    (" ", " ", "Despesa"),
    ("", "TOTAL GERAL", "Despesa"),
    (None, None, None),
]

FORECAST_HEADERS = [
    *["Grupo,Mes,Valor"] * 5,
    '"Grupo",MesNum,Valor,Mes',
    "Grupo,Mes,Valor,Valor",
    "grupo,mes,valor",
    "Grupo;Mes;Valor",
    '"Grupo,Mes,Valor',
]
FORECAST_LINES = [
    "Staff,jan,100",
    "staff ,JAN,-5.5",
    "Staff,jan,",
    "Staff,1,0,dez",
    "Água,out,900.1234",
    '"Água","10","7"',
    '"A, ""B""",fev,1',
    '"",jan,1',
    " ,mar,2",
    "Staff",
    "Staff,013,3",
    "Staff,jan,12,50,",
    "Staff,jan,1.23456",
    "Staff,jan,1e3",
    'Sta"ff,jan,1',
    '"Staff" ,jan,1',
    ",,",
    "\t\xa0",
    "",
]
MAPPING_HEADERS = ["a,b,c", "a,b,c", ",,", '"a,a",b,c', "a,b", "a,b,c,d"]
MAPPING_LINES = [
    "wages,Água,Despesa",
    "Loose,Staff,despesa",
    "Loose,NA,RECEITA",
    '"New, one",Staff,Despesa',
    "Fees,Staff, Receita",
    "Fees,Staff",
    ",Staff,Despesa",
    "Fees,Staff,Despesa,",
    '"Fees,Staff,Despesa',
    " ",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    plan_rows = [_random_plan_row(rng) for _ in range(1500)]
    return {
        "ledger_entries": [_random_ledger_row(rng) for _ in range(1500)],
        "plan_expense": plan_rows + plan_rows[:40],
        "plan_revenue": [_random_plan_row(rng) for _ in range(200)],
        "nature_map": [mapping_row(*row) for row in MAPPING],
        "forecast_expense": [_random_forecast_row(rng) for _ in range(30)],
        "forecast_revenue": [_random_forecast_row(rng) for _ in range(20)],
        "plan_cube": [_random_cube_fact(rng, row) for row in plan_rows],
        "cube_export": [_random_cube_export_row(rng, row) for row in plan_rows[:200]],
        "csv_files": [_random_submitted_file(rng, file_id) for file_id in range(80)],
        "org_units": [
            {"org_unit": unit, "parent_unit": HIERARCHY[unit]} for unit in HIERARCHY
        ],
    }


def _random_ledger_row(rng: Random) -> dict:
    choice = rng.choice
    day = date(
        choice([2023, 2024, 2025, 2026, 2026]),
        rng.randint(1, 12),
        choice([1, 1, 4, 5, 28]),
    )
    loaded_at = datetime(day.year, day.month, 11) + timedelta(
        days=choice([-30, 0, 0, 30, 31, 400]), microseconds=choice([-1, 0, 0, 1])
    )
    return {
        "entry_id": choice([0, rng.randint(-9, 9) << 26, *rng.sample(range(3000), 4)]),
        "posting_date": choice(
            [day] * 20 + [None, date(1900, 1, 1), date(2062, 12, 31)]
        ),
        "level1": choice(CLASSES),
        "level3": choice(GROUPS),
        "level4": choice(ACCOUNTS),
        "amount": money(choice(AMOUNTS)),
        "org_unit": choice(UNITS),
        "memo": choice(["pay", "pay", 'two\nlines, "quoted"', "", None]),
        "loaded_at": loaded_at,
    }


def _random_plan_row(rng: Random) -> dict:
    choice = rng.choice
    nature = choice(NATURES)
    return {
        "snapshot_name": choice(SNAPSHOTS),
        "org_unit": choice(UNITS),
        "initiative": choice(["Grow", None]),
        "action_name": choice(["Build", "Audit", "Évaluer", "", None]),
        "nature_code": choice([str(len(nature or ""))] * 5 + [None]),
        "nature": nature,
        "year_num": choice([2026] * 8 + [2025, 0, None]),
        "month_text": choice(MONTH_TEXTS),
        "amount": money(choice(AMOUNTS)),
    }


def _random_forecast_row(rng: Random) -> dict:
    return forecast_row(
        rng.choice(GROUPS), rng.choice(MONTH_NAMES), rng.choice(AMOUNTS)
    )


def _random_cube_fact(rng: Random, plan_row: dict) -> dict:
    return {
        **plan_row,
        "entity_code": rng.choice([26, 26, 26, 7, None]),
        "year_month": rng.choice([201912, 202001, 202601, 202612, 202701, None]),
        "month_num": rng.choice([1, 2, None]),
    }


def _random_cube_export_row(rng: Random, plan_row: dict) -> dict:
    return {
        "snapshot_caption": plan_row["snapshot_name"],
        "unit_caption": plan_row["org_unit"],
        "nature_caption": plan_row["nature"],
        "year_caption": rng.choice(YEAR_CAPTIONS),
        "month_caption": plan_row["month_text"],
        "adjusted_value": plan_row["amount"],
    }


def _random_submitted_file(rng: Random, file_id: int) -> dict:
    choice = rng.choice
    kind = choice(["despesa", "despesa", "receita", "de_para", "Despesa"])
    is_mapping = kind == "de_para"
    header = choice(MAPPING_HEADERS if is_mapping else FORECAST_HEADERS)
    records = rng.choices(
        MAPPING_LINES if is_mapping else FORECAST_LINES, k=choice([0, 5, 12])
    )
    text = choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", " \n"])
    text += choice(["\n", "\r\n"]).join([header, *records])
    saved_at = choice(["2025-12-31", "2026-03-01", "2026-03-01", "2026-10-05"])
    return submitted_file(
        file_id, choice([text] * 15 + [""]), kind, saved_at, choice(UNITS)
    )
