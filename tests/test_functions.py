"""Edge-case tests for column expressions."""

import csv
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform

from budgetweave.functions.csv_text import field_value, split_fields
from budgetweave.functions.display import format_compact, format_currency, result_sign
from budgetweave.functions.months import (
    first_day_of_month,
    month_from_name,
    month_label,
    snapshot_month,
)
from budgetweave.functions.text import (
    normalize_key,
    whole_number,
    strip_accents,
    extract_words,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dictionary key to its value."""

    def assert_outputs(column_fn, expected, arrow_type=None):
        input_df = spark.createDataFrame(
            pa.table({"value": pa.array(list(expected), arrow_type)})
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_normalize_key_only_uppercases_and_trims(check):
    padded = "\N{NO-BREAK SPACE}\t ação\N{IDEOGRAPHIC SPACE}\n"
    check(
        normalize_key, {padded: "AÇÃO", "a  b": "A  B", " ": "", "ß": "SS", None: None}
    )


def test_whole_number_parses_integers_or_returns_null(check):
    valid_cases = {"1": 1, "01": 1, " 1": 1, "1.0": 1, "+13\t": 13, "-2.": -2, "0": 0}
    check(
        whole_number,
        valid_cases | dict.fromkeys(["1.5", "x", "", "1 2", "NaN", "9" * 12, None]),
    )


def test_month_from_name_ignores_case_but_not_padding(check):
    check(
        month_from_name,
        {"fev": 2, "DEZ": 12, "feb": None, " jan": None, "": None, None: None},
    )


def test_month_labels(check):
    check(
        month_label,
        {1: "JAN", 12: "DEZ", 0: None, -1: None, 13: None, None: None},
        pa.int32(),
    )


def test_snapshot_months(check):
    invalid_cases = dict.fromkeys(
        ["2026/jan", "2026/Jan\n", "26/Jan", "2026/Janeiro", None]
    )
    check(snapshot_month, {"PPA 2026 - 2026/Abr": 2026 * 12 + 3} | invalid_cases)


def test_first_day_of_month_rolls_over_year_boundaries():
    dates = [str(first_day_of_month(2026, month)) for month in (-5, 0, 12, 13)]
    assert dates == ["2025-07-01", "2025-12-01", "2026-12-01", "2027-01-01"]


def test_tokenization_is_consistent_across_unicode_forms(check):
    decomposed = "Ac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o"
    expected = {
        "AÇÃO nº 12, já": ["acao", "nº", "ja"],
        decomposed: ["acao"],
        "12": [],
        None: [],
    }
    check(lambda text: extract_words(strip_accents(text)), expected)


def test_format_compact_abbreviates_amounts(check):
    expected = {
        "0": "-",
        "0.4": "0",
        "-0.4": "-0",
        "2.5": "2",
        "999.5": "1000",
        "1050": "1,1k",
        "1150": "1,1k",
        "1250": "1,2k",
        "999950": "1000,0k",
        "1000000": "1,0M",
        "-27460055": "-27,5M",
        "2500000000": "2500,0M",
    }
    decimal_cases = {Decimal(amount): text for amount, text in expected.items()}
    check(format_compact, decimal_cases | {None: "-"}, pa.decimal128(38, 4))


def test_format_compact_rounds_ties_like_python_floats(check):
    thousands = {
        Decimal(n): f"{n / 1e3:.1f}k".replace(".", ",") for n in range(1050, 10**6, 100)
    }
    halves = {Decimal(n) / 2: f"{n / 2:.0f}" for n in range(-1999, 2000, 2)}
    check(format_compact, thousands | halves, pa.decimal128(38, 4))


def test_format_currency_rounds_ties_like_python_floats(check):
    rng = Random(1)
    large_cents = [rng.randrange(10 ** rng.randint(3, 15)) for _ in range(5000)]
    cents = [*range(-500, 500), *large_cents]
    amounts = [(Decimal(cent) + Decimal("0.5")) / 100 for cent in cents] + [Decimal(0)]
    pt_br_separators = str.maketrans(",.", ".,")
    expected = {
        amount: f"R$ {float(amount):,.2f}".translate(pt_br_separators)
        for amount in amounts
    }
    check(format_currency, expected, pa.decimal128(38, 4))


def test_result_sign_treats_zero_as_positive(check):
    check(result_sign, {0.0: "positive", -0.01: "negative", None: None})


def test_field_parsing_matches_csv_module(check):
    long_line = '"' + 'x""' * 50_000 + '",' + "," * 20_000
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '""," x "',
        '"""",""""""',
        "é,📎",
        long_line,
    ]
    expected = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
    # These lines are intentionally malformed.
    malformed_cases = dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a"",b'])
    check(
        lambda line: transform(split_fields(line), field_value),
        expected | malformed_cases,
    )
