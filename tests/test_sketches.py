"""Tests comparing sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from budgetweave.operators.profiles import PERCENTILES, merge_activity_sketches
from budgetweave.plans.ledger import jobs
from budgetweave.sources.store import TableStore
from tests.comparing import fetch_sql_rows
from tests.tables import entry, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quantiles_are_close(spark, data_dir):
    statement = """
        SELECT (level4, year(posting_date)), list(amount ORDER BY amount) FROM ledger_entries
        WHERE posting_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
    """
    exact = dict(fetch_sql_rows(statement, data_dir))
    rows = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        amounts = exact[row[:2]]
        assert row.row_count == len(amounts)
        for name, percent in PERCENTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (percent + 0.5) * len(amounts) / 100
            )
            assert (
                bisect_right(amounts, row[name]) >= (percent - 0.5) * len(amounts) / 100
            )


def test_quantiles_are_posted_amounts_within_rank_tolerance(spark, data_dir):
    _assert_quantiles_are_close(spark, data_dir)


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    rows = [entry(n, amount=f"987654321098765.{n:04d}") for n in range(1, 50)]
    _assert_quantiles_are_close(spark, write_tables(tmp_path, ledger_entries=rows))


def test_activity_estimates_are_close_for_months_years_and_ranges(
    spark, data_dir, tmp_path
):
    counts_sql = "[count(*), count(DISTINCT entry_id), count(DISTINCT org_unit)]"
    statement = f"""
        SELECT (level3, y, m), {counts_sql}
        FROM (SELECT *, year(posting_date) AS y, month(posting_date) AS m FROM ledger_entries)
        WHERE y IS NOT NULL GROUP BY level3, y, ROLLUP (m)
    """
    exact = dict(fetch_sql_rows(statement, data_dir))
    rows = jobs.approx_activity_counts(spark, data_dir, str(tmp_path)).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        key: n for key, (n, *_) in exact.items()
    }
    estimates = [
        pair for row in rows for pair in zip(row[4:], exact[row[:3]][1:], strict=True)
    ]
    errors = [(abs(estimate - expected), expected) for estimate, expected in estimates]
    assert mean(error <= max(1, 0.05 * expected) for error, expected in errors) >= 0.99
    assert all(error <= max(3, 0.15 * expected) for error, expected in errors)

    sketches = TableStore(spark, str(tmp_path)).read("monthly_activity")
    merged = merge_activity_sketches(
        sketches.filter("year_num * 100 + month_num BETWEEN 202511 AND 202602"), []
    )
    date_filter = "posting_date BETWEEN '2025-11-01' AND '2026-02-28'"
    [(expected,)] = fetch_sql_rows(
        f"SELECT {counts_sql} FROM ledger_entries WHERE {date_filter}", data_dir
    )
    assert list(merged.first()) == pytest.approx(expected, rel=0.03)
