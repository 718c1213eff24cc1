"""Tests that jobs respect their scope and options, with no hardcoded year, snapshot or month."""

import re

import pytest

from budgetweave import Scope
from budgetweave.plans.catalog import JOBS
from budgetweave.plans.definitions import build_definition_sql
from tests.comparing import assert_matches_sql

PRIOR_YEAR_SCOPE = Scope(year=2025, snapshot="PPA 2025 - 2025/Jan")


def _shift_to_prior_year(query: str) -> str:
    return re.sub(r"\b202\d", lambda year_match: str(int(year_match[0]) - 1), query)


@pytest.mark.parametrize(
    "name", ["top_overruns", "year_end_outlook", "missing_accruals"]
)
def test_job_respects_last_closed_month(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir, Scope(last_closed_month=4))
    assert_matches_sql(
        result_df, re.sub(r" 9\b", " 4", build_definition_sql(name)), sample_dir
    )


def test_snapshot_diff_compares_non_default_snapshots(spark, sample_dir):
    july_snapshot = "PPA 2025 - 2025/Jul"
    diff_df = JOBS["snapshot_diff"](
        spark, sample_dir, PRIOR_YEAR_SCOPE, new_snapshot=july_snapshot
    )
    assert_matches_sql(
        diff_df, _shift_to_prior_year(build_definition_sql("snapshot_diff")), sample_dir
    )
