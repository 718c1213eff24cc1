"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
from pathlib import Path
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, when

from budgetweave.models import anomalies
from budgetweave.plans.definitions import build_definition_sql
from budgetweave.plans.learning import jobs
from budgetweave.plans.units.jobs import explain_variance
from budgetweave.schemas import TABLE_SCHEMAS
from budgetweave.sources.csv_files import read_forecast_csv
from budgetweave.sources.store import TableStore
from tests.comparing import assert_same_rows, connect, fetch_sql_rows
from tests.costs import measured, measure_ledger_shuffle_bytes, write_ledger
from tests.tables import entry, mapping_row, plan_row, write_tables


def _get_monthly_unit_series(data_dir, measure):
    """Return the twelve monthly values of a measure, keyed by (unit, group)."""
    query = f"""
        SELECT (org_unit, group_name), list({measure}::DOUBLE ORDER BY month_num)
        FROM ({build_definition_sql("unit_variance")}) GROUP BY ALL
    """
    return dict(fetch_sql_rows(query, data_dir))


def _with_ledger_changes(data_dir, output_dir: Path, replace_sql: str) -> str:
    """Copy the tables with the given ledger columns replaced and return the output path."""
    with connect(data_dir) as connection:
        for name in TABLE_SCHEMAS:
            columns = f"* REPLACE ({replace_sql})" if name == "ledger_entries" else "*"
            relation = connection.sql(f"SELECT {columns} FROM {name}")
            relation.write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def other_future(sample_dir, tmp_path_factory):
    replace_sql = "if(posting_date >= '2026-07-01', -3 * amount, amount)::DECIMAL(19, 4) AS amount"
    return _with_ledger_changes(
        sample_dir, tmp_path_factory.mktemp("future"), replace_sql
    )


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, sample_dir, other_future, tmp_path
):
    rows = jobs.learned_expense_forecast(
        spark, sample_dir, output=str(tmp_path)
    ).collect()
    actuals = _get_monthly_unit_series(sample_dir, "actual")
    expected_keys_sql = f"""
        SELECT DISTINCT org_unit, group_name, unnest(range(7, 13))
        FROM ({build_definition_sql("ledger_load")})
        WHERE flow = 'despesa' AND year_num = 2026 AND month_num <= 6
          AND org_unit IS NOT NULL AND group_name IS NOT NULL
    """
    assert sorted(row[:3] for row in rows) == sorted(
        fetch_sql_rows(expected_keys_sql, sample_dir)
    )
    assert all(
        float(r.actual) == pytest.approx(actuals[r[:2]][r.month_num - 1]) for r in rows
    )

    holdout_rows = [
        row for row in rows if row.month_num <= 9 and min(actuals[row[:2]][:9]) > 0
    ]
    model_error = median(
        abs(row.predicted / float(row.actual) - 1) for row in holdout_rows
    )
    baseline_error = median(
        abs(mean(actuals[row[:2]][:6]) / float(row.actual) - 1) for row in holdout_rows
    )
    assert model_error < 0.45 * baseline_error

    perturbed_df = jobs.learned_expense_forecast(spark, other_future).drop("actual")
    assert_same_rows(perturbed_df, [(*row[:3], row.predicted) for row in rows])

    export_dirs = TableStore(spark, str(tmp_path)).folders("expense_forecast_csv")
    exported_rows = read_forecast_csv(spark, *export_dirs).collect()
    assert {row.month_name for row in exported_rows} == {
        "jul",
        "ago",
        "set",
        "out",
        "nov",
        "dez",
    }
    assert float(sum(r.amount for r in exported_rows)) == pytest.approx(
        sum(r.predicted for r in rows)
    )


def test_overrun_risk_beats_base_rate_without_data_leakage(
    spark, sample_dir, other_future
):
    rows = jobs.overrun_risk(spark, sample_dir).collect()
    outcomes_sql = f"""
        SELECT org_unit, group_name, actual_ytd > planned_ytd FROM ({build_definition_sql("unit_variance")})
        WHERE month_num = 9 AND planned_ytd > 0
    """
    assert sorted(row[:3] for row in rows) == sorted(
        fetch_sql_rows(outcomes_sql, sample_dir)
    )
    base_rate = mean(row.overran for row in rows)
    assert mean((row.risk - row.overran) ** 2 for row in rows) < 0.35 * base_rate * (
        1 - base_rate
    )

    perturbed_df = jobs.overrun_risk(spark, other_future).drop("overran")
    assert_same_rows(perturbed_df, [(*row[:2], row.risk) for row in rows])


def test_mapping_suggestions_match_nature_lineage(spark, sample_dir):
    lineage_sql = (
        f"SELECT nature, family_group FROM ({build_definition_sql('nature_lineage')})"
    )
    group_by_nature = dict(fetch_sql_rows(lineage_sql, sample_dir))
    suggestions = jobs.mapping_suggestions(spark, sample_dir).collect()
    labeled_rows = [row for row in suggestions if group_by_nature.get(row.nature)]
    assert len(labeled_rows) >= 50
    assert (
        mean(row.suggested_group == group_by_nature[row.nature] for row in labeled_rows)
        > 0.8
    )


def test_posting_suggestions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = jobs.posting_group_suggestions(spark, sample_dir).collect()
    labeled_rows = sorted(
        (row for row in rows if row.booked_group), key=lambda row: row.confidence
    )
    is_correct = [row.suggested_group == row.booked_group for row in labeled_rows]
    assert mean(is_correct) > 0.8
    assert mean(is_correct[: len(is_correct) // 2]) < mean(
        is_correct[len(is_correct) // 2 :]
    )

    mask_exprs = [
        f"if(year(posting_date) = 2026, '?', {c}) AS {c}" for c in ("level3", "level4")
    ]
    masked_dir = _with_ledger_changes(sample_dir, tmp_path, ", ".join(mask_exprs))
    masked_df = jobs.posting_group_suggestions(spark, masked_dir)
    assert_same_rows(
        masked_df.drop("booked_group"), [(row[0], *row[2:]) for row in rows]
    )


def test_posting_suggestions_handle_high_cardinality_units(spark, tmp_path):
    rows = [
        entry(
            2 * n + year_offset,
            f"{2025 + year_offset}-03-01",
            org_unit=f"Unit {n}",
            level3=f"G{n % 5}",
        )
        for n in range(60_000)
        for year_offset in (0, 1)
    ]
    suggestions_df = jobs.posting_group_suggestions(
        spark, write_tables(tmp_path, ledger_entries=rows)
    )
    assert suggestions_df.filter("suggested_group = booked_group").count() == 60_000


def test_posting_suggestions_task_memory_stays_below_full_score_matrix(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entry_count = 200_000
    group_count = 60
    entry_id = col("entry_id")
    posting_date = (
        when(entry_id < group_count, "2025-03-01").otherwise("2026-03-01").cast("date")
    )
    label = (entry_id % group_count).cast("string")
    columns = {
        "posting_date": posting_date,
        "level3": label,
        "org_unit": label,
        "memo": label,
    }
    data_dir = write_ledger(spark, tmp_path, group_count + entry_count, **columns)
    with measured(spark, tmp_path) as metrics:
        correct_count = count_if(col("suggested_group") == col("booked_group"))
        assert (
            jobs.posting_group_suggestions(spark, data_dir)
            .agg(correct_count)
            .first()[0]
            == entry_count
        )
    assert metrics.task_memory < 8 * entry_count * group_count


@pytest.mark.parametrize(
    ("mapping", "expected"), [([], (None, None)), ([mapping_row()], ("STAFF", 1.0))]
)
def test_mapping_suggestions_with_zero_or_one_training_example(
    spark, tmp_path, mapping, expected
):
    plan_rows = [plan_row(" 42"), plan_row("42")]
    data_dir = write_tables(tmp_path, plan_expense=plan_rows, nature_map=mapping)
    assert_same_rows(jobs.mapping_suggestions(spark, data_dir), [("42", 2, *expected)])


def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, sample_dir):
    budgets = _get_monthly_unit_series(sample_dir, "planned")
    eligible_keys = {
        key
        for key, amounts in budgets.items()
        if min(amounts) >= 0 and np.count_nonzero(amounts) >= 6
    }
    rows = jobs.plan_phasing_clusters(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(eligible_keys)

    profiles = np.array(
        [np.divide(budgets[row[:2]], float(row.budget)) for row in rows]
    )
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances**2).sum() < 0.3 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


def test_injected_anomalies_of_each_type_rank_highest(spark, tmp_path):
    rng = Random(2)
    travel_fields = {
        "level3": "Travel",
        "level4": "Air",
        "org_unit": "South",
        "memo": "flight",
    }
    rows = [entry(n, amount=rng.randint(70, 250), memo="wages") for n in range(300)]
    rows += [
        entry(n, amount=rng.randint(70, 250), **travel_fields) for n in range(300, 600)
    ]
    injected_anomalies = {
        "amount": entry(601, amount=15_000, memo="wages"),
        "timing": entry(602, day="2062-01-15", memo="wages"),
        "unit": entry(603, org_unit="South", memo="wages"),
        "account": entry(604, level1="ATIVO", memo="wages"),
        "memo": entry(605, memo="wages " * 2000 + "flight"),
    }
    data_dir = write_tables(
        tmp_path, ledger_entries=[*rows, *rows[:9], *injected_anomalies.values()]
    )
    ranked_rows = (
        jobs.posting_anomaly_scores(spark, data_dir).orderBy("review_rank").collect()
    )
    assert [row.review_rank for row in ranked_rows] == list(range(1, 606))
    top_id_by_facet = {row.main_facet: row.entry_id for row in ranked_rows[:5]}
    assert top_id_by_facet == {
        facet: row["entry_id"] for facet, row in injected_anomalies.items()
    }


def test_anomaly_ranking_avoids_full_ledger_shuffle(spark, tmp_path, many_partitions):
    data_dir = write_ledger(spark, tmp_path, 20_000, loaded_at=col("loaded_at"))
    with measured(spark, tmp_path) as metrics:
        ranks_df = jobs.posting_anomaly_scores(spark, data_dir).select(
            "entry_id", "review_rank"
        )
        assert_same_rows(ranks_df, [(n, n + 1) for n in range(20_000)])
    assert metrics.shuffled_bytes < 0.5 * measure_ledger_shuffle_bytes(spark, tmp_path)


def test_memo_scores_are_consistent_across_broadcast_and_join_paths(
    spark, tmp_path, monkeypatch
):
    rows = [entry(n, memo="wages bonus") for n in range(100)]
    rows += [entry(n, level3="Travel", memo="flight") for n in range(100, 200)]
    rows += [
        entry(200, memo="flight"),
        entry(201, level3=None, memo="wages bonus flight"),
    ]
    data_dir = write_tables(tmp_path, ledger_entries=rows)
    monkeypatch.setattr(anomalies, "_COMMON_WORDINGS", 2)
    anomalies_df = jobs.posting_anomaly_scores(spark, data_dir).filter("memo_score > 0")
    expected = [
        (200, round(math.log(0.05 * 101), 4)),
        (201, round(math.log(0.05 * 202), 4)),
    ]
    assert_same_rows(anomalies_df.select("entry_id", "memo_score"), expected)


@pytest.fixture(scope="module")
def caught_by_facet(spark, sample_dir, tmp_path_factory):
    """Corrupt selected entries in one facet each and return recall in the top 5% by facet."""
    revenue_memos_sql = """
        SELECT list(memo ORDER BY md5(memo)) FROM ledger_entries
        WHERE level1 = 'RECEITAS' AND memo IS NOT NULL
    """
    corruptions = {
        "amount": ("amount", "(amount * 100)::DECIMAL(19, 4)"),
        "timing": ("posting_date", "posting_date - 400"),
        "account": ("level1", "'PASSIVO'"),
        "memo": ("memo", f"({revenue_memos_sql})[entry_id // 500 % 200 + 1]"),
        "stray account": ("level4", "'Stray ' || entry_id"),
        "unit": ("org_unit", "'Stray ' || entry_id"),
    }
    replace_sql = ", ".join(
        f"if(entry_id % 500 = {index} AND level1 = 'DESPESAS', {corrupt_expr}, {column}) AS {column}"
        for index, (column, corrupt_expr) in enumerate(corruptions.values())
    )
    corrupted_dir = _with_ledger_changes(
        sample_dir, tmp_path_factory.mktemp("mistakes"), replace_sql
    )
    ranked_df = jobs.posting_anomaly_scores(spark, corrupted_dir)
    ranks = dict(ranked_df.select("entry_id", "review_rank").collect())
    expense_ids_sql = (
        "SELECT DISTINCT entry_id FROM ledger_entries WHERE level1 = 'DESPESAS'"
    )
    expense_ids = [
        entry_id for (entry_id,) in fetch_sql_rows(expense_ids_sql, sample_dir)
    ]
    return {
        facet: mean(
            ranks[n] <= len(ranks) / 20 for n in expense_ids if n % 500 == index
        )
        for index, facet in enumerate(corruptions)
    }


@pytest.mark.parametrize(
    "facet",
    [
        "amount",
        "timing",
        "account",
        "stray account",
        "unit",
        pytest.param(
            "memo", marks=pytest.mark.xfail(reason="about 6 in 10 foreign memos rise")
        ),
    ],
)
def test_corrupted_sample_entries_rank_in_top_five_percent(caught_by_facet, facet):
    assert caught_by_facet[facet] >= 0.8


def test_variance_is_attributed_to_root_cause_slices(spark, tmp_path):
    parents = {"Head": None, "East": "Head", "West": "Head"}
    parents |= {
        f"{branch} {n}": branch for branch in ("East", "West") for n in range(3)
    }
    unit_groups = [
        (unit, group) for unit in parents for group in ("Staff", "Travel", "Rent")
    ]
    variances = {
        (u, g): 80 for u, g in unit_groups if u.startswith("East") and g == "Travel"
    }
    variances["West 1", "Rent"] = -90
    data_dir = write_tables(
        tmp_path,
        org_units=[
            {"org_unit": unit, "parent_unit": parent}
            for unit, parent in parents.items()
        ],
        nature_map=[mapping_row(group, group) for group in ("Staff", "Travel", "Rent")],
        plan_expense=[plan_row(group, org_unit=unit) for unit, group in unit_groups],
        ledger_entries=[
            entry(1, amount=100 + variances.get((u, g), 0), org_unit=u, level3=g)
            for u, g in unit_groups
        ],
    )
    slices_df = explain_variance(spark, data_dir).select(
        "slice_rank",
        "slice_kind",
        "branch",
        "org_unit",
        "group_name",
        "variance_amount",
    )
    expected = [
        (1, "branch_group", "East", None, "TRAVEL", 320),
        (2, "unit_group", "West", "West 1", "RENT", -90),
        (6, "rest", None, None, None, 0),
    ]
    assert_same_rows(slices_df, expected)


def test_variance_is_attributed_to_small_account_spike_in_open_month(spark, tmp_path):
    actuals_by_month = {
        9: {"Pay": 900, "Overtime": 100},
        10: {"Pay": 900, "Overtime": 700},
    }
    data_dir = write_tables(
        tmp_path,
        nature_map=[mapping_row()],
        plan_expense=[
            plan_row(month=str(month), amount=1000) for month in actuals_by_month
        ],
        ledger_entries=[
            entry(1, f"2026-{month:02d}-05", amount, level4=account)
            for month, accounts in actuals_by_month.items()
            for account, amount in accounts.items()
        ],
    )
    slices_df = explain_variance(spark, data_dir)
    assert_same_rows(
        slices_df.select(
            "month_num", "is_open", "slice_kind", "level4", "variance_amount"
        ),
        [
            (9, False, "rest", None, 0),
            (10, True, "account", "Overtime", 600),
            (10, True, "rest", None, 0),
        ],
    )


def test_slices_sum_to_monthly_planned_and_actual_totals(spark, awkward_dir):
    monthly_totals_df = (
        explain_variance(spark, awkward_dir)
        .groupBy("month_num")
        .sum("planned", "actual")
    )
    totals_sql = f"""
        SELECT month_num, sum(planned), sum(actual) FROM ({build_definition_sql("unit_months")})
        WHERE planned <> 0 OR actual <> 0 GROUP BY ALL
    """
    assert_same_rows(monthly_totals_df, fetch_sql_rows(totals_sql, awkward_dir))


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (jobs.learned_expense_forecast, "predicted"),
        (jobs.overrun_risk, "risk"),
        (jobs.mapping_suggestions, "confidence"),
        (jobs.posting_group_suggestions, "confidence"),
        (jobs.plan_phasing_clusters, "distance"),
        (jobs.posting_anomaly_scores, "score"),
    ],
)
def test_estimates_are_finite_on_edge_case_inputs(
    spark, awkward_dir, empty_dir, job, estimate
):
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert all(math.isfinite(row[estimate]) for row in edge_case_df.collect())
    assert (empty_df.dtypes, empty_df.count()) == (edge_case_df.dtypes, 0)
