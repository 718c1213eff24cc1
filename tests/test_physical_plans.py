"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import least, lit

from budgetweave.operators.joins import null_safe_join
from budgetweave.plans.catalog import JOBS


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_final_plan(df) -> str:
    df.collect()
    return _get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def full_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name", ["reconcile", "pivot_report", "unit_variance", "kpi_history"]
)
def test_ledger_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name
):
    plan = _get_final_plan(JOBS[name](spark, sample_dir))
    (ledger_scan,) = re.findall(r"FileScan.*ledger_entries.*", plan)
    (expense_plan_scan,) = re.findall(r"FileScan.*plan_expense.*", plan)
    assert (
        "GreaterThanOrEqual(posting_date,2026-01-01)" in ledger_scan
        and "In(level1" in ledger_scan
    )
    assert "memo" not in ledger_scan
    assert (
        "EqualTo(snapshot_name" in expense_plan_scan
        and "initiative" not in expense_plan_scan
    )


@pytest.mark.parametrize("name", ["display_report", "year_end_outlook"])
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop", _get_physical_plan(JOBS[name](spark, sample_dir))
    )


def test_mapping_is_broadcast_only_below_threshold(spark, sample_dir, configure):
    assert "BroadcastHashJoin" in _get_physical_plan(
        JOBS["map_plan"](spark, sample_dir)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in _get_physical_plan(JOBS["map_plan"](spark, sample_dir))


@pytest.mark.parametrize("name", ["drill_through", "top_overruns"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", _get_physical_plan(JOBS[name](spark, sample_dir))
    )


def test_filter_does_not_duplicate_csv_parsing(spark, sample_dir):
    plan = _get_physical_plan(JOBS["forecast_accuracy"](spark, sample_dir))
    assert plan.count("regexp_extract_all(") == len(["header", "line"])


def test_join_with_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 6).withColumn("unit", least("id", lit(5_000)))
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("unit").count(), ["unit"], "left"
    )
    assert "skew=true" in _get_final_plan(joined_df.groupBy("unit").sum("id", "count"))
