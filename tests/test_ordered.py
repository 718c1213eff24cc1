"""Tests comparing range-partitioned windows and exact medians with plain Python on skewed data."""

from collections import Counter, defaultdict
from decimal import Decimal
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from budgetweave.operators.entry_checks import match_reversals, monetary_unit_sample
from budgetweave.operators.ordered import add_previous_row, with_running_sums
from budgetweave.operators.quantiles import exact_quantile
from tests.comparing import assert_same_rows
from tests.tables import entry, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = Random(3)
ROWS = [
    (_random.choice(["hot", "hot", None, f"cold {n % 200}"]), n, _random.randint(-9, 9))
    for n in range(2000)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "account string, position long, step long")


def test_running_sums_cross_partition_boundaries(rows):
    totals, expected = defaultdict(int), []
    for account, position, step in ROWS:
        totals[account] += step
        expected.append((account, position, step, totals[account]))
    running_sums_df = with_running_sums(
        rows, ["account"], ["position"], {"sum": col("step")}
    )
    assert_same_rows(running_sums_df, expected)


def test_running_sums_without_keys_are_global(rows):
    numbered_df = with_running_sums(rows, [], ["position"], {"number": lit(1)})
    assert_same_rows(numbered_df, [(*row, row[1] + 1) for row in ROWS])


def test_add_previous_row_crosses_partition_boundaries(rows):
    last_positions, expected = {}, []
    for account, position, _ in ROWS:
        expected.append((position, last_positions.get(account)))
        last_positions[account] = position
    lagged_df = add_previous_row(rows, ["account"], ["position"], ["position"])
    assert_same_rows(lagged_df.select("position", "previous.position"), expected)


def test_partitions_are_balanced_despite_key_skew(rows):
    running_sums_df = with_running_sums(
        rows, ["account"], ["position"], {"sum": col("step")}
    )
    partitioned_rows = running_sums_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert max(Counter(row.task for row in partitioned_rows).values()) < len(ROWS) / 5


def test_medians_are_exact_beyond_double_precision(spark):
    rng, step = Random(5), Decimal("0.0001")
    groups = {
        "spread": [rng.randint(-(10**12), 10**12) * step for _ in range(500)],
        "close": [
            10**14 + rng.choice([1, 10**5, 10**10]) * n * step for n in range(400)
        ],
        "ties": [Decimal(rng.choice([-1, 0, 0, 7])) for _ in range(100)],
        "two": [Decimal(1), Decimal(2)],
        "one": [Decimal(-3)],
    }
    values = [(name, value) for name, group in groups.items() for value in group]
    df = spark.createDataFrame(values, "name string, amount decimal(19,4)")
    expected = [(name, len(group), median_low(group)) for name, group in groups.items()]
    assert_same_rows(exact_quantile(df, "name", col("amount")), expected)


def test_reversals_match_in_lifo_order_for_hot_key(spark):
    rng = Random(11)
    amounts = [-50, -50, *(rng.choice([50, -50]) for _ in range(1500))]
    open_entries, expected = [], []
    for entry_id, amount in enumerate(amounts):
        if amount > 0:
            open_entries.append(entry_id)
        else:
            expected.append((entry_id, open_entries.pop() if open_entries else None))
    entries = [
        entry(n, f"{2000 + n}-01-01", amount) for n, amount in enumerate(amounts)
    ]
    matched_df = match_reversals(make_df(spark, "ledger_entries", entries))
    assert_same_rows(matched_df.select("entry_id", "original_entry_id"), expected)


def test_monetary_unit_sample_uses_inclusive_upper_bound(spark):
    amounts = ["49999.9999", "-0.0001", "0.0001", "299999.9999", "0", "99999.9999"]
    entries_df = make_df(
        spark, "ledger_entries", [entry(n, amount=a) for n, a in enumerate(amounts)]
    )
    sample_df = monetary_unit_sample(entries_df).select("entry_id", "hit_count")
    assert_same_rows(sample_df, [(1, 1), (3, 3)])
