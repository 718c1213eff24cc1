"""Tests that column profiling is exact and limits task memory on high-cardinality data."""

from pyspark.sql.functions import array, col, concat, floor, lit, posexplode, when

from budgetweave.operators.profiles import profile_columns
from tests.comparing import assert_same_rows
from tests.costs import measured


def test_profiling_large_partition_uses_less_task_memory_than_distinct(spark, tmp_path):
    row_count, id_col = 1_000_000, col("id")
    memo_prefix = when(id_col % 2 == 0, "doc ").otherwise(" DOC ")
    df = spark.range(0, row_count, numPartitions=1).select(
        id_col,
        concat(memo_prefix, floor(id_col / 2).cast("string")).alias("memo"),
        when(id_col == 7, "rare").when(id_col % 10 > 0, "").alias("label"),
        lit(None).cast("string").alias("unused"),
    )
    expected = [
        ("id", row_count, 0, row_count, None),
        ("memo", row_count, 0, row_count, row_count // 2),
        ("label", row_count, row_count // 10, 2, 2),
        ("unused", row_count, row_count, 0, 0),
    ]
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(profile_columns(df), expected)
    with measured(spark, tmp_path) as baseline_metrics:
        string_values = array(*(col(name).cast("string") for name in df.columns))
        df.select(posexplode(string_values)).distinct().count()
    assert metrics.task_memory < 0.7 * baseline_metrics.task_memory
