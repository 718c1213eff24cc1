"""Tests that deduplication by key stays correct even when the filter is saturated."""

import pytest
from pyspark.sql import functions as F

from budgetweave.operators import sieve
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("words", [1, sieve._WORDS])
def test_combines_duplicate_keys_and_keeps_unique_rows(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    duplicate_keys = [None, -(2**63), 2**63 - 1, *range(0, 1000, 20)]
    values = dict.fromkeys([*range(1000), *duplicate_keys], 1)
    df = spark.createDataFrame(
        [*values.items(), *((key, 2) for key in duplicate_keys)], "id long, n int"
    )

    def aggregate_max(duplicates_df):
        return duplicates_df.groupBy("id").agg(F.max("n").alias("n"))

    combined = sieve.combine_duplicates(df, "id", aggregate_max)
    assert_same_rows(combined, (values | dict.fromkeys(duplicate_keys, 2)).items())
