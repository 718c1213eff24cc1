"""Join and union helpers that treat null as a regular key value."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from budgetweave.functions.money import sum_or_zero


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result.

    No broadcast hint is set: Spark broadcasts a side if it is small enough and shuffles both
    otherwise. Null-safe keys give each side its own shuffle even right after an aggregation, which
    is the plan shape adaptive query execution (AQE) needs to split a skewed key across tasks. AQE
    can split either side of an inner join, and the left side of a left, semi or anti join.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def sum_sources_by_key(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Sum each source's ``amount`` by key into a column named after the source, defaulting to 0.

    Equivalent to aggregating each source and full outer joining the results, but needs only one
    shuffle. Map-side partial aggregation makes that shuffle insensitive to key skew.
    """
    unioned = union_by_name(
        *(df.select(*keys, col("amount").alias(name)) for name, df in sources.items())
    )
    return unioned.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in sources)
    )
