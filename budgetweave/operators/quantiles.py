"""Compute quantiles for groups of any size without sorting or shuffling their rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor, lit, log1p, signum

from budgetweave.functions.money import safe_divide
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.sources.workspace import materialize

# The initial log-scale histogram has steps under 2%, so about 4,500 buckets cover all amounts.
_STEPS_PER_LOG_UNIT = 64
_BUCKETS = 8192


def exact_quantile(
    df: DataFrame, key: str, value: Column, percent: int = 50
) -> DataFrame:
    """Return each key's row count (``size``) and exact nearest-rank ``quantile`` at ``percent``."""
    return compute_quantiles(df, key, value, [percent]).drop("percent")


def compute_quantiles(
    df: DataFrame, key: str, value: Column, percents: list[int], rank_error: float = 0
) -> DataFrame:
    """Compute the ``quantile`` for each key and ``percent``, with the key's row count as ``size``.

    Each pass builds a histogram and keeps the buckets containing the target ranks. The next pass
    refines those buckets, until a bucket's minimum is the target value or ranks at most
    ``rank_error * size`` rows below it. This takes up to three scans for all percents, and only the
    histograms, which are bounded in size per key, are shuffled. Keys and values must not be null.
    """
    values = df.select(key, value.alias("value"))
    value = col("value")
    low = col("low")
    high = col("high")
    log_bucket = signum(value) * floor(log1p(F.abs(value)) * _STEPS_PER_LOG_UNIT)
    coarse_histogram = (
        _build_histogram(values, [key], log_bucket)
        .withColumn("size", F.sum("count").over(Window.partitionBy(key)))
        .withColumn("percent", explode(lit(percents)))
        .withColumn("rank", ceil(col("size") * col("percent") / 100))
    )
    ranges = materialize(_find_rank_bucket(coarse_histogram, key))

    is_unresolved = (low < high) & (col("rank") - 1 > rank_error * col("size"))
    while not ranges.filter(is_unresolved).isEmpty():
        candidates = null_safe_join(values, ranges.filter(is_unresolved), [key]).filter(
            value.between(low, high)
        )
        linear_bucket = floor(safe_divide(value - low, high - low) * _BUCKETS)
        fine_histogram = _build_histogram(
            candidates, [key, "percent", "size", "rank"], linear_bucket
        )
        ranges = materialize(
            union_by_name(
                ranges.filter(~is_unresolved), _find_rank_bucket(fine_histogram, key)
            )
        )
    return ranges.select(key, "percent", "size", low.alias("quantile"))


def _build_histogram(values: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_bucket(histogram: DataFrame, key: str) -> DataFrame:
    """Find the bucket containing the value at ``rank``, and make ``rank`` relative to it."""
    running_window = Window.partitionBy(key, "percent").orderBy("bucket")
    preceding_count = F.sum("count").over(running_window) - col("count")
    return (
        histogram.withColumn("rank", col("rank") - preceding_count)
        .filter(col("rank").between(1, col("count")))
        .select(key, "percent", "size", "rank", "low", "high")
    )
