"""Input data profiling: exact column statistics and approximate ledger summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from budgetweave.functions.text import normalize_key
from budgetweave.operators.ledger import filter_booked, with_period
from budgetweave.operators.quantiles import compute_quantiles
from budgetweave.sources.workspace import materialize, task_count

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
_SKETCH_BITS = 14
_VALUES_PER_TASK = 2**19
# Number of values sampled to detect frequent ones. The sample does not affect any count.
_PROBED_VALUES = 2**17


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus distinct normalised strings.

    Values are partitioned by normalised key into tasks of bounded size, so all variants of a key
    are co-located. Frequent values would skew a partition, so values found in a small sample are
    shuffled only once. All other values are shuffled as is, so sampling does not affect the counts.
    """
    spark, col_names = df.sparkSession, df.columns
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(df[name]) for name in col_names)
    ).first()
    sample = df.sample(
        fraction=_PROBED_VALUES / max(sum(non_null_counts), _PROBED_VALUES), seed=0
    )
    sampled_values = materialize(_unpivot_values(sample).distinct())
    remaining_values = _unpivot_values(df).join(
        broadcast(sampled_values), sampled_values.columns, "left_anti"
    )

    string_positions = [
        i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "string"
    ]
    is_string = col("position").isin(string_positions)
    value = col("value")
    key = when(is_string, normalize_key(value)).otherwise(value).alias("key")
    distinct_counts = (
        sampled_values.unionByName(remaining_values)
        .select("position", key, when(is_string, value).alias("spelling"))
        .repartition(
            task_count(spark, sum(non_null_counts), _VALUES_PER_TASK), "position", "key"
        )
        .distinct()
        .groupBy("position", "key")
        .count()
        .groupBy("position")
        .agg(F.sum("count").alias("distinct_count"), F.count("*").alias("keys"))
    )
    columns = spark.range(1).select(
        posexplode(lit(col_names)).alias("position", "column_name")
    )
    null_count = lit([row_count - count for count in non_null_counts])[col("position")]
    return columns.join(distinct_counts, "position", "left").select(
        "column_name",
        lit(row_count).cast("long").alias("row_count"),
        null_count.cast("long").alias("null_count"),
        zeroifnull("distinct_count").alias("distinct_count"),
        when(is_string, zeroifnull("keys")).alias("normalised_count"),
    )


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null ``value``, cast to string, with its column ``position``."""
    string_values = array(*(df[name].cast("string") for name in df.columns))
    return df.select(posexplode(string_values).alias("position", "value")).dropna()


def estimate_amount_quantiles(
    ledger: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of amounts per account and year, within ``rank_error``.

    Uses iterative histogram refinement, so no account is sorted and each result is a posted amount.
    """
    amounts = with_period(filter_booked(ledger)).select(
        struct("level4", "year_num").alias("key"), "amount"
    )
    quantiles = compute_quantiles(
        amounts, "key", col("amount"), list(PERCENTILES.values()), rank_error
    )
    percentile_cols = [
        F.max(when(col("percent") == percent, col("quantile"))).alias(name)
        for name, percent in PERCENTILES.items()
    ]
    pivoted = quantiles.groupBy("key", col("size").alias("row_count")).agg(
        *percentile_cols
    )
    return pivoted.select("key.*", "row_count", *PERCENTILES)


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """Build row counts and mergeable entry and unit HLL sketches per account group and month."""
    # Hash the units because the sketch would skip empty strings.
    unit_hash = when(col("org_unit").isNotNull(), xxhash64("org_unit"))
    return (
        with_period(ledger.filter(col("posting_date").isNotNull()))
        .groupBy("level3", "year_num", "month_num")
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg("entry_id", _SKETCH_BITS).alias("entry_sketch"),
            hll_sketch_agg(unit_hash, _SKETCH_BITS).alias("unit_sketch"),
        )
    )


def merge_activity_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches into distinct-count estimates, grouped by the ``by`` columns.

    Accepts any subset of the rows from :func:`monthly_activity`.
    """
    return sketches.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("entry_sketch")).alias("entry_count"),
        hll_sketch_estimate(hll_union_agg("unit_sketch")).alias("unit_count"),
    )


def find_busiest_accounts(ledger: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find heavy hitters: unit-account pairs with at least ``1 / inverse_support`` of the rows.

    Counting every pair would shuffle about one row per distinct pair, so the first pass counts a
    fixed number of hash buckets instead. A frequent pair must be in a frequent bucket, of which
    there are at most ``inverse_support``. The second pass computes exact counts for just the pairs
    in those buckets.
    """
    keys = ["org_unit", "level4"]
    pairs = ledger.filter(col("org_unit").isNotNull() & col("level4").isNotNull())
    pairs = pairs.select(
        *keys, pmod(xxhash64(*keys), lit(64 * inverse_support)).alias("bucket")
    )
    bucket_counts = materialize(pairs.groupBy("bucket").count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") * inverse_support >= total_rows
    candidates = pairs.join(
        broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    return (
        candidates.groupBy(*keys)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
