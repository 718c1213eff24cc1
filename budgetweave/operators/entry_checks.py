"""Entry-level checks: duplicates, reversals, outliers and audit sampling.

The ledger may be heavily skewed towards one account or match key. All ordering therefore goes
through :mod:`budgetweave.operators.ordered`, and no check does a pairwise self-join within a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    datediff,
    lit,
    when,
    xxhash64,
)

from budgetweave.functions.money import cast_to_total_type
from budgetweave.operators.joins import null_safe_join
from budgetweave.operators.ledger import get_latest_entries
from budgetweave.operators.ordered import add_previous_row, with_running_sums
from budgetweave.operators.quantiles import exact_quantile
from budgetweave.sources.workspace import materialize

_ACCOUNT_KEY = ("org_unit", "level4")
_ENTRY_COLUMNS = ("entry_id", "posting_date")


def _find_candidates(deliveries: DataFrame, group_predicate: Column) -> DataFrame:
    """Prefilter to the complete current entries that could match, usually a small subset.

    Entries match on unit, account and absolute amount. ``group_predicate`` is an aggregate over all
    their deliveries, grouped by a hash of that key to keep shuffled rows small. Superseded
    deliveries and hash collisions can only add false positives.
    """
    key_hash = xxhash64(*_ACCOUNT_KEY, F.abs("amount")).alias("likeness")
    groups = deliveries.groupBy(key_hash).agg(group_predicate.alias("is_of_interest"))
    candidate_hashes = materialize(groups.filter("is_of_interest").select("likeness"))
    entries = get_latest_entries(deliveries.drop("memo")).select(
        *_ENTRY_COLUMNS, *_ACCOUNT_KEY, "amount"
    )
    valid_entries = entries.dropna().filter(col("amount") != 0).select("*", key_hash)
    return null_safe_join(
        valid_entries, candidate_hashes, ["likeness"], "left_semi"
    ).drop("likeness")


def _days_since_previous() -> Column:
    return datediff("posting_date", "previous.posting_date")


def find_likely_duplicates(deliveries: DataFrame, within_days: int = 3) -> DataFrame:
    """Return current entries posted soon after another with the same unit, account and amount."""
    entries = _find_candidates(deliveries, count("*") > 1)
    with_previous = add_previous_row(
        entries, [*_ACCOUNT_KEY, "amount"], ["posting_date", "entry_id"], _ENTRY_COLUMNS
    )
    return with_previous.filter(_days_since_previous() <= within_days).select(
        "entry_id",
        col("previous.entry_id").alias("previous_entry_id"),
        *_ACCOUNT_KEY,
        "posting_date",
        "amount",
        _days_since_previous().alias("days_apart"),
    )


def match_reversals(deliveries: DataFrame) -> DataFrame:
    """Match each current negative entry to the latest open positive one with the same key, if any.

    This is bracket matching. A running sum adds 1 for a positive entry and -1 for a negative one.
    An entry's nesting level is the larger of the sums before and after it. Entries on one level
    alternate in sign, so a negative entry reverses the previous entry on its level, or is unmatched
    if there is none.
    """
    match_keys = [*_ACCOUNT_KEY, "magnitude"]
    order_by = ["posting_date", "is_negative", "entry_id"]
    is_negative = col("is_negative")
    candidates = _find_candidates(deliveries, bool_or(col("amount") < 0)).withColumns(
        {"magnitude": F.abs("amount"), "is_negative": col("amount") < 0}
    )
    with_height = with_running_sums(
        candidates, match_keys, order_by, {"height": when(is_negative, -1).otherwise(1)}
    )
    with_level = with_height.withColumn(
        "level", col("height") + is_negative.cast("int")
    )
    return (
        add_previous_row(with_level, [*match_keys, "level"], order_by, _ENTRY_COLUMNS)
        .filter(is_negative)
        .select(
            "entry_id",
            *_ACCOUNT_KEY,
            "posting_date",
            "amount",
            col("previous.entry_id").alias("original_entry_id"),
            _days_since_previous().alias("days_open"),
        )
    )


def find_outliers(
    ledger: DataFrame, min_rows: int = 30, mad_threshold: int = 20
) -> DataFrame:
    """Return rows over ``mad_threshold`` median absolute deviations from their account's median."""
    is_valid = col("level4").isNotNull() & col("amount").isNotNull()
    valid_rows = ledger.filter(is_valid).select("entry_id", "level4", "amount")
    median_stats = exact_quantile(valid_rows, "level4", col("amount")).filter(
        col("size") >= min_rows
    )
    medians = median_stats.select("level4", col("quantile").alias("median_amount"))
    abs_deviation = F.abs(col("amount") - col("median_amount"))
    mad_stats = exact_quantile(
        null_safe_join(valid_rows, medians, ["level4"]), "level4", abs_deviation
    )
    mad = col("quantile")
    account_stats = materialize(medians.join(mad_stats.filter(mad > 0), "level4"))
    return (
        null_safe_join(valid_rows, account_stats, ["level4"])
        .filter(abs_deviation > mad * mad_threshold)
        .select(
            *valid_rows.columns,
            "median_amount",
            cast_to_total_type(mad).alias("median_deviation"),
        )
    )


def monetary_unit_sample(
    entries: DataFrame, interval: int = 100_000, start: int = 50_000
) -> DataFrame:
    """Sample entries at evenly spaced points along the running total of their absolute amounts.

    Sampling points begin at ``start``, which must be within the first ``interval``, and repeat
    every ``interval``. Entries are ordered by ``entry_id``, so the sample is deterministic.
    """
    if not 0 < start <= interval:
        raise ValueError(f"start must be above 0 and at most the interval, not {start}")

    def count_points_up_to(position: Column) -> Column:
        return call_function("div", position + (interval - start), lit(interval))

    abs_amount = F.abs("amount")
    running_total = col("running_total")
    population = entries.filter(col("amount") != 0).select("entry_id", "amount")
    return (
        with_running_sums(population, [], ["entry_id"], {"running_total": abs_amount})
        .withColumn("running_total", cast_to_total_type(running_total))
        .withColumn(
            "hit_count",
            count_points_up_to(running_total)
            - count_points_up_to(running_total - abs_amount),
        )
        .filter(col("hit_count") > 0)
    )
