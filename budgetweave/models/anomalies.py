"""Anomaly scoring of ledger entries by how much they deviate from similar entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    percentile_approx,
    posexplode,
    signum,
    when,
    zeroifnull,
)

from budgetweave.functions.text import extract_words
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.ordered import add_row_numbers
from budgetweave.operators.sieve import split_by_candidate_keys
from budgetweave.sources.workspace import COMPACT_CODEC, materialize

FACETS = ("amount", "timing", "unit", "account", "memo")

_OUTPUT_COLUMNS = ("entry_id", "posting_date", "org_unit", "level4", "amount")
# All per-unit statistics share this join key, so a single join attaches them to the entries.
_UNIT_ACCOUNT_KEY = ("org_unit", "level4", "level1")
# For each categorical facet, the (context columns, value columns) pairs scored by surprisal.
_FACET_FEATURES = {
    "timing": [(["level1"], ["lateness"])],
    "unit": [(["org_unit"], ["level4"]), (["level1"], ["org_unit"])],
    "account": [(["level4"], ["level1", "level3"]), (["level3"], ["level4"])],
}
# Only this fraction of entries, the most anomalous in a facet, gets a nonzero score for it.
_TAIL_FRACTION = 0.05
# Deviations are quantized in steps of 0.1, so a facet has at most about a thousand levels.
_LEVELS_PER_UNIT = 10
# Floor on the log-scale spread, so that small differences in low-variance accounts are not flagged.
_MIN_SPREAD = 1.0
_MIN_QUANTILE_ROWS = 3
# Number of most frequent (word, group) pairs to broadcast. The rest are joined by key.
_COMMON_WORDINGS = 2**16


def rank_entries(entries: DataFrame) -> DataFrame:
    """Return every current entry with per-facet scores, their sum and a 1-based ``review_rank``.

    The amount deviation is the log-scale distance from the typical amount for the account and unit.
    The other facets use surprisal: how much rarer a value is than usual in its context, such as an
    account within a unit. Deviations are then normalized to a common scale: a facet scores
    ``log(0.05 / p)``, floored at 0, where ``p`` is the fraction of entries that deviate at least as
    much. ``main_facet`` names the highest-scoring facet.
    """
    delay = datediff("loaded_at", "posting_date")
    lateness = (signum(delay) * floor(1 + log(4.0, F.abs(delay)))).alias("lateness")
    entries = materialize(
        entries.select(*_OUTPUT_COLUMNS, "level1", "level3", "memo", lateness),
        COMPACT_CODEC,
    )

    df = _with_memo_level(_with_deviations(entries.drop("memo")), entries)
    levels = [
        col("memo_level") if name == "memo" else _quantize_deviation(f"by_{name}")
        for name in FACETS
    ]
    df = _normalize_scores(df.select(*_OUTPUT_COLUMNS, array(*levels).alias("levels")))

    scores = [col(f"{facet}_score") for facet in FACETS]
    max_score = greatest(*scores)
    top_facet = coalesce(
        *(when(s == max_score, name) for s, name in zip(scores, FACETS, strict=True))
    )
    scored = df.withColumn("score", F.round(sum(scores), 4))
    ranked = add_row_numbers(scored, [desc("score"), "entry_id"], "review_rank")
    main_facet = when(max_score > 0, top_facet).alias("main_facet")
    return ranked.select(*scored.columns, main_facet, "review_rank")


def _quantize_deviation(deviation: Column | str) -> Column:
    return F.round(zeroifnull(deviation) * _LEVELS_PER_UNIT)


def _with_deviations(entries: DataFrame) -> DataFrame:
    """Add a ``by_<facet>`` deviation column for every facet except memo.

    ``by_amount`` is the absolute median polish residual of the log amount, divided by its spread.
    """
    entries = entries.withColumn("count", lit(1))
    counts = materialize(entries.groupBy(*_UNIT_ACCOUNT_KEY).count())
    baselines = null_safe_join(
        _with_surprisal(counts, counts, "unit"),
        _fit_median_polish(entries),
        ["org_unit", "level4"],
    )
    df = _with_surprisal(
        _with_surprisal(entries, entries, "timing"), entries, "account"
    )
    df = null_safe_join(
        df, materialize(baselines.drop("count")), _UNIT_ACCOUNT_KEY, "left"
    )
    residual = _residual("unit_median", "pair_median").alias("residual")
    deviation_cols = [f"by_{facet}" for facet in _FACET_FEATURES]
    df = materialize(
        df.select(*_OUTPUT_COLUMNS, residual, *deviation_cols), COMPACT_CODEC
    )

    abs_residual = F.abs("residual")
    spreads = materialize(
        df.groupBy("level4").agg(_quantile(abs_residual, 0.8).alias("spread"))
    )
    amount_deviation = abs_residual / greatest("spread", lit(_MIN_SPREAD))
    return null_safe_join(df, spreads, ["level4"], "left").withColumn(
        "by_amount", amount_deviation
    )


def _fit_median_polish(entries: DataFrame) -> DataFrame:
    """Fit account, unit and pair median effects on log amounts in turn; return one row per pair."""

    def compute_medians(
        df: DataFrame, keys: list[str], value: Column, output_col: str
    ) -> DataFrame:
        return materialize(
            df.groupBy(*keys).agg(_quantile(value, 0.5).alias(output_col))
        )

    account_medians = compute_medians(
        entries, ["level4"], log(F.abs("amount")), "account_median"
    )
    joined = null_safe_join(entries, account_medians, ["level4"], "left")
    unit_medians = compute_medians(joined, ["org_unit"], _residual(), "unit_median")
    joined = null_safe_join(joined, unit_medians, ["org_unit"], "left")
    pair_medians = compute_medians(
        joined, ["org_unit", "level4"], _residual("unit_median"), "pair_median"
    )
    return null_safe_join(
        null_safe_join(pair_medians, account_medians, ["level4"]),
        unit_medians,
        ["org_unit"],
    )


def _residual(*median_cols: str) -> Column:
    """Return the log amount minus the account median and any non-null ``median_cols``."""
    residual = log(F.abs("amount")) - col("account_median")
    for median_col in median_cols:
        residual -= zeroifnull(median_col)
    return residual


def _quantile(value: Column, probability: float) -> Column:
    return when(
        F.count(value) >= _MIN_QUANTILE_ROWS,
        percentile_approx(value, probability, 1000),
    )


def _with_surprisal(df: DataFrame, observations: DataFrame, facet: str) -> DataFrame:
    """Add ``by_<facet>``: the maximum surprisal of the facet's features, given ``observations``."""
    df = df.withColumn(f"by_{facet}", lit(0.0))
    for context, value in _FACET_FEATURES[facet]:
        surprisals = _compute_surprisals(observations, context, value).drop("count")
        df = null_safe_join(df, surprisals, [*context, *value], "left")
        max_surprisal = greatest(f"by_{facet}", "surprise")
        df = df.withColumn(f"by_{facet}", max_surprisal).drop("surprise")
    return df


def _with_memo_level(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``memo_level``. Levels outside the scored tail default to 0 to keep the join small."""
    levels = materialize(_compute_memo_levels(entries))
    counts = levels.groupBy("memo_level").count()
    descending_window = Window.partitionBy(isnull("memo_level")).orderBy(
        desc("memo_level")
    )
    tail_fractions = counts.withColumn(
        "share", F.sum("count").over(descending_window) / entries.count()
    )
    tail_levels = broadcast(
        materialize(tail_fractions.filter(col("share") <= _TAIL_FRACTION))
    )
    tail_entries = levels.join(tail_levels, "memo_level", "left_semi")
    candidates, unmatched = split_by_candidate_keys(df, tail_entries, ["entry_id"])
    joined = materialize(candidates.join(tail_entries, "entry_id", "left"))
    return union_by_name(unmatched, joined).fillna(0, "memo_level")


def _compute_memo_levels(entries: DataFrame) -> DataFrame:
    """Compute ``memo_level``: the surprisal of an entry's group, summed over its memo's words."""
    join_keys = ["word", "level3"]
    word = explode(array_distinct(extract_words("memo"))).alias("word")
    entry_words = entries.select("entry_id", "level3", word)
    surprisals = _compute_surprisals(
        entry_words.withColumn("count", lit(1)), ["word"], ["level3"]
    )
    common_pairs = broadcast(
        materialize(surprisals.orderBy(desc("count")).limit(_COMMON_WORDINGS))
    )
    scored_words = null_safe_join(entry_words, common_pairs, join_keys)
    if surprisals.count() > _COMMON_WORDINGS:
        rare_pairs = null_safe_join(surprisals, common_pairs, join_keys, "left_anti")
        candidates, _ = split_by_candidate_keys(entry_words, rare_pairs, join_keys)
        scored_words = union_by_name(
            scored_words, null_safe_join(candidates, rare_pairs, join_keys)
        )
    level = _quantize_deviation(F.round(F.sum("surprise"), 4)).alias("memo_level")
    return scored_words.groupBy("entry_id").agg(level)


def _compute_surprisals(
    observations: DataFrame, context: Sequence[str], value: Sequence[str]
) -> DataFrame:
    """Return values whose log frequency is below their context's mean, with the gap as ``surprise``.

    Each input and output row represents ``count`` observations.
    """
    count = col("count")
    counts = observations.groupBy(*context, *value).agg(F.sum(count).alias("count"))
    mean_log_count = (F.sum(count * log(count)) / F.sum(count)).alias("typical")
    joined = null_safe_join(
        counts, counts.groupBy(*context).agg(mean_log_count), context
    )
    surprisal = F.round(col("typical") - log(count), 4).alias("surprise")
    return materialize(
        joined.select(*counts.columns, surprisal).filter(col("surprise") > 0)
    )


def _normalize_scores(df: DataFrame) -> DataFrame:
    """Replace the ``levels`` array with per-facet scores based on each level's upper-tail fraction."""
    grouped = df.select(posexplode("levels").alias("facet", "level")).groupBy(
        "facet", "level"
    )
    facet_window = Window.partitionBy("facet")
    tail_fraction = F.sum("count").over(facet_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(facet_window)
    score = F.round(greatest(log(_TAIL_FRACTION / tail_fraction), lit(0.0)), 4)
    level_scores = materialize(grouped.count().withColumn("score", score))
    for facet_idx, name in enumerate(FACETS):
        lookup = level_scores.filter(col("facet") == facet_idx)
        lookup = broadcast(lookup.select("level", col("score").alias(f"{name}_score")))
        df = (
            df.withColumn("level", col("levels")[facet_idx])
            .join(lookup, "level")
            .drop("level")
        )
    return df.drop("levels")
