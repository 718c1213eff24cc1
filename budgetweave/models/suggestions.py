"""Text classifiers that suggest a report group for unmapped natures and ledger entries."""

from math import log

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    log10,
    log1p,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from budgetweave.functions.months import first_day_of_month, is_posted_in_months
from budgetweave.functions.text import normalize_key, strip_accents, extract_words
from budgetweave.operators import mapping as mappings
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.plan_audits import nature_totals
from budgetweave.sources.workspace import materialize, task_count

_SMOOTHING = 0.1
# Log-likelihoods are summed as fixed-point integers so the result does not depend on row order.
_STEPS_PER_NAT = 10**6
_NGRAM_LENGTH = 4
# Digits beyond this precision depend on task completion order.
_CONFIDENCE_DECIMALS = 6
# Each term has one lift per group, and each entry one sum per group. Each value takes eight bytes.
_MAX_BROADCAST_LIFTS = 2**18
_SUMS_PER_TASK = 2**22


def suggest_groups_for_natures(plan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Predict a ``suggested_group`` and ``confidence`` for each unmapped plan nature.

    Natures share much of their vocabulary across groups, so logistic regression is used to find
    the discriminative words. Character n-grams make it robust to plurals and misspellings.
    """
    ngrams = flatten(
        transform(extract_words(strip_accents("nature")), _word_and_char_ngrams)
    )
    # Add a constant term to every nature so the vocabulary is never empty.
    terms = array_append(ngrams, "kind=nature").alias("terms")
    mapped = mappings.normalize_mapping(mapping).dropna(subset=["nature", "group_name"])
    natures = nature_totals(plan.filter(col("nature").isNotNull()))
    unmapped = natures.join(mapped, "nature", "left_anti").select(
        "nature", "row_count", terms
    )
    training = materialize(mapped.select("group_name", terms))
    indexer = StringIndexer(
        inputCol="group_name", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training)
    if len(indexer_model.labels) < 2:
        return _with_constant_prediction(unmapped.drop("terms"), indexer_model.labels)

    vocab_size = training.select(explode("terms")).distinct().count()
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=vocab_size, binary=True
        ),
        LogisticRegression(regParam=1e-3, standardization=False, maxIter=20),
    ]
    scored = (
        Pipeline(stages=stages)
        .fit(indexer_model.transform(training))
        .transform(unmapped)
    )
    scores = vector_to_array("probability").alias("odds")
    return _with_prediction(
        scored.select("nature", "row_count", scores), indexer_model.labels
    )


def _word_and_char_ngrams(word: Column) -> Column:
    starts = sequence(lit(1), greatest(length(word) - _NGRAM_LENGTH + 1, lit(1)))
    ngrams = transform(starts, lambda start: word.substr(start, lit(_NGRAM_LENGTH)))
    return array_append(ngrams, concat(lit("word="), word))


def suggest_groups_for_entries(entries: DataFrame, year: int) -> DataFrame:
    """Return the booked group, ``suggested_group`` and ``confidence`` for each entry in ``year``.

    The features are an entry's memo, unit, class and order of magnitude, never its account. The
    model is naive Bayes, so training only needs term counts per group from earlier years. The
    counts grow with the number of units, so they stay in a DataFrame and are joined on term.
    """
    amount = col("amount")
    categorical_features = array(
        concat_ws("=", lit("class"), "level1"),
        concat_ws("=", lit("unit"), "org_unit"),
        concat_ws("=", lit("size"), amount < 0, floor(log10(F.abs(amount)))),
    )
    terms = array_union(extract_words("memo"), categorical_features)
    in_scope = materialize(
        entries.filter(col("posting_date") < first_day_of_month(year + 1)).drop(
            "level4"
        )
    )

    training = in_scope.filter(
        (col("posting_date") < first_day_of_month(year)) & col("level3").isNotNull()
    )
    term = explode(terms).alias("term")
    labelled = training.withColumn("name", normalize_key("level3"))
    term_counts = materialize(
        labelled.select("name", term).groupBy("name", "term").count()
    )
    # Safe to collect: the number of groups is bounded by the chart of accounts.
    group_sizes = dict(sorted(term_counts.groupBy("name").sum("count").collect()))
    groups = list(group_sizes)
    output_cols = ["entry_id", "booked_group"]
    current = in_scope.filter(is_posted_in_months(year)).withColumn(
        "booked_group", normalize_key("level3")
    )
    if len(groups) < 2:
        return _with_constant_prediction(current.select(*output_cols), groups)

    # A term's lift is its log-likelihood ratio in a group, relative to a term unseen in that group.
    lift = F.round(log1p(col("count") / _SMOOTHING) * _STEPS_PER_NAT).cast("long")
    lift_by_group = map_from_entries(collect_list(struct("name", lift))).alias(
        "by_name"
    )
    lift_array = transform(lit(groups), lambda name: zeroifnull(col("by_name")[name]))
    term_stats = term_counts.groupBy("term").agg(
        lift_by_group, F.sum("count").alias("uses")
    )
    lifts = materialize(term_stats.select("term", "uses", lift_array.alias("lifts")))
    total_smoothing = _SMOOTHING * lifts.count()
    total_size = sum(group_sizes.values())
    log_odds = [
        log(size / total_size)
        + count("lifts") * log(_SMOOTHING / (size + total_smoothing))
        + zeroifnull(F.sum(col("lifts")[index])) / _STEPS_PER_NAT
        for index, size in enumerate(group_sizes.values())
    ]
    num_partitions = task_count(
        entries.sparkSession, current.count() * len(groups), _SUMS_PER_TASK
    )
    scored = (
        _lifts_by_entry(
            current.select(*output_cols, term),
            lifts,
            _MAX_BROADCAST_LIFTS // len(groups),
            num_partitions,
        )
        .groupBy(*output_cols)
        .agg(array(*log_odds).alias("log_odds"))
        .withColumn("highest", array_max("log_odds"))
    )
    odds = zip_with(
        "log_odds", array_repeat("highest", len(groups)), lambda a, b: exp(a - b)
    )
    return _with_prediction(scored.select(*output_cols, odds.alias("odds")), groups)


def _lifts_by_entry(
    entry_terms: DataFrame,
    lifts: DataFrame,
    max_broadcast_terms: int,
    num_partitions: int,
) -> DataFrame:
    """Repartition by entry and attach each known term's ``lifts`` exactly once per entry.

    Partial aggregation before repartitioning would hold nearly every entry in every task. The most
    frequent terms are broadcast-joined after the shuffle, and the rest are joined before it.
    """
    top_terms = lifts.orderBy(desc("uses")).limit(max_broadcast_terms)
    common_lifts = broadcast(
        materialize(top_terms.select("term", col("lifts").alias("common")))
    )
    rare_terms = null_safe_join(
        entry_terms.join(common_lifts, "term", "left_anti"),
        lifts.drop("uses"),
        ["term"],
    )
    partitioned = union_by_name(entry_terms, rare_terms.drop("term")).repartition(
        num_partitions, "entry_id"
    )
    return partitioned.join(common_lifts, "term", "left").withColumn(
        "lifts", coalesce("lifts", "common")
    )


def _with_prediction(df: DataFrame, groups: list[str]) -> DataFrame:
    """Replace the ``odds`` array, ordered like ``groups``, with a prediction and its confidence."""
    max_odds = array_max("odds")
    group = element_at(lit(groups), array_position("odds", max_odds).cast("int"))
    confidence = max_odds / aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    prediction = {
        "suggested_group": group,
        "confidence": F.round(confidence, _CONFIDENCE_DECIMALS),
    }
    return df.withColumns(prediction).drop("odds")


def _with_constant_prediction(df: DataFrame, groups: list[str]) -> DataFrame:
    group = lit(groups[0] if groups else None).cast("string")
    return df.withColumns(
        {"suggested_group": group, "confidence": when(group.isNotNull(), 1.0)}
    )
