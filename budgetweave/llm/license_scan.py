"""License notice detection using a positional index of rare words.

Texts are read once and filtered to the template vocabulary, and document frequencies give each
word's IDF. The index stores each template's *postings* (its words and their positions) and marks
the rarest as *anchors*. An anchor's position in a document minus its position in the template gives
a candidate start. For each candidate, the remaining postings are intersected with the document by
relative position, and the required key phrases are verified.

The index is as small as the templates and is embedded in the query as a literal, so only word
counts are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from budgetweave.llm.expressions import bind, nested_literal, text_or_empty
from budgetweave.llm.license_templates import TEMPLATES, LicenseTemplate
from budgetweave.sources.workspace import materialize

# In lowercased text, a word is any character sequence without ASCII punctuation or whitespace.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Replace the Kelvin sign because it is the one character that lowercases to a plain ASCII letter.
_KELVIN_SIGN_REPLACEMENT = ("\N{KELVIN SIGN}", "\N{LATIN SMALL LETTER KRA}")

_POSTINGS_SCHEMA = "array<struct<word string, position int, weight double>>"
_INDEX_SCHEMA = f"""array<struct<
    label string, verbatim boolean, mandatory array<string>,
    anchors {_POSTINGS_SCHEMA}, postings {_POSTINGS_SCHEMA}, key_phrases array<{_POSTINGS_SCHEMA}>
>>"""


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Scan for license notices and return each row's ``doc_id``, ``n_words`` and ``matches``.

    Each match has a ``label``, a zero-based ``start`` word offset, a ``score`` and a ``verbatim``
    flag. Every occurrence of a verbatim template matches with a score of 1. Other templates return
    only their best match, the earliest on ties, if it scores at least ``min_score``. The score is
    the IDF-weighted fraction of template words within ``slack`` words of their expected position.

    Rows are scanned independently regardless of ID, and null text is treated as empty.
    """
    if not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "min_score must be above 0 and at most 1, and slack not negative"
        )
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    tokenized_df = materialize(_restrict_to_vocabulary(docs, templates, vocabulary))
    idf = inverse_document_frequencies(tokenized_df, vocabulary)
    index = nested_literal(
        [_build_index_entry(template, idf, min_score) for template in templates],
        _INDEX_SCHEMA,
    )

    candidates = F.filter(
        index, lambda entry: _contains_all(col("present"), entry["mandatory"])
    )
    matches = transform(
        candidates, lambda entry: _match_template(entry, col("words"), min_score, slack)
    )
    return tokenized_df.select("doc_id", "n_words", flatten(matches).alias("matches"))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute a strictly positive IDF for each vocabulary word from the ``present`` column."""
    # Append an empty-string sentinel to each row to get the document count in the same aggregation.
    words_df = docs.select(explode(array_append("present", "")).alias("word"))
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    num_docs = doc_freqs.get("", 0)
    return {
        word: log(1 + (num_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _restrict_to_vocabulary(
    docs: DataFrame, templates: Sequence[LicenseTemplate], vocabulary: list[str]
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the vocabulary words ``present``, and ``words`` by position.

    Out-of-vocabulary words are replaced with null. The ``words`` array itself is null unless the
    document contains all required words of at least one template.
    """
    requirements = nested_literal(
        [_get_required_words(template) for template in templates],
        "array<array<string>>",
    )

    def filter_words(words: Column) -> Column:
        def build_row(present: Column) -> Column:
            is_candidate = exists(
                requirements, lambda required: _contains_all(present, required)
            )
            masked = transform(
                words, lambda word: when(array_contains(present, word), word)
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                present.alias("present"),
                when(is_candidate, masked).alias("words"),
            )

        return bind(
            array_intersect(words, nested_literal(vocabulary, "array<string>")),
            build_row,
        )

    lowered = lower(replace(text_or_empty(), *map(lit, _KELVIN_SIGN_REPLACEMENT)))
    words = regexp_extract_all(lowered, lit(WORD), 0)
    return docs.select("doc_id", inline(transform(array(words), filter_words)))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.replace(*_KELVIN_SIGN_REPLACEMENT).lower())


def _get_required_words(template: LicenseTemplate) -> list[str]:
    """Return the key phrase words, longest first so that rarer words tend to be checked first."""
    return sorted(
        _tokenize(" ".join(template.key_phrases) or template.text),
        key=len,
        reverse=True,
    )


def _contains_all(present: Column, required: Column) -> Column:
    return forall(required, lambda word: array_contains(present, word))


def _build_index_entry(
    template: LicenseTemplate, idf: Mapping[str, float], min_score: float
) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    postings = [
        {"word": word, "position": position, "weight": idf[word] / total_idf}
        for position, word in enumerate(words)
    ]
    key_phrases = []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(
                f"a key phrase of {template.label} is empty or not in its text"
            )
        key_phrases.append(postings[starts[0] : starts[0] + len(phrase)])

    # Select just enough of the rarest words as anchors that every match must contain at least one.
    anchors = []
    score_margin = 1 - min_score if template.key_phrases else 0
    for posting in sorted(postings, key=lambda posting: -posting["weight"]):
        if score_margin >= 0:
            anchors.append(posting)
        score_margin -= posting["weight"]
    return {
        "label": template.label,
        "verbatim": not template.key_phrases,
        "mandatory": _get_required_words(template),
        "anchors": anchors,
        "postings": postings,
        "key_phrases": key_phrases,
    }


def _match_template(
    entry: Column, words: Column, min_score: float, slack: int
) -> Column:
    """Find the matches of one template in one document."""
    tolerance = when(entry["verbatim"], 0).otherwise(slack)

    def matches_near(postings: Column, start: Column) -> Column:
        def matches_at(offset: Column) -> Column:
            return forall(
                postings,
                lambda p: get(words, offset + p["position"]).eqNullSafe(p["word"]),
            )

        return exists(sequence(start - tolerance, start + tolerance), matches_at)

    def get_candidate_starts(word: Column, position: Column) -> Column:
        anchors = F.filter(entry["anchors"], lambda anchor: anchor["word"] == word)
        return transform(anchors, lambda anchor: position - anchor["position"])

    def has_key_phrases(start: Column) -> Column:
        return forall(entry["key_phrases"], lambda phrase: matches_near(phrase, start))

    def score_candidate(start: Column) -> Column:
        def add_weight(acc: Column, posting: Column) -> Column:
            return (
                acc
                + matches_near(array(posting), start).cast("int") * posting["weight"]
            )

        score = F.round(aggregate(entry["postings"], lit(0.0), add_weight), 6)
        return struct(
            entry["label"].alias("label"),
            greatest(start, lit(0)).cast("long").alias("start"),
            score.alias("score"),
            entry["verbatim"].alias("verbatim"),
        )

    def select_matches(matches: Column) -> Column:
        best_index = array_position(matches["score"], array_max(matches["score"])).cast(
            "int"
        )
        return coalesce(
            when(~entry["verbatim"], F.slice(matches, best_index, 1)), matches
        )

    starts = sort_array(array_distinct(flatten(transform(words, get_candidate_starts))))
    scored = transform(F.filter(starts, has_key_phrases), score_candidate)
    return bind(
        F.filter(scored, lambda match: match["score"] >= min_score), select_matches
    )
