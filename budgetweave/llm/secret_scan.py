"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts *candidates*. A random forest trained on labelled findings classifies
each one from its length, character transitions, dictionary coverage, document path and surrounding
words. Everything is implemented as per-row column expressions, so a scan needs no shuffle and runs
entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from budgetweave.llm import corpus
from budgetweave.llm.expressions import bind, text_or_empty
from budgetweave.llm.forest import Forest, fit_forest

REDACTION = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""[=:] ?["']?"""
_CANDIDATE_PATTERN = "|".join(
    [
        # Private keys, passwords in URLs, assigned values, and long tokens other than plain words.
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----",
        r""":[^\s:/@"']{6,}+(?=@)""",
        _ASSIGNMENT_PATTERN + r"""(?!//)[^\s"'=:,;&<>()]{8,}""",
        r"(?<![\w+/-])(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]{16,}+(?:\.[\w-]{16,}){0,2}",
    ]
)

# Credential prefixes used by common services.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
    "-----BEGIN",
)
# Words that are common in identifiers and placeholders but not in random strings.
DICTIONARY = """
    access account admin application base build cache change class client code config connect
    content context data default demo document dummy enter environ error event example factory fake
    false field file form handler header here home host image index info input insert item key
    library list local login main manager message model module name none null number object option
    package page pass path placeholder private project property public query read redacted release
    replace request required response result sample secret server service session setting source
    state static store string system table temp test text this time token true type update user
    value version view with word your
""".split()
# Context words and path fragments that make a secret more or less likely.
_SECRET_WORDS = (
    "passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?|bearer|auth[a-z]*"
)
_BENIGN_WORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|id|version|card|order|public"
)
_EXAMPLE_WORDS = "example|sample|dummy|placeholder|fake"
_SAMPLE_PATHS = "test|example|sample|fixture|mock|doc|readme"
_CONFIG_PATHS = r"\.env|config|setting|secret|credential|deploy"

_OFFSET_BLOCK_SIZE = 256


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector from its value, surrounding text and document path."""

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / greatest(length(value), lit(1))

    def contains_pattern(text: Column, pattern: str) -> Column:
        return text_or_empty(text).rlike(f"(?i){pattern}")

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    non_dictionary_length = length(
        regexp_replace(value, f"(?i){dictionary_pattern}", "")
    )
    feature_cols = [
        length(value),
        match_ratio(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"),
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"(?i)[a-z&&[^aeiou]](?=[a-z&&[^aeiou]])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"\d"),
        match_ratio("[A-Z]"),
        1 - non_dictionary_length / greatest(length(value), lit(1)),
        value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        contains_pattern(path, _SAMPLE_PATHS),
        contains_pattern(path, _CONFIG_PATHS),
        contains_pattern(before, rf"(?:{_SECRET_WORDS})(?: is)?\W*\z|://[^\s/:]+:\z"),
        contains_pattern(before, rf"(?<![a-z])(?:{_BENIGN_WORDS})(?:[ _]key)?\W*\z"),
        contains_pattern(before, rf"{_ASSIGNMENT_PATTERN}\z"),
        contains_pattern(
            concat_ws(" ", before, value, after), rf"(?:{_EXAMPLE_WORDS})(?!\.)"
        ),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))


def train(findings: DataFrame, num_trees: int = 32, max_depth: int = 12) -> Forest:
    """Train a random forest on labelled findings.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Rows with a null value or label are dropped; raises ``ValueError`` if none remain.
    """
    labelled = findings.dropna(subset=["value", "is_secret"])
    if labelled.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    feature_vector = features(*map(col, ["value", "before", "after", "path"])).alias(
        "features"
    )
    return fit_forest(
        labelled.select(feature_vector, col("is_secret").alias("label")),
        num_trees,
        max_depth,
    )


def scan(
    docs: DataFrame,
    forest: Forest,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row and return its ``doc_id``, ``n_candidates``, ``secrets`` and ``redacted`` text.

    Each secret has a ``start`` (zero-based character offset), ``length`` and ``score``; its value
    is never included. Rows are scanned independently, regardless of id. Null text has no candidates
    and stays null, and a null path is treated as empty.
    """
    path = col(path_column) if path_column else lit("")

    def build_report(scored_parts: Column) -> Column:
        return struct(
            (size(scored_parts) - 1).alias("n_candidates"),
            _locate_secrets(scored_parts, threshold).alias("secrets"),
            _redact_text(col("text"), scored_parts, threshold).alias("redacted"),
        )

    reports = transform(
        array(_score_candidates(col("text"), path, forest)), build_report
    )
    return docs.select("doc_id", inline(reports))


def redact(
    docs: DataFrame,
    forest: Forest,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact the secrets that :func:`scan` detects in ``text``, preserving all rows and columns."""
    text = col("doc.text")
    path = col("doc")[path_column] if path_column else lit("")
    redacted = _redact_text(text, _score_candidates(text, path, forest), threshold)
    return corpus.unwrap_with_text(corpus.wrap_in_struct(docs), redacted)


def _score_candidates(text: Column, path: Column, forest: Forest) -> Column:
    """Split text into parts, each with a candidate's ``value``, ``score`` and preceding ``gap``.

    The last part holds the trailing text, with an empty value and a null score.
    """
    text = text_or_empty(text)

    def build_scored_parts(matches: Column, gaps: Column) -> Column:
        def build_part(gap: Column, index: Column) -> Column:
            match = coalesce(get(matches, index), lit(""))
            assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
            value = substr(match, length(assignment_prefix) + 1)
            return struct(
                concat(gap, assignment_prefix).alias("gap"), value.alias("value")
            )

        def add_score(part: Column, index: Column) -> Column:
            before = right(part["gap"], lit(40))
            after = left(gaps[index + 1], lit(20))
            score = forest.chance(features(part["value"], before, after, path))
            return part.withField("score", when(index < size(matches), score))

        return transform(transform(gaps, build_part), add_score)

    def split_and_score(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return bind(gaps, lambda bound_gaps: build_scored_parts(matches, bound_gaps))

    return bind(regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), split_and_score)


def _redact_text(text: Column, scored_parts: Column, threshold: float) -> Column:
    def redact_part(part: Column) -> Column:
        value = when(part["score"] >= threshold, REDACTION).otherwise(part["value"])
        return concat(part["gap"], value)

    return when(text.isNotNull(), array_join(transform(scored_parts, redact_part), ""))


def _locate_secrets(scored_parts: Column, threshold: float) -> Column:
    """Return the ``start``, ``length`` and ``score`` of each secret.

    Offsets use blockwise prefix sums because a single text can have a very large number of parts.
    """

    def sum_slice(values: Column, start: Column | int, count: Column | int) -> Column:
        return aggregate(
            F.slice(values, start + 1, count), lit(0), lambda acc, x: acc + x
        )

    def build_spans(part_sizes: Column, block_sizes: Column) -> Column:
        def build_span(part: Column, index: Column) -> Column:
            block_index = (index / _OFFSET_BLOCK_SIZE).cast("int")
            index_in_block = index % _OFFSET_BLOCK_SIZE
            part_offset = sum_slice(block_sizes, 0, block_index) + sum_slice(
                part_sizes, index - index_in_block, index_in_block
            )
            span = struct(
                (part_offset + length(part["gap"])).alias("start"),
                length(part["value"]).alias("length"),
                part["score"].alias("score"),
            )
            return when(part["score"] >= threshold, span)

        return F.filter(
            transform(scored_parts, build_span), lambda span: span.isNotNull()
        )

    def build_spans_blockwise(part_sizes: Column) -> Column:
        block_starts = sequence(lit(0), size(part_sizes), lit(_OFFSET_BLOCK_SIZE))
        block_sizes = transform(
            block_starts, lambda start: sum_slice(part_sizes, start, _OFFSET_BLOCK_SIZE)
        )
        return bind(
            block_sizes,
            lambda bound_block_sizes: build_spans(part_sizes, bound_block_sizes),
        )

    part_sizes = transform(
        scored_parts, lambda part: length(part["gap"]) + length(part["value"])
    )
    return bind(part_sizes, build_spans_blockwise)
