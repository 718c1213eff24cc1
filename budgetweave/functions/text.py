"""Column expressions that normalize labels and parse numbers entered as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
)

# (?U) enables Unicode whitespace matching. Spark's built-in trim only removes ASCII spaces.
_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"
_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def normalize_key(label: Column | str) -> Column:
    """Uppercase and trim a label for comparison, preserving accents."""
    return strip(upper(label))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings, which represent missing values in CSV files, to null."""
    return nullif(text, lit(""))


def whole_number(text: Column | str) -> Column:
    """Parse an integer such as ``01``, `` 1`` or ``1.0``. Return null for ``1.5`` or a word."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def extract_words(text: Column | str) -> Column:
    """Extract all letter sequences as lowercase words. Return an empty array for null text."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{M}]+"), 0)


def strip_accents(text: Column | str) -> Column:
    """Lowercase text and remove Portuguese accents, whether precomposed or combining."""
    without_marks = regexp_replace(lower(text), r"\p{M}", "")
    return translate(without_marks, "áàâãçéêíóôõúü", "aaaaceeiooouu")
