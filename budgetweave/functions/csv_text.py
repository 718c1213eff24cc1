"""Column expressions that parse CSV text into lines and fields.

Spark's ``from_csv`` silently repairs malformed quoting and does not report a line's field count.
Submitted files must be validated on both, so they are parsed with regular expressions. Possessive
quantifiers keep matching time linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from budgetweave.functions.text import empty_to_null

BYTE_ORDER_MARK = "\ufeff"

# An RFC 4180 field: quoted with embedded quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: Column | str) -> Column:
    """Split text into lines, keeping blank lines and removing any leading byte-order mark."""
    return split(regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n")


def split_records(text: Column) -> Column:
    """Split text into non-empty records on any line ending outside quotes."""
    without_bom = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    return regexp_extract_all(without_bom, lit(r'(?:[^"\r\n]++|"[^"]*+"|")++'), 0)


def has_content(line: Column) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return line.rlike(r"(?U)\S")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`. Return null if it is empty."""
    inner = field.substr(lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))
