"""Column helpers for operators that work on arrays within one row."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, coalesce, from_json, lit, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts preserve non-UTF-8 bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))
