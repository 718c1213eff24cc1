"""Display formatting for amounts, in Brazilian notation.

``format_number`` rounds the exact binary value of a double, with ties to even. ``format_string``
and ``bround`` convert to the shortest decimal representation first and would show 1150 as ``1,2k``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, translate, when


def format_compact(amount: Column) -> Column:
    """Format an amount as ``1,2M``, ``1,2k`` or ``12``, or as ``-`` if it is zero or null.

    The unit is chosen before rounding.
    """
    value = amount.cast("double")
    magnitude = F.abs(value)
    formatted = (
        when(magnitude >= 1e6, concat(format_number(value / 1e6, 1), lit("M")))
        .when(magnitude >= 1e3, concat(format_number(value / 1e3, 1), lit("k")))
        .when(magnitude > 0, format_number(value, 0))
        .otherwise("-")
    )
    return translate(formatted, ".,", ",")


def format_currency(amount: Column) -> Column:
    """Format an amount as currency, such as ``R$ -1.234.567,89``."""
    formatted = format_number(amount.cast("double"), 2)
    return concat(lit("R$ "), translate(formatted, ",.", ".,"))


def result_sign(amount: Column) -> Column:
    """Return ``positive`` for a surplus or break-even result and ``negative`` for a deficit."""
    return when(amount >= 0, "positive").when(amount < 0, "negative")
