"""Month names, month arithmetic and date ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    when,
)

# Portuguese month abbreviations, January to December.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)
MONTHS = range(1, 13)

_SNAPSHOT_SUFFIX_PATTERN = (
    rf"([0-9]{{4}})/({'|'.join(name.capitalize() for name in MONTH_NAMES)})\z"
)


def month_from_name(name: Column | str) -> Column:
    """Convert a case-insensitive month abbreviation to a number from 1 to 12.

    Any other value returns null, including abbreviations padded with whitespace.
    """
    position = array_position(lit(list(MONTH_NAMES)), lower(name))
    return nullif(position, lit(0)).cast("int")


def month_label(month: Column) -> Column:
    """Convert a month number to its label, ``JAN`` to ``DEZ``, or null if it is out of range."""
    labels = lit([name.upper() for name in MONTH_NAMES])
    return when(is_valid_month(month), element_at(labels, month))


def is_valid_month(month: Column) -> Column:
    """Check whether a value is a month number from 1 to 12."""
    return month.isin(*MONTHS)


def explode_months(first_month: Column | int = 1) -> Column:
    """Generate one row per month from ``first_month``, which must be at most 12, to December."""
    return explode(sequence(lit(first_month), lit(12), lit(1)))


def monthly_sums_array(value_col: str) -> Column:
    """Aggregate a column into an array of sums by ``month_num``, with null for empty months."""
    sums = ", ".join(
        f"sum({value_col}) FILTER (WHERE month_num = {month})" for month in MONTHS
    )
    return expr(f"array({sums})")


def month_index(year: Column | int, month: Column | int) -> Column:
    """Return a month index that is continuous across years, for computing month differences."""
    return lit(year).cast("long") * 12 + month - 1


def month_index_from_date(date_col: Column | str) -> Column:
    """Return the :func:`month_index` of a date or timestamp."""
    return month_index(F.year(date_col), F.month(date_col))


def snapshot_month(snapshot_name: Column | str) -> Column:
    """Parse a snapshot's :func:`month_index` from a name suffix such as ``2026/Jan``."""
    year = regexp_extract(snapshot_name, _SNAPSHOT_SUFFIX_PATTERN, 1).try_cast("int")
    return month_index(
        year,
        month_from_name(regexp_extract(snapshot_name, _SNAPSHOT_SUFFIX_PATTERN, 2)),
    )


def first_day_of_month(year: int, month: int = 1) -> date:
    """Return the first day of a month. Months outside 1 to 12 roll over into other years."""
    year_offset, month_offset = divmod(month - 1, 12)
    return date(year + year_offset, month_offset + 1, 1)


def is_posted_in_months(
    year: int, first_month: int = 1, last_month: int = 12
) -> Column:
    """Check whether ``posting_date`` falls within an inclusive range of months.

    Months roll over as in :func:`first_day_of_month`. A plain date range allows predicate pushdown
    and data skipping in Parquet and databases, whereas ``year(posting_date) = ...`` does not.
    """
    posting_date = col("posting_date")
    return (posting_date >= first_day_of_month(year, first_month)) & (
        posting_date < first_day_of_month(year, last_month + 1)
    )
