"""Parse the hand-edited CSV files submitted by units, each stored as a single string.

Malformed input never raises. Each line is either parsed into a record or rejected with a reason,
and a file with an invalid header is rejected entirely.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from budgetweave import schemas
from budgetweave.functions.csv_text import (
    field_value,
    has_content,
    split_fields,
    split_lines,
)
from budgetweave.functions.months import month_from_name
from budgetweave.functions.text import normalize_key
from budgetweave.scope import FLOWS
from budgetweave.sources.csv_files import (
    AMOUNT_HEADER,
    GROUP_HEADER,
    MONTH_NAME_HEADER,
    MONTH_NUMBER_HEADER,
)

MAPPING_KIND = "de_para"

# Sort columns that determine which record is the latest.
RECORD_ORDER = ("saved_at", "file_id", "line_no")

_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]{1,4})?\z"
_MONTH_NUMBER_PATTERN = r"\A[0-9]{1,2}\z"


def parse_mapping_files(files: DataFrame) -> DataFrame:
    """Parse the lines of the mapping files, reading their three fields by position.

    Use :func:`get_valid_records` and :func:`set_aside` to split the result.
    """
    with_header = _parse_header(files.filter(col("file_kind") == MAPPING_KIND))
    names = schemas.MAPPING_SCHEMA.names
    positions = {name: lit(position) for position, name in enumerate(names, start=1)}
    lines = _explode_lines(
        with_header, positions, size("header") == len(names), "header_not_three_fields"
    )
    return lines.select("file_id", "line_no", "saved_at", *names, "text", "reason")


def parse_forecast_files(files: DataFrame) -> DataFrame:
    """Parse the lines of the forecast files into typed columns, reading fields by header name.

    Use :func:`get_valid_records` and :func:`set_aside` to split the result.
    """
    with_header = _parse_header(files.filter(col("file_kind").isin(*FLOWS)))
    positions = {
        "group_text": array_position("header", GROUP_HEADER),
        "month_name": array_position("header", MONTH_NAME_HEADER),
        "month_text": array_position("header", MONTH_NUMBER_HEADER),
        "amount_text": array_position("header", AMOUNT_HEADER),
    }
    has_field = {name: position > 0 for name, position in positions.items()}
    is_valid_header = (
        has_field["group_text"]
        & has_field["amount_text"]
        & (has_field["month_name"] | has_field["month_text"])
    )
    with_header = with_header.withColumn("numbered", has_field["month_text"])

    month_text = col("month_text")
    amount_text = col("amount_text")
    month_number = when(month_text.rlike(_MONTH_NUMBER_PATTERN), month_text.cast("int"))
    month = when(col("numbered"), month_number).otherwise(month_from_name("month_name"))
    typed = _with_pushdown_barrier(
        _explode_lines(with_header, positions, is_valid_header, "header_lacks_column"),
        group_name=normalize_key("group_text"),
        month_num=month,
        amount=when(
            amount_text.rlike(_AMOUNT_PATTERN), amount_text.cast(schemas.MONEY)
        ),
    )
    amount_error = when(amount_text.isNotNull() & col("amount").isNull(), "bad_amount")
    return typed.select(
        "file_id",
        "line_no",
        "org_unit",
        "saved_at",
        col("file_kind").alias("flow"),
        "group_name",
        "month_num",
        "amount",
        "month_name",
        "text",
        coalesce("reason", amount_error).alias("reason"),
    )


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without their raw text."""
    return lines.filter(col("reason").isNull()).drop("month_name", "text", "reason")


def set_aside(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text. A rejected file appears as its header line."""
    return lines.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "text", "reason"
    )


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key by :data:`RECORD_ORDER`, using map-side aggregation."""
    value_columns = [
        name for name in records.columns if name not in (*keys, *RECORD_ORDER)
    ]
    latest = records.groupBy(*keys).agg(
        F.max(struct(*RECORD_ORDER, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def _parse_header(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``lines``, ``header_no`` and the column names in ``header``."""
    with_lines = _with_pushdown_barrier(files, lines=split_lines("file_text")).drop(
        "file_text"
    )
    first_content_line_no = array_position(transform("lines", has_content), True).cast(
        "int"
    )
    non_empty_files = _with_pushdown_barrier(
        with_lines, header_no=first_content_line_no
    ).filter(col("header_no") > 0)
    header_line = element_at("lines", col("header_no"))
    return _with_pushdown_barrier(
        non_empty_files, header=transform(split_fields(header_line), field_value)
    )


def _explode_lines(
    with_header: DataFrame,
    positions: Mapping[str, Column],
    is_valid_header: Column,
    header_error: str,
) -> DataFrame:
    """Explode files into one row per non-blank data line, or only the header if it is invalid.

    ``positions`` maps each field to its 1-based position in the line, or 0 if it is missing. Lines
    are repartitioned before parsing to avoid skew from a single large file.
    """
    file_error = when(col("header").isNull(), "header_broken_quoting")
    files = with_header.withColumns(
        {
            "file_fault": file_error.when(~is_valid_header, header_error),
            "width": size("header"),
            "positions": struct(
                *(pos.cast("int").alias(name) for name, pos in positions.items())
            ),
        }
    )
    text = col("text")
    line_no = col("line_no")
    header_no = col("header_no")
    is_record = (line_no > header_no) & has_content(text)
    lines = (
        files.select("*", posexplode("lines").alias("index", "text"))
        .withColumn("line_no", col("index") + 1)
        .drop("lines", "header", "index")
        .filter(
            when(col("file_fault").isNull(), is_record).otherwise(line_no == header_no)
        )
        .repartition("file_id", "line_no")
    )
    fields = col("fields")
    values = {
        name: field_value(get(fields, col("positions")[name] - 1)) for name in positions
    }
    line_error = when(fields.isNull(), "broken_quoting")
    line_error = line_error.when(size(fields) > col("width"), "too_many_fields")
    with_fields = _with_pushdown_barrier(lines, fields=split_fields(text))
    return _with_pushdown_barrier(
        with_fields, **values, reason=coalesce("file_fault", line_error)
    )


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Spark pushes a later filter below a projection by inlining the projected expressions into it,
    which would parse each line dozens of times. It does not do so with generator output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
