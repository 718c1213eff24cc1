"""Readers for the active mapping and forecast CSV files, and CSV writers.

These files feed the report directly, so any malformed input fails the run. Spark's built-in CSV
reader would silently accept a stray quote or invalid encoding, so each file is read in full and
parsed with stricter rules. Files submitted by units are parsed permissively by
:mod:`budgetweave.operators.submissions` instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    get,
    is_valid_utf8,
    length,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from budgetweave import schemas
from budgetweave.functions.csv_text import (
    field_value,
    has_content,
    split_fields,
    split_records,
)
from budgetweave.functions.months import month_from_name
from budgetweave.functions.text import whole_number
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import empty_table

# Forecast file column names. The month number takes precedence over the name when both exist.
GROUP_HEADER = "Grupo"
MONTH_NAME_HEADER = "Mes"
MONTH_NUMBER_HEADER = "MesNum"
AMOUNT_HEADER = "Valor"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the nature, group and flow columns by position, ignoring header names.

    The file is required, but may be empty.
    """
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"the mapping file {path} does not exist")
    files_df = _files(spark, path)
    for header in _get_distinct_headers(files_df):
        if len(header) != len(schemas.MAPPING_SCHEMA):
            raise schemas.SchemaError(
                f"{path}: expected nature, group and flow, found {header}"
            )
    columns = (
        get("fields", index).alias(name)
        for index, name in enumerate(schemas.MAPPING_SCHEMA.names)
    )
    return _parse_records(files_df).select(*columns)


def read_forecast_csv(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``group_name``, ``month_name`` or ``month_num``, and ``amount`` by header name.

    The forecast is optional: an unset path, a missing file or an empty file returns an empty
    DataFrame. In a directory, each file is parsed using its own header.
    """
    if not path or not SharedPath(spark, path).exists():
        return empty_table(spark, schemas.FORECAST_SCHEMA)
    files_df = _files(spark, path)
    headers = _get_distinct_headers(files_df)
    for header in headers:
        month_header = (
            MONTH_NUMBER_HEADER if MONTH_NUMBER_HEADER in header else MONTH_NAME_HEADER
        )
        for name in (GROUP_HEADER, month_header, AMOUNT_HEADER):
            if header.count(name) != 1:
                raise schemas.SchemaError(
                    f"{path}: expected one column {name} among {header}"
                )

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    month = get_field(MONTH_NAME_HEADER).alias("month_name")
    if any(MONTH_NUMBER_HEADER in header for header in headers):
        has_month_number = array_contains("header", MONTH_NUMBER_HEADER)
        month = when(has_month_number, whole_number(get_field(MONTH_NUMBER_HEADER)))
        month = month.otherwise(month_from_name(get_field(MONTH_NAME_HEADER))).alias(
            "month_num"
        )
    return _parse_records(files_df).select(
        get_field(GROUP_HEADER).alias("group_name"),
        month,
        _parse_money(get_field(AMOUNT_HEADER)).alias("amount"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, preserving whitespace and doubling quotes."""
    df.write.csv(path, emptyValue="", **_CSV_OPTIONS)


def write_mapping_csv(mapping: DataFrame, path: str) -> None:
    """Write a mapping in the format expected by :func:`read_mapping_csv`."""
    write_csv(mapping.select(schemas.MAPPING_SCHEMA.names), path)


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write a forecast in the format expected by :func:`read_forecast_csv`."""
    output_df = forecast.select(schemas.FORECAST_SCHEMA.names)
    write_csv(output_df.toDF(GROUP_HEADER, MONTH_NAME_HEADER, AMOUNT_HEADER), path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``path``, ``header`` and non-blank ``lines``, skipping blank files."""
    content = col("content").cast("string")
    text = when(is_valid_utf8(content), content).otherwise(
        _raise_parse_error("not UTF-8 text")
    )
    lines = F.filter(split_records(text), has_content).alias("lines")
    files_df = spark.read.format("binaryFile").load(path).select("path", lines)
    return files_df.withColumn(
        "header", explode(transform(F.slice("lines", 1, 1), _fields))
    )


def _get_distinct_headers(files_df: DataFrame) -> list[list[str]]:
    """Collect the distinct headers across all files."""
    return [header for (header,) in files_df.select("header").distinct().collect()]


def _parse_records(files_df: DataFrame) -> DataFrame:
    """Return ``path``, ``header`` and ``fields`` per data line. Trailing fields may be missing."""

    def parse_and_validate(line: Column) -> Column:
        extra_fields = F.slice(_fields(line), size("header") + 1, length(line))
        has_extra_values = exists(extra_fields, lambda value: value.isNotNull())
        parse_error = _raise_parse_error("more fields than the header has", line)
        return when(has_extra_values, parse_error).otherwise(_fields(line))

    # Validate all lines before exploding, so that a downstream filter cannot hide a malformed one.
    records = transform(F.slice("lines", 2, size("lines")), parse_and_validate)
    return files_df.select("path", "header", explode(records).alias("fields"))


def _fields(line: Column) -> Column:
    return coalesce(
        transform(split_fields(line), field_value),
        _raise_parse_error("bad quoting", line),
    )


def _parse_money(text: Column) -> Column:
    amount = coalesce(
        text.try_cast(schemas.MONEY), _raise_parse_error("not an amount", text)
    )
    return when(text.isNotNull(), amount)


def _raise_parse_error(message: str, *invalid_values: Column) -> Column:
    return raise_error(concat_ws(": ", "path", lit(message), *invalid_values))
