"""Test helpers that compare a job's output with a reference SQL query run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from budgetweave.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL query against the input tables and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are compared last because of rounding error."""

    def sort_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(v is None, isinstance(v, str), 0 if v is None else v) for v in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a float tolerance."""
    actual = to_sorted_tuples(df.collect())
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-7)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the query result's column names, types and rows."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(df, result.fetchall())
