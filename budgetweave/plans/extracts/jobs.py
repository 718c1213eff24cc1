"""Extracts from the planning cube, and user-supplied SQL over the input tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from budgetweave import schemas
from budgetweave.operators import cube, plan
from budgetweave.scope import DEFAULT_SCOPE, Scope
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.statements import run_statement
from budgetweave.sources.tables import read_table

PLAN_BY_NATURE_CODE_SQL = """
    SELECT 'plan_expense' AS source_table, nature_code,
           count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
    FROM plan_expense
    WHERE snapshot_name = :snapshot AND year_num = :year
    GROUP BY nature_code
    UNION ALL
    SELECT 'plan_revenue', nature_code, count(*), CAST(sum(amount) AS DECIMAL(38, 4))
    FROM plan_revenue
    WHERE snapshot_name = :snapshot AND year_num = :year
    GROUP BY nature_code
"""

LEDGER_BY_CLASS_SQL = """
    SELECT level1, month(posting_date) AS month_num,
           count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
    FROM ledger_entries
    WHERE posting_date BETWEEN make_date(:year, 1, 1) AND last_day(make_date(:year, :month_end, 1))
    GROUP BY ALL
"""


def named_parameter_query(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    statement: str = PLAN_BY_NATURE_CODE_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameters over the tables; by default, sum the plan by nature code.

    ``:year``, ``:snapshot`` and ``:month_end`` come from the scope, and others from ``parameters``.
    """
    file_names = SharedPath(spark, data_dir).names()
    table_names = [
        name for name in schemas.TABLE_SCHEMAS if f"{name}.parquet" in file_names
    ]
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    scope_params = {
        "year": scope.year,
        "snapshot": scope.snapshot,
        "month_end": scope.month_end,
    }
    return run_statement(
        spark, statement, {**scope_params, **(parameters or {})}, tables
    )


def ledger_by_class(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the period's ledger by raw account class and month, exposing misspelt classes."""
    return named_parameter_query(spark, data_dir, scope, statement=LEDGER_BY_CLASS_SQL)


def cube_export_extract(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    columns: Mapping[str, str] = cube.EXPORT_COLUMNS,
) -> DataFrame:
    """Extract one snapshot and year from a flat cube export into the common plan schema.

    ``columns`` gives the export's source column name for each column of that schema.
    """
    export = spark.read.parquet(f"{data_dir}/cube_export.parquet")
    return plan.filter_snapshot_year(
        cube.convert_export_to_plan(export, columns), scope.snapshot, scope.year
    )


def cube_slice(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    first_month: int = 202001,
    last_month: int = 202612,
) -> DataFrame:
    """Return the entity's adjusted expense budget for a range of months, by cube attribute."""
    facts = read_table(spark, data_dir, "plan_cube")
    return cube.slice_facts(facts, scope.entity, first_month, last_month)


def cube_period_slice(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cube slice for the reporting period."""
    first_month = scope.year * 100 + 1
    last_month = scope.year * 100 + scope.month_end
    return cube_slice(
        spark, data_dir, scope, first_month=first_month, last_month=last_month
    )
