"""Run user-supplied SQL with named parameters against the budget tables."""

from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_statement(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement, binding each ``:name`` marker to ``parameters[name]``.

    Spark binds values after parsing, so they cannot inject SQL, and colons in comments or string
    literals are ignored. A parameter may be repeated or unused; an unbound marker is an error.

    ``tables`` are registered by name as temporary views for the statement. The session's existing
    temporary views are restored afterwards.
    """
    with ExitStack() as cleanup_stack:
        for name, df in (tables or {}).items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                cleanup_stack.callback(spark.table(name).createTempView, name)
            df.createOrReplaceTempView(name)
            cleanup_stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=dict(parameters or {}))
