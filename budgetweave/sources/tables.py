"""Read and validate the Parquet input tables."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from budgetweave.schemas import TABLE_SCHEMAS, SchemaError, check_schema
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import TableStore


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to the table published in ``data_dir``.

    The table is validated by :func:`conform_to_schema`. ``schema`` is only needed for a table with
    a non-standard name. ``renames`` maps source to expected column names, and is only needed when
    they differ.
    """
    path = f"{data_dir}/{name}.parquet"
    expected_schema = schema or TABLE_SCHEMAS[name]
    changed_at = SharedPath(spark, path).changed_at()
    if changed_at is None and (store := TableStore(spark, data_dir)).has(name):
        df = store.read(name)
    else:
        df = spark.read.schema(_read_cached_schema(spark, path, changed_at)).parquet(
            path
        )
    return conform_to_schema(
        name, df, expected_schema, {new: old for old, new in (renames or {}).items()}
    )


def conform_to_schema(
    name: str,
    df: DataFrame,
    expected_schema: StructType,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Select and cast the expected columns. ``column_mapping`` maps expected to source names.

    A missing or mistyped column is an error, but a timestamp is accepted for a date column. It is
    truncated to the date as written, or to the date in the session time zone if it is zone-aware.
    """
    if df.schema == expected_schema and not column_mapping:
        return df
    if unknown := sorted(set(column_mapping) - set(expected_schema.names)):
        raise SchemaError(
            f"{name}: unknown columns {unknown}, expected some of {expected_schema.names}"
        )
    source_fields = [
        StructField(column_mapping.get(field.name, field.name), field.dataType)
        for field in expected_schema
    ]
    check_schema(name, df.schema, StructType(source_fields))
    cast_columns = (
        col(f"`{field.name.replace('`', '``')}`").cast(field.dataType)
        for field in source_fields
    )
    return df.select(*cast_columns).toDF(*expected_schema.names)


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, path: str, changed_at: int | None
) -> StructType:
    """Infer a table's schema, cached per table version because inference runs a Spark job."""
    return spark.read.parquet(path).schema
