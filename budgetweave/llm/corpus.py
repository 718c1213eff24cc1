"""Shared schema conventions and helpers for document tables.

A document is a row with an integer ``doc_id`` and a ``text`` column. Both are nullable, duplicate
rows and IDs are allowed, and the table may have additional columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from budgetweave.llm.expressions import text_or_empty


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct so temporary columns cannot collide with input columns."""
    return docs.select(struct("*").alias("doc"))


def unwrap_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    columns = df.schema["doc"].dataType.names
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    return df.select("doc", text.alias("text")).select(
        *(overrides.get(name, col("doc")[name]).alias(name) for name in columns)
    )
