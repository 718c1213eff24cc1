"""Batching of ledger rows and files by arrival time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def loaded_between(start: date | str | None, end: date | str | None) -> Column:
    """Return the predicate ``start <= loaded_at < end``. Pass ``None`` to omit either bound."""
    loaded_at = col("loaded_at")
    in_range = lit(True)
    if start is not None:
        in_range &= loaded_at >= lit(str(start)).cast("timestamp_ntz")
    if end is not None:
        in_range &= loaded_at < lit(str(end)).cast("timestamp_ntz")
    return in_range


def batch_number(df: DataFrame, arrival: Column, num_batches: int) -> Column:
    """Bucket rows into roughly equal batches, numbered from 0 in order of numeric ``arrival``."""
    probabilities = [batch / num_batches for batch in range(1, num_batches)]
    boundaries = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(((arrival > boundary).cast("int") for boundary in boundaries), lit(0))
