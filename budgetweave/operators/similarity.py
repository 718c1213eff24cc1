"""Fuzzy label matching by edit distance, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    struct,
)


def find_nearest_labels(
    queries: DataFrame,
    reference: DataFrame,
    label_column: str,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Find each query label's ``nearest_label`` with the same keys, and its ``edit_distance``.

    Ties are broken by code point order, and labels with no match within ``max_distance`` are
    omitted. Reference labels are split into ``max_distance + 1`` segments, so any match contains at
    least one segment unchanged, shifted by at most ``max_distance`` positions. Only labels sharing
    such a segment are compared, and no match is missed (Li et al., "Pass-Join", 2011).
    """
    text = col(label_column)
    num_segments = max_distance + 1
    length, segment = col("length"), col("piece")

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    def extract_segment(shift: Column | int) -> Column:
        start = floor(segment * length / num_segments)
        end = floor((segment + 1) * length / num_segments)
        return text.substr(
            (start + 1 + shift).cast("int"), (end - start).cast("int")
        ).alias("text")

    index = (
        reference.withColumn("length", F.length(text))
        .withColumn("piece", explode_range(0, max_distance))
        .select(
            *keys, "length", "piece", extract_segment(0), text.alias("nearest_label")
        )
    )
    probes = (
        queries.withColumn("growth", explode_range(-max_distance, max_distance))
        .withColumn("length", F.length(text) + col("growth"))
        .withColumn("piece", explode_range(0, max_distance))
        .withColumn("shift", explode_range(-max_distance, max_distance))
        .select(*keys, "length", "piece", extract_segment(col("shift")), label_column)
    )
    return (
        probes.join(index, [*keys, "length", "piece", "text"])
        .withColumn("edit_distance", levenshtein(label_column, "nearest_label"))
        .filter(col("edit_distance") <= max_distance)
        .groupBy(*keys, label_column)
        .agg(F.min(struct("edit_distance", "nearest_label")).alias("best"))
        .select(*keys, label_column, "best.nearest_label", "best.edit_distance")
    )
