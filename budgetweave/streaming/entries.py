"""Streaming jobs with per-entry state: deduplication, corrections and reversal candidates.

An entry may be redelivered years later, so this state grows with the ledger and never expires. It
is kept in append-only Parquet tables instead of Spark's state store, and each batch reads only the
shards that could contain a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_diff,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.ordered import add_previous_row
from budgetweave.operators.sieve import combine_duplicates
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import Draft, TableStore
from budgetweave.sources.workspace import materialize
from budgetweave.streaming.feeds import publish_batches

_MICROSECONDS_PER_DAY = 86_400_000_000
_MATCH_KEYS = ("org_unit", "level4", "amount", "period")
_TILE_SIZE = 256


def first_deliveries(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate on all columns except ``loaded_at`` and append new rows to ``deliveries``.

    The feed is expected in ``loaded_at`` order, so the first copy seen is the earliest.
    Rows are compared in full only where their ``entry_id`` repeats, in the batch or in the table.
    """
    dedup_columns = [name for name in feed.columns if name != "loaded_at"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_columns).agg(
            F.min("loaded_at").alias("loaded_at"), F.max("is_stored").alias("is_stored")
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        deliveries_table = ShardedTable(draft, "deliveries", batch.schema, "entry_id")
        existing = deliveries_table.read_near(batch).withColumn("is_stored", lit(True))
        deduplicated = combine_duplicates(
            union_by_name(batch, existing), "entry_id", deduplicate
        )
        new_rows = deduplicated.filter(col("is_stored").isNull()).drop("is_stored")
        deliveries_table.replace([], new_rows, new_rows.count())

    return publish_batches(feed, store, process_batch)


def corrections(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``corrections``: changes to an entry's amount or date between consecutive versions.

    The audit trail of each entry in a batch is recomputed from its full history, so it is correct
    even if rows arrive out of order or rows with the same timestamp are split across batches.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        history_table = ShardedTable(draft, "history", batch.schema, "entry_id")
        existing = history_table.read_near(batch)
        history = union_by_name(
            history_table.append(batch).withColumn("is_new", lit(True)), existing
        )
        is_redelivered = (count("is_new") > 0) & (count("*") > 1)
        entries = history.groupBy("entry_id").agg(is_redelivered.alias("came_again"))
        redelivered = materialize(entries.filter("came_again"))

        changes = materialize(
            _detect_version_changes(
                null_safe_join(history, redelivered, ["entry_id"], "left_semi")
            )
        )
        corrections_table = ShardedTable(
            draft, "corrections", changes.schema, "entry_id"
        )
        affected_shards = corrections_table.near(redelivered)
        unaffected = corrections_table.read(affected_shards).join(
            redelivered, "entry_id", "left_anti"
        )
        corrections_table.replace(
            affected_shards, union_by_name(changes, unaffected), changes.count()
        )

    versions = feed.select("entry_id", "loaded_at", "amount", "posting_date")
    return publish_batches(versions, store, process_batch)


def _detect_version_changes(history: DataFrame) -> DataFrame:
    max_version = F.max(struct("amount", "posting_date")).alias("version")
    versions = history.groupBy("entry_id", "loaded_at").agg(max_version)
    return (
        add_previous_row(versions, ["entry_id"], ["loaded_at"], ["version"])
        .filter(col("previous.version") != col("version"))
        .select(
            "entry_id",
            "loaded_at",
            col("previous.version.amount").alias("old_amount"),
            col("version.amount").alias("new_amount"),
            col("previous.version.posting_date").alias("old_date"),
            col("version.posting_date").alias("new_date"),
        )
    )


def reversal_candidates(
    feed: DataFrame, store: TableStore, within_days: int = 30
) -> DataStreamWriter:
    """Append to ``pairs`` entries with opposite amounts that arrive at most ``within_days`` apart.

    Time is bucketed into periods of that length, and each entry is aggregated to its first and last
    arrival per period. A negative entry is joined only to its own and the two adjacent periods,
    so the cost scales with the number of pairs found rather than the account's history.
    """
    span = within_days * _MICROSECONDS_PER_DAY
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    loaded_at_micros = timestamp_diff("MICROSECOND", epoch, "loaded_at").alias("moment")
    entry_keys = ["entry_id", "org_unit", "level4", "amount"]
    arrivals = (
        feed.select(*entry_keys, loaded_at_micros).dropna().filter(col("amount") != 0)
    )
    period = call_function("div", col("moment") - pmod("moment", lit(span)), lit(span))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        arrival_ranges = batch.groupBy(*entry_keys, period.alias("period")).agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        ranges_table = ShardedTable(draft, "sightings", arrival_ranges.schema, "period")
        existing_ranges = ranges_table.read_near(
            batch.select(_explode_adjacent_periods(period).alias("period"))
        )
        new_ranges = ranges_table.append(arrival_ranges)

        all_ranges = union_by_name(
            existing_ranges, new_ranges.withColumn("is_new", lit(True))
        )
        pairs = materialize(find_reversal_pairs(all_ranges, span).distinct())
        pairs_table = ShardedTable(draft, "pairs", pairs.schema, "reversal_entry_id")
        pairs_table.append(
            pairs.join(pairs_table.read_near(pairs), pairs.columns, "left_anti")
        )

    return publish_batches(arrivals, store, process_batch)


def find_reversal_pairs(arrival_ranges: DataFrame, span: int) -> DataFrame:
    """Pair negative and positive entries within ``span`` microseconds, where either ``is_new``.

    Each join key yields the Cartesian product of its two sides, which Spark cannot predict from the
    input size. To avoid skew, both sides are counted and each key is salted into small grid tiles.
    """
    amount = col("amount")
    originals = arrival_ranges.filter(amount > 0)
    reversals = arrival_ranges.filter(amount < 0).withColumn("amount", -amount)
    reversals = reversals.withColumn("period", _explode_adjacent_periods(col("period")))
    combined = union_by_name(reversals.withColumn("is_reversal", lit(True)), originals)
    grid_sizes = combined.groupBy(*_MATCH_KEYS).agg(
        ceil(count("is_reversal") / _TILE_SIZE).alias("rows"),
        ceil(count_if(isnull("is_reversal")) / _TILE_SIZE).alias("columns"),
        bool_or("is_new").alias("has_new"),
    )
    grid_sizes = materialize(
        grid_sizes.filter(col("has_new") & (least("rows", "columns") > 0))
    )
    salted_keys = [*_MATCH_KEYS, "row", "column"]
    num_partitions = int(
        arrival_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        salted = null_safe_join(df, grid_sizes, _MATCH_KEYS).select(
            *_MATCH_KEYS,
            struct("entry_id", "first", "last", "is_new").alias(f"in_{salt_axis}"),
            pmod(xxhash64("entry_id"), col(f"{salt_axis}s")).alias(salt_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        # An explicit partition count prevents AQE from coalescing the partitions.
        return salted.repartition(num_partitions, *salted_keys)

    reversal = col("in_row")
    original = col("in_column")
    time_gap = greatest(
        reversal["first"] - original["last"], original["first"] - reversal["last"]
    )
    return (
        salt_and_replicate(reversals, "row", "column")
        .join(salt_and_replicate(originals, "column", "row"), salted_keys)
        .filter((time_gap <= span) & (reversal["entry_id"] != original["entry_id"]))
        .filter(reversal["is_new"] | original["is_new"])
        .select(
            reversal["entry_id"].alias("reversal_entry_id"),
            original["entry_id"].alias("original_entry_id"),
        )
    )


def _explode_adjacent_periods(period: Column) -> Column:
    return explode(array(period - 1, period, period + 1))
