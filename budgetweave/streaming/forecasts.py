"""Track revisions to each unit's forecasts as their files are ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from budgetweave.operators.forecast import UNIT_KEY, filter_complete_keys
from budgetweave.operators.submissions import (
    RECORD_ORDER,
    get_valid_records,
    parse_forecast_files,
    set_aside,
)
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import Draft, TableStore
from budgetweave.sources.workspace import materialize
from budgetweave.streaming.feeds import publish_batches


def forecast_revisions(files: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``revisions``, and quarantine malformed files and lines in ``set_aside``.

    Each forecast's first and last records are stored in full with their save time, so late-arriving
    files are ordered correctly. Read the table with :func:`summarise_revisions`.
    """

    def merge_revisions(df: DataFrame) -> DataFrame:
        return df.groupBy(*UNIT_KEY).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("file_count").alias("file_count"),
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        lines = materialize(parse_forecast_files(batch))
        record = struct(*RECORD_ORDER, "amount")
        file_revisions = (
            filter_complete_keys(get_valid_records(lines))
            .groupBy(*UNIT_KEY, "file_id")
            .agg(F.min(record).alias("first"), F.max(record).alias("last"))
            .select(*UNIT_KEY, "first", "last", lit(1).alias("file_count"))
        )
        revisions_table = ShardedTable(
            draft,
            "revisions",
            merge_revisions(file_revisions).schema,
            xxhash64("org_unit"),
        )
        revisions_table.merge(file_revisions, merge_revisions)
        rejected = set_aside(lines)
        ShardedTable(draft, "set_aside", rejected.schema, "file_id").append(rejected)

    return publish_batches(files, store, process_batch)


def summarise_revisions(store: TableStore) -> DataFrame:
    """Return each forecast's first and current amount, last save time and file count."""
    return store.read("revisions").select(
        *UNIT_KEY,
        col("first.amount").alias("first_amount"),
        col("last.amount").alias("current_amount"),
        col("last.saved_at").alias("last_saved_at"),
        "file_count",
    )
