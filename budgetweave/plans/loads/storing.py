"""Atomic, idempotent writes of a single load or batch to a table store."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from budgetweave.functions.money import sum_or_zero, sum_or_null
from budgetweave.operators import forecast, ledger, plan, submissions
from budgetweave.operators.deliveries import loaded_between
from budgetweave.operators.joins import null_safe_join, union_by_name
from budgetweave.operators.mapping import normalize_mapping
from budgetweave.scope import DEFAULT_CHART, Chart
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import TableStore, partition_values
from budgetweave.sources.workspace import COMPACT_CODEC, materialize, scratch_scope

SOURCE_TABLES = ("ledger_entries", "plan_expense", "plan_revenue")
POSTING_COLUMNS = (
    "entry_id",
    "posting_date",
    "year_num",
    "month_num",
    "flow",
    "group_name",
    "level4",
    "org_unit",
    "amount",
    "loaded_at",
)

BUDGET_LINE_COLUMNS = (
    "snapshot_name",
    "year_num",
    "month_num",
    "flow",
    "group_name",
    "org_unit",
    "initiative",
    "action_name",
    "nature_code",
    "nature",
    "amount",
)

_MAX_FOLDER_LABEL_LENGTH = 100


def store_sources(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish the ledger and plans atomically and return control totals (row counts and sums).

    The ledger is aggregated by day and the plans by year. A null day or year gets its own row.
    """
    with store.publishing() as txn:
        stored_tables = [
            txn.replace(name, df).withColumn("table_name", lit(name))
            for name, df in tables.items()
        ]
        year = coalesce("year_num", F.year("posting_date")).alias("year_num")
        totals = (
            union_by_name(*stored_tables)
            .groupBy("table_name", year, "posting_date")
            .agg(count("*").alias("row_count"), sum_or_null("amount").alias("amount"))
        )
        return txn.replace("control_totals", totals)


def store_parsed_lines(store: TableStore, kind: str, lines: DataFrame) -> DataFrame:
    """Overwrite ``<kind>_records`` and ``<kind>_set_aside``, and return the valid records."""
    with scratch_scope(), store.publishing() as txn:
        materialized_lines = materialize(lines)
        txn.replace(f"{kind}_set_aside", submissions.set_aside(materialized_lines))
        return txn.replace(
            f"{kind}_records", submissions.get_valid_records(materialized_lines)
        )


def store_postings(
    store: TableStore, raw_entries: DataFrame, chart: Chart = DEFAULT_CHART
) -> DataFrame:
    """Overwrite ``postings`` (partitioned by year) and ``ledger_set_aside``.

    No rows are shuffled or dropped.
    """
    with store.publishing() as txn:
        txn.replace(
            "ledger_set_aside", ledger.get_rejected_postings(raw_entries, chart)
        )
        postings = ledger.postings(raw_entries, chart).select(*POSTING_COLUMNS)
        return txn.replace("postings", postings, partition_by="year_num")


def store_snapshots(
    store: TableStore, plan_df: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Overwrite each input snapshot's partition in ``budget_lines`` and ``plan_set_aside``."""
    partition_col = "snapshot_key"
    snapshot_names = plan_df.select("snapshot_name").distinct()
    with scratch_scope(), store.publishing() as txn:
        snapshot_keys = materialize(
            snapshot_names.withColumn(partition_col, _snapshot_partition_key())
        )
        partitions = partition_values(snapshot_keys, partition_col)
        keyed_plan = null_safe_join(plan_df, snapshot_keys, ["snapshot_name"])
        lines = plan.build_budget_lines(keyed_plan, normalize_mapping(mapping)).select(
            *BUDGET_LINE_COLUMNS, partition_col
        )
        txn.replace_partitions("budget_lines", lines, partition_col, partitions)
        txn.replace_partitions(
            "plan_set_aside",
            plan.find_rejected_lines(keyed_plan, mapping),
            partition_col,
            partitions,
        )
    return store.read("budget_lines").drop(partition_col)


def _snapshot_partition_key() -> Column:
    """Build a path-safe partition key from the snapshot name.

    The raw name may be empty, too long or contain any character. The hash identifies the snapshot;
    the prefix is only for readability.
    """
    sanitized_name = regexp_replace("snapshot_name", r"\W+", "_")
    prefix = when(length(sanitized_name) <= _MAX_FOLDER_LABEL_LENGTH, sanitized_name)
    return concat_ws("-", prefix, F.hex(xxhash64("snapshot_name")))


def merge_entries(store: TableStore, raw_entries: DataFrame) -> None:
    """Upsert ledger rows into ``entries``, ignoring older or duplicate versions.

    New entries are appended, and only shards containing a superseded version are rewritten. An
    entry with a single version is shuffled once, when it is partitioned into its shard.
    """
    with scratch_scope(), store.publishing() as txn:
        entries_table = ShardedTable(txn, "entries", raw_entries.schema, "entry_id")
        # Materialize to read the source only once, since it may change between reads.
        batch = materialize(raw_entries, COMPACT_CODEC)
        # Ties between stored and incoming rows go to the stored row, since true sorts after null.
        existing_entries = entries_table.read_near(batch).withColumn(
            "is_stored", lit(True)
        )
        latest_entries = ledger.get_latest_entries(
            union_by_name(batch, existing_entries)
        )
        upserts = latest_entries.filter(col("is_stored").isNull()).drop("is_stored")
        stale_shards = entries_table.holding(upserts, "entry_id")
        rows_to_write = (
            ledger.get_latest_entries(
                union_by_name(upserts, entries_table.read(stale_shards))
            )
            if stale_shards
            else upserts
        )
        entries_table.replace(stale_shards, rows_to_write, upserts.count())


def merge_forecast_files(store: TableStore, files: DataFrame) -> None:
    """Upsert files into ``unit_forecasts``, keeping withdrawals as null-amount tombstones."""
    records = submissions.get_valid_records(submissions.parse_forecast_files(files))
    with scratch_scope(), store.publishing() as txn:
        forecasts_table = ShardedTable(
            txn, "unit_forecasts", records.schema, xxhash64("org_unit")
        )
        forecasts_table.merge(records, forecast.last_word)


def refresh_actuals(
    store: TableStore,
    raw_entries: DataFrame,
    cutoff: date | None = None,
    chart: Chart = DEFAULT_CHART,
) -> None:
    """Incrementally update ``monthly_actuals`` with unprocessed rows loaded before ``cutoff``.

    The store tracks a checksum per load date. Dates with a new or changed checksum are processed,
    so late-arriving rows are counted even long after their ``loaded_at``. A correction must retract
    the entry's previous contribution, so applied versions are recorded in ``counted_versions``,
    which also makes reprocessing idempotent. Both tables and the checksums are committed atomically.
    """
    eligible_entries = raw_entries.filter(loaded_between(None, cutoff)).drop(
        "org_unit", "memo"
    )
    load_date = col("loaded_at").cast("date").cast("string")
    checksum = concat_ws(":", count("*"), bit_xor(xxhash64("entry_id", "loaded_at")))
    checksums = dict(eligible_entries.groupBy(load_date).agg(checksum).collect())
    applied_checksums = store.progress.get("applied_days", {})
    changed_dates = sorted(
        load_date
        for load_date, checksum in checksums.items()
        if applied_checksums.get(load_date) != checksum
    )
    if not changed_dates and store.has("monthly_actuals"):
        return
    changed_dates_df = raw_entries.sparkSession.range(1).select(
        explode(split(lit(",".join(changed_dates)), ","))
    )
    batch = eligible_entries.filter(
        loaded_between(min(changed_dates, default=None), None)
    )
    batch = batch.join(
        broadcast(changed_dates_df), load_date == col("col"), "left_semi"
    )

    with scratch_scope(), store.publishing(
        applied_days=applied_checksums | checksums
    ) as txn:
        versions_table = ShardedTable(txn, "counted_versions", batch.schema, "entry_id")
        entry_ids = batch.select("entry_id").distinct()
        applied_versions = versions_table.read_near(batch).join(
            entry_ids, "entry_id", "left_semi"
        )
        previous_entries = materialize(ledger.get_latest_entries(applied_versions))
        latest_entries = versions_table.append(
            ledger.get_latest_entries(union_by_name(batch, previous_entries))
        )
        deltas = union_by_name(
            _compute_signed_deltas(latest_entries, 1, chart),
            _compute_signed_deltas(previous_entries, -1, chart),
        )
        totals = (
            union_by_name(deltas, store.read_or_empty("monthly_actuals", deltas.schema))
            .groupBy("flow", "group_name", "year_num", "month_num")
            .agg(
                sum_or_zero("amount").alias("amount"),
                F.sum("entry_count").alias("entry_count"),
            )
        )
        txn.replace("monthly_actuals", totals.filter(col("entry_count") > 0))


def _compute_signed_deltas(entries: DataFrame, sign: int, chart: Chart) -> DataFrame:
    return ledger.postings(entries, chart).select(
        "flow",
        "group_name",
        "year_num",
        "month_num",
        (col("amount") * sign).alias("amount"),
        lit(sign).alias("entry_count"),
    )
