"""Tests for sharded tables: batch cost scales with batch size and file counts stay bounded."""

from pyspark.sql.functions import explode, lit

from budgetweave.plans.loads.storing import merge_entries
from budgetweave.sources.shards import ShardedTable
from budgetweave.sources.store import TableStore
from tests.comparing import assert_same_rows
from tests.tables import entry, make_df


def test_small_merge_rewrites_only_shard_with_updated_row(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    merge_entries(store, make_df(spark, "ledger_entries", map(entry, range(60_000))))
    initial_shards = set(store.folders("entries"))
    batch = [
        entry(7, amount=1, loaded="2026-02-01"),
        entry(30_000),
        entry(60_000, amount=2),
    ]
    merge_entries(store, make_df(spark, "ledger_entries", batch))

    assert (
        len(initial_shards) == 8
        and len(initial_shards - set(store.folders("entries"))) == 1
    )
    counts = store.read("entries").groupBy("amount").count()
    assert_same_rows(counts, [(1, 1), (2, 1), (100, 59_999)])


def test_small_appends_are_compacted_and_readable_by_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    keys = [*range(0, 170, 10), -(2**63), 2**63 - 1]

    def make_ids_df(*ids):
        return spark.range(1).select(
            explode(lit(list(ids)).cast("array<long>")).alias("id")
        )

    for key in keys:
        with store.publishing() as draft:
            table = ShardedTable(draft, "numbers", make_ids_df(key).schema, "id")
            table.append(make_ids_df(key))
        assert len(store.folders("numbers")) <= 8

    assert_same_rows(store.read("numbers"), [(key,) for key in keys])
    assert_same_rows(
        table.read_near(make_ids_df(*keys[-2:], -1, 161)), [(key,) for key in keys[-2:]]
    )
