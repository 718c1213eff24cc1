"""Tests for atomic table publishing and the shared directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from budgetweave.sources.store import TableStore
from budgetweave.sources.workspace import materialize, scratch_scope, shared_folder
from tests.comparing import assert_same_rows


def _make_years_df(spark, *rows):
    return spark.createDataFrame(rows, "year_num int, note string")


def test_failed_transaction_publishes_no_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("first", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.publishing(step=2) as draft:
        draft.replace("first", spark.range(5))
        draft.replace("second", spark.range(5))
        raise ZeroDivisionError

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_same_rows(reader.read("first"), [(0,)])
        assert not reader.has("second")
        assert reader.progress == {}


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.publish(
        "notes", _make_years_df(spark, (1, "old"), (2, "old"), (11, "old")), "year_num"
    )
    with store.publishing() as draft:
        draft.replace_partitions(
            "notes", _make_years_df(spark, (1, "new")), "year_num", [1, 2]
        )
        draft.append("notes", _make_years_df(spark, (11, "more")), "year_num")

    reopened = TableStore(spark, str(tmp_path))
    assert_same_rows(reopened.read("notes"), [(1, "new"), (11, "old"), (11, "more")])
    assert_same_rows(reopened.read("notes", [1]), [(1, "new")])
    assert reopened.read("notes", [2]).dtypes == [
        ("year_num", "int"),
        ("note", "string"),
    ]


def test_publish_preserves_reader_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    snapshot_df = TableStore(spark, str(tmp_path)).publish("numbers", spark.range(2))
    TableStore(spark, str(tmp_path)).publish("numbers", spark.range(9))
    assert snapshot_df.count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_is_superseded_once_all_partitions_are_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("notes", _make_years_df(spark, (1, "old"), (2, "old")), "year_num")
    first_write_dir = str(Path(store.folders("notes")[0]).parent)
    for year, superseded in ((1, []), (2, [first_write_dir])):
        with store.publishing() as draft:
            draft.replace_partitions(
                "notes", _make_years_df(spark, (year, "new")), "year_num", [year]
            )
        assert store.superseded_folders() == superseded


def test_stale_writer_cannot_overwrite_newer_version(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    TableStore(spark, str(tmp_path)).publish("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_store.publish("numbers", spark.range(9))
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 2


def test_reading_unknown_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="absent"):
        TableStore(spark, str(tmp_path)).read("absent")


def test_scratch_scope_deletes_only_files_materialized_inside_it(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
