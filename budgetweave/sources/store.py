"""Parquet storage for job output, with atomic multi-table commits.

Overwriting a Parquet directory in place deletes the old data before the new data is committed, and
cannot span multiple tables. Instead, every write goes to a new directory, and a run commits by
adding one small manifest that lists the active directories::

    <store>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <store>/_manifests/<number>.json

A failed run writes no manifest, so readers keep seeing the previous version. Nothing is deleted.
A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.workspace import shared_folder

Partitions = Collection[int | str]

_log = logging.getLogger(__name__)


class Shard(NamedTuple):
    """One data file of a table, with its min key, max key and row count."""

    file: str
    low: int
    high: int
    rows: int


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the distinct values of a partition column, one per output directory."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _filter_partition_folders(folders: list[str], partitions: Partitions) -> list[str]:
    requested_values = {str(value) for value in partitions}
    return [
        folder for folder in folders if folder.rpartition("=")[2] in requested_values
    ]


class TableStore:
    """A snapshot of the tables published under one path, as of opening or this store's last commit."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Open the store at ``path``, or a new one in the shared directory if no path is given."""
        self.spark = spark
        self.path = SharedPath(
            spark, path or f"{shared_folder(spark)}/output-{uuid4().hex}"
        )
        self._manifests = self.path / "_manifests"
        self._manifest = {"number": 0, "tables": {}, "progress": {}}
        if manifest_names := [
            name for name in self._manifests.names() if name.endswith(".json")
        ]:
            self._manifest = json.loads(
                (self._manifests / manifest_names[-1]).read_text()
            )

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that the writing job committed through :meth:`publishing`."""
        return dict(self._manifest["progress"])

    def has(self, name: str) -> bool:
        """Return whether a table with this name has been published."""
        return name in self._manifest["tables"]

    def folders(self, name: str) -> list[str]:
        """Return a table's active data directories, or its file paths if the table is sharded."""
        return [
            f"{self.path}/{folder}"
            for folder in self._manifest["tables"][name]["folders"]
        ]

    def superseded_folders(self) -> list[str]:
        """Return the directories from earlier or failed writes that no current table references.

        A retention job may delete them when no writer is active and old readers have finished.
        """
        return [
            f"{self.path}/{name}/{write_folder}"
            for name, table_metadata in self._manifest["tables"].items()
            for write_folder in (self.path / name).names()
            if write_folder.startswith("write=")
            and not any(
                folder.startswith(f"{name}/{write_folder}")
                for folder in table_metadata["folders"]
            )
        ]

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a published table, optionally pruned to the given partitions."""
        if not self.has(name):
            raise LookupError(f"no table {name!r} has been published at {self.path}")
        table_metadata = self._manifest["tables"][name]
        folders = (
            table_metadata["folders"]
            if partitions is None
            else _filter_partition_folders(table_metadata["folders"], partitions)
        )
        return self.scan(name, StructType.fromJson(table_metadata["schema"]), folders)

    def read_or_empty(
        self, name: str, schema: StructType, partitions: Partitions | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table was never published."""
        if not self.has(name):
            return empty_table(self.spark, schema)
        return self.read(name, partitions)

    def scan(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        """Read the given directories of a table, whether or not they have been published."""
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    @contextmanager
    def publishing(self, **progress: Any) -> Iterator["Draft"]:
        """Yield a draft and atomically commit its writes with ``progress``, unless the block raises."""
        draft = Draft(self, dict(self._manifest["tables"]))
        yield draft
        version = self._manifest["number"] + 1
        manifest = {
            "number": version,
            "tables": draft.tables,
            "progress": self.progress | progress,
        }
        (self._manifests / f"{version:012d}.json").create_text(json.dumps(manifest))
        self._manifest = manifest
        _log.info(
            "published manifest %d of %s: %s",
            version,
            self.path,
            ", ".join(draft.tables),
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite and commit a single table, and return the stored rows."""
        with self.publishing() as draft:
            return draft.replace(name, df, partition_by)


class Draft:
    """Uncommitted changes to a store, not yet visible to readers. Writes return the rows written.

    A partition column must have low cardinality, and each value must be an integer or a plain word.
    """

    def __init__(self, store: TableStore, tables: dict[str, dict[str, Any]]) -> None:
        self.store = store
        self.tables = tables

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(name, df, partition_by, kept=[])

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(name, df, partition_by, kept=self._folders(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, partitions: Partitions
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        folders = self._folders(name)
        retained_folders = sorted(
            set(folders) - set(_filter_partition_folders(folders, partitions))
        )
        return self._write(name, df, partition_by, retained_folders)

    def shards(self, name: str) -> list[Shard]:
        """Return the shards of a table written by :meth:`write_shards`."""
        ranges = self.tables.get(name, {}).get("ranges", [])
        return [
            Shard(file, *stats)
            for file, stats in zip(self._folders(name), ranges, strict=True)
        ]

    def write_shards(
        self, name: str, df: DataFrame, key: Column, kept: Collection[Shard]
    ) -> None:
        """Write one shard per partition of ``df``, replacing all existing shards except ``kept``."""
        folder = self._new_folder(name)
        df.write.parquet(str(self.store.path / folder))
        by_file = self.store.scan(name, df.schema, [folder]).groupBy(
            "_metadata.file_name"
        )
        file_stats = by_file.agg(F.min(key), F.max(key), count("*")).collect()
        shards = sorted(
            [*kept, *(Shard(f"{folder}/{file}", *stats) for file, *stats in file_stats)]
        )
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [shard.file for shard in shards],
            "ranges": [shard[1:] for shard in shards],
        }

    def export_folder(self, name: str) -> str:
        """Register and return a new path for non-Parquet files, listed by :meth:`TableStore.folders`."""
        folder = self._new_folder(name)
        self.tables[name] = {"folders": [folder]}
        return f"{self.store.path}/{folder}"

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/write={uuid4()}"

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> DataFrame:
        folder = self._new_folder(name)
        output_path = self.store.path / folder
        df.write.parquet(str(output_path), partitionBy=partition_by)
        new_folders = [folder]
        if partition_by:
            new_folders = [
                f"{folder}/{entry}" for entry in output_path.names() if "=" in entry
            ]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": kept + new_folders,
        }
        return self.store.scan(name, df.schema, new_folders)
