"""Range-sharded tables whose incremental update cost is roughly proportional to the batch size.

Each table is a set of files, or *shards*, each sorted by a numeric key. The store tracks each
shard's min and max key, so a batch reads and rewrites only the shards whose range contains one of
its keys. The ranges adapt to the data distribution, so keys may be dense or sparse.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    split,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from budgetweave.sources.store import Draft, Shard
from budgetweave.sources.workspace import materialize

_MIN_ROWS_PER_SHARD = 4096
_MAX_SMALL_SHARDS = 8
_MAX_KEY = 2**63 - 1


class ShardedTable:
    """A table in a draft, with the given ``name`` and ``schema``, sharded by a long-typed ``key``."""

    def __init__(
        self, draft: Draft, name: str, schema: StructType, key: Column | str
    ) -> None:
        self._draft = draft
        self._name = name
        self._schema = schema.toNullable()
        self._key = zeroifnull(key).cast("long")

    def near(self, df: DataFrame) -> list[Shard]:
        """Return the shards whose key range contains at least one key in ``df``."""
        shards = self._draft.shards(self._name)
        if not shards:
            return []
        upper_bounds = {shard.high + 1 for shard in shards if shard.high < _MAX_KEY}
        boundaries = sorted(upper_bounds | {shard.low for shard in shards})
        # Bucket the keys by shard boundary, so only one row is collected per non-empty bucket.
        bucket_rows = (
            df.select(_count_boundaries_up_to(self._key, boundaries))
            .distinct()
            .collect()
        )
        bucket_ids = sorted(bucket_id for (bucket_id,) in bucket_rows)
        return [
            shard
            for shard in shards
            if bisect_left(bucket_ids, bisect_right(boundaries, shard.low))
            < bisect_right(bucket_ids, bisect_right(boundaries, shard.high))
        ]

    def holding(self, df: DataFrame, join_key: str) -> list[Shard]:
        """Return shards with rows matching ``df`` on ``join_key``, which must determine the shard key."""
        candidate_shards = self.near(df)
        if not candidate_shards:
            return []
        stored_df = self.read(candidate_shards).select(join_key, "_metadata.file_name")
        matched_files = (
            stored_df.join(df, join_key, "left_semi")
            .select("file_name")
            .distinct()
            .collect()
        )
        file_names = {name for (name,) in matched_files}
        return [
            shard
            for shard in candidate_shards
            if shard.file.rpartition("/")[2] in file_names
        ]

    def read(self, shards: Collection[Shard]) -> DataFrame:
        """Read the given shards."""
        return self._draft.store.scan(
            self._name, self._schema, [shard.file for shard in shards]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the shards that may contain a key in ``df``."""
        return self.read(self.near(df))

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the materialized rows."""
        df = materialize(df)
        self.replace([], df, df.count())
        return df

    def merge(self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Merge in ``df``, applying ``reduce_fn`` to it and then to its union with the stored rows."""
        df = materialize(reduce_fn(df))
        affected_shards = self.near(df)
        self.replace(
            affected_shards,
            reduce_fn(self.read(affected_shards).unionByName(df)),
            df.count(),
        )

    def replace(
        self, shards: Collection[Shard], df: DataFrame, num_added_rows: int
    ) -> None:
        """Replace ``shards`` with ``df``, which has approximately ``num_added_rows`` more rows.

        The target shard size scales with the square root of the table's row count, to limit both
        file count and file size. Small shards are compacted once there are ``_MAX_SMALL_SHARDS``.
        """
        existing_shards = self._draft.shards(self._name)
        rows_per_shard = max(
            32 * isqrt(num_added_rows + _count_rows(existing_shards)),
            _MIN_ROWS_PER_SHARD,
        )
        retained_shards = set(existing_shards) - set(shards)
        small_shards = {
            shard for shard in retained_shards if 2 * shard.rows < rows_per_shard
        }
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if len(small_shards) >= _MAX_SMALL_SHARDS:
            df, retained_shards = (
                df.union(self.read(small_shards)),
                retained_shards - small_shards,
            )

        num_files = (
            num_added_rows + _count_rows(existing_shards) - _count_rows(retained_shards)
        ) // rows_per_shard + 1
        # Salt with a row hash so that a skewed key can be split across shards.
        partitioned_df = df.repartitionByRange(
            num_files, self._key, xxhash64(*df.columns)
        )
        sorted_df = partitioned_df.sortWithinPartitions(self._key)
        self._draft.write_shards(self._name, sorted_df, self._key, retained_shards)


def _count_rows(shards: Collection[Shard]) -> int:
    return sum(shard.rows for shard in shards)


def _count_boundaries_up_to(key: Column, boundaries: list[int]) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``key``, using binary search."""
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast("array<long>")
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, count + stride - 1) <= key, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
