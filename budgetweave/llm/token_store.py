"""Storage for a tokenized corpus as ORC files in ascending ``doc_id`` order.

A store is a directory with two ORC tables. ``tokens`` has one row per document and one file per
*shard*, a range of ids. ``shards`` records the global token offset of each shard. It is written
last, so a partially written store cannot be read.

ORC stores the token ids as run-length encoded integers. Stripes are small, so that many tasks can
read one file, and they carry row indexes and Bloom filters on ``doc_id``, so that predicate
pushdown on that column skips files, stripes and row groups using metadata alone.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64

from budgetweave.llm import corpus
from budgetweave.llm.arrays import build_list_array, split_batches
from budgetweave.llm.tokenizing import DocumentEncoder
from budgetweave.operators.ordered import with_running_sums

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"


def write_tokens(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize the documents and write them to a new store. Fails if the store already exists.

    Null or empty text is encoded as just the end-of-document id. Every row is stored, including
    duplicates. Rows with the same ``doc_id`` are ordered by a hash of their text, and null ids sort
    first. There is one shard per shuffle partition. ``index_stride`` is the number of rows per
    index entry.
    """
    # The last sort key lets large groups of identical rows be split across shards, avoiding skew.
    sort_keys = ["doc_id", xxhash64("text"), "copy"]
    texts = corpus.select_texts(docs).withColumn("copy", monotonically_increasing_id())
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("copy")
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = sorted_texts.mapInArrow(partial(_encode_shard, encoder), _TOKENS_SCHEMA)
    tokens.write.options(**options).orc(f"{path}/tokens")

    stored_tokens = docs.sparkSession.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shard_sizes = stored_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_ends = with_running_sums(
        shard_sizes, [], ["shard"], {"end": col("shard_tokens")}
    )
    shard_start = (col("end") - col("shard_tokens")).alias("shard_start")
    shard_ends.select("shard", shard_start, "shard_tokens").write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    # Safe to broadcast: two numbers per task that wrote the store, regardless of row count.
    return tokens.join(broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _encode_shard(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(token_ids, offsets),
            }
        )
        tokens_written += len(token_ids)
