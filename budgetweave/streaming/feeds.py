"""Read a folder as a stream, publish each batch exactly once, and replay history.

A batch's changes and its batch ID are committed atomically, so writes are idempotent: a batch that
Spark retries after a failure is either applied for the first time or skipped. The stream's
checkpoint is kept in the store so that their batch IDs stay in sync.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from budgetweave.operators.deliveries import batch_number
from budgetweave.sources.filesystem import SharedPath
from budgetweave.sources.store import Draft, TableStore, partition_values
from budgetweave.sources.workspace import COMPACT_CODEC, materialize, scratch_scope

StreamJob = Callable[[DataFrame, TableStore], DataStreamWriter]
BatchHandler = Callable[[Draft, DataFrame], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or any of its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def publish_batches(
    stream: DataFrame, store: TableStore, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` once per batch to update the store's tables."""
    return _build_batch_writer(stream, store, handler, prepare=lambda batch: batch)


def publish_totals(
    totals: DataFrame, store: TableStore, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that passes an aggregation's complete result to ``handler`` after each batch.

    Evaluating a streaming aggregation updates its state, so it is materialized once per batch.
    """
    return _build_batch_writer(totals, store, handler, prepare=materialize).outputMode(
        "complete"
    )


def _build_batch_writer(
    stream: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            prepared_batch = prepare(batch)
            if batch_id > store.progress.get("batch_id", -1):
                with store.publishing(batch_id=batch_id) as draft:
                    handler(draft, prepared_batch)

    checkpoint = str(store.path / "_checkpoint")
    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query, optionally with fewer state partitions than the session's shuffle partitions.

    Every state partition commits files in every batch, which is wasteful for a few thousand keys.
    """
    session_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, state_partitions or session_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, session_partitions)


def replay(
    history: DataFrame,
    arrival_order: Column,
    job: StreamJob,
    store: TableStore,
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Backfill a job by streaming historical rows through it in ``arrival_order``.

    The rows are staged in batches in the store's backlog, then moved to ``<store>/feed`` one batch
    at a time. A later replay first drains any remaining backlog, then processes the rows added to
    ``history`` since. The live job can take over by reading the same feed.
    """
    spark, feed_dir = store.spark, store.path / "feed"
    feed_dir.make_folder()
    writer = job(read_feed(spark, str(feed_dir), history.schema), store).trigger(
        availableNow=True
    )

    def drain_backlog() -> None:
        backlog_dir = SharedPath(spark, *store.folders("backlog"))
        for name in _list_batch_folders(backlog_dir):
            (backlog_dir / name).move_to(feed_dir / f"replayed-{uuid4().hex}")
            start(spark, writer, state_partitions).awaitTermination()

    unprocessed = history
    if store.has("backlog"):
        if feed_dir.names():
            start(spark, writer, state_partitions).awaitTermination()
        drain_backlog()
        processed = spark.read.schema(history.schema).parquet(
            str(feed_dir), recursiveFileLookup=True
        )
        unprocessed = materialize(history.exceptAll(processed))
        if unprocessed.isEmpty():
            return
    with store.publishing() as draft:
        _write_backlog(
            unprocessed, arrival_order, num_batches, draft.export_folder("backlog")
        )
    drain_backlog()


def _write_backlog(
    history: DataFrame, arrival_order: Column, num_batches: int, path: str
) -> None:
    """Write each batch with a separate scan, since a partitioned write would sort all the rows."""
    batch_id_col = batch_number(history, arrival_order, num_batches)
    # A job publishes its tables with its first batch, so even an empty history needs one.
    for batch_id in partition_values(
        history.select(batch_id_col.alias("batch")), "batch"
    ) or [0]:
        history.filter(batch_id_col == batch_id).write.parquet(
            f"{path}/batch={batch_id}", compression=COMPACT_CODEC
        )


def _list_batch_folders(backlog_dir: SharedPath) -> list[str]:
    names = [name for name in backlog_dir.names() if name.startswith("batch=")]
    return sorted(names, key=lambda name: int(name.removeprefix("batch=")))
