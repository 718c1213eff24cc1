"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from budgetweave.sources.filesystem import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Compression codec for intermediate results that are about as large as the input.
COMPACT_CODEC = "zstd"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="budgetweave-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a folder that lasts until the application or enclosing :func:`scratch_scope` ends."""
    folder = ScratchFolder(spark, shared_folder(spark), purpose)
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so a streaming job does not accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics, so it broadcasts the result exactly when it is small enough.
    """
    spark = frame.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def task_count(spark: SparkSession, num_items: int, items_per_task: int) -> int:
    """Return a task count that uses all cores and caps each task at about ``items_per_task``."""
    return max(spark.sparkContext.defaultParallelism, num_items // items_per_task + 1)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
