"""Helpers for collecting Spark task metrics from event logs and generating benchmark ledgers."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, sha2, timestamp_add, translate

from budgetweave.sources.tables import read_table
from tests.tables import entry, make_df


@dataclass
class Cost:
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Cost]:
    """Measure shuffle bytes written and peak task memory. The result is populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{uuid4().hex}"
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    cost = Cost()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield cost
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            cost.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            cost.task_memory = max(cost.task_memory, metrics["Peak Execution Memory"])


def write_ledger(
    spark: SparkSession, folder: Path, num_entries: int, **columns: Column
) -> str:
    """Write a ledger with synthetic memos in which every hundredth entry is duplicated."""
    entry_id = col("entry_id")
    ids_df = (
        spark.range(num_entries)
        .union(spark.range(0, num_entries, 100))
        .toDF("entry_id")
    )
    df = ids_df.crossJoin(make_df(spark, "ledger_entries", [entry(0)]).drop("entry_id"))
    defaults = {
        "memo": translate(sha2(entry_id.cast("string"), 512), "abcdef", "+-*/.,"),
        "loaded_at": timestamp_add(
            "DAY", (entry_id % 60 - 30).cast("int"), "loaded_at"
        ),
    }
    df.withColumns(defaults | columns).coalesce(1).write.parquet(
        f"{folder}/ledger_entries.parquet"
    )
    return str(folder)


def measure_ledger_shuffle_bytes(spark: SparkSession, folder: Path) -> int:
    """Return the bytes written by one full shuffle of the ledger in ``folder``."""
    with measured(spark, folder) as cost:
        df = read_table(spark, str(folder), "ledger_entries").repartition("entry_id")
        df.write.format("noop").mode("append").save()
    return cost.shuffled_bytes
