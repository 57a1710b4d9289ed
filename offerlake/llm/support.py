"""Helpers shared by the corpus jobs: stored tables, per-process state, positions in a group."""

from __future__ import annotations

import pickle
import sys
import types
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.storage import new_job_dir

#: Rows that one window of `with_positions` numbers at most, on average.
POSITION_BLOCK_ROWS = 50_000
#: Buckets that Spark allows in a table by default.
MOST_BUCKETS = 100_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table under the shared folder and read it back: lineage ends there, so a lost
    executor never repeats the work before it."""
    spark = df.sparkSession
    path = new_job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, key: str, job: str) -> DataFrame:
    """The same, but cut into buckets of `key`: joins and groups on that column read the table where
    it lies instead of shuffling it."""
    spark = df.sparkSession
    path, name = new_job_dir(spark, job), f"offerlake_{uuid.uuid4().hex}"
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_BUCKETS)
    writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", path)
    writer.bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"drop table {name}")  # only the catalog entry: the files lie outside the warehouse
    return table


def worker_state(key: str, build: Callable[[], Any]) -> Any:
    """State that a Python worker process keeps between tasks, such as a loaded tokenizer, until another
    state is asked for: a worker never holds two. Functions travel to executors by value, so their
    module's globals don't outlive a task."""
    store = sys.modules.setdefault("_offerlake_worker", types.ModuleType("_offerlake_worker"))
    if getattr(store, "key", None) != key:
        store.state = None  # free the old one before the new one is built
        store.key, store.state = key, build()
    return store.state


def shipped(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """A model sent to every executor once; the result loads it there. It travels with its class, so
    executors need no copy of the package."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(sent.value)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def bounded_sample(docs: DataFrame, among: DataFrame, limit: int) -> DataFrame:
    """Rows of `docs` for at most `limit` rows of `among`, drawn by a hash of doc_id. Only ids are
    ordered, and the ids that join the texts are as few as the limit says."""
    ids = among.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(ids), "doc_id")


def with_positions(df: DataFrame, group: list[str], by: Column, rows: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order drawn from `by`.

    A group may hold any share of the rows: it is numbered in blocks, and each block starts where
    the counts of the blocks before it end. `rows` is the table's row count.
    """
    blocks = max(1, -(-rows // POSITION_BLOCK_ROWS))
    cut = df.withColumn("_block", F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int"))
    within = Window.partitionBy(*group, "_block").orderBy(by)
    if blocks == 1:
        return cut.withColumn(name, F.row_number().over(within).cast("long") - 1).drop("_block")
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*group, "_block").count()
        .select(*group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    numbered = cut.withColumn("_row", F.row_number().over(within))
    joined = numbered.join(starts, [*group, "_block"])
    return joined.withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_block", "_start", "_row")
