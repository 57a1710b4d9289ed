"""Hourly fetch counts per feed, by the time responses were received, with a watermark.

Responses are counted in one-hour windows of `fetched_at`, each response_id once. The watermark
trails the latest `fetched_at` of earlier batches by `lateness`; a response that arrives when the
watermark has passed its hour is dropped. Hours that the watermark has passed are final; the others
are returned with what has arrived so far. Each micro batch stores one small row per new response,
without its body, in a folder of its own, so a replayed batch replaces what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.streaming.ingest_stream import _read_or_empty, response_stream

COUNTED_SCHEMA = (
    "response_id long, source string, fetched_at timestamp, window_start timestamp, "
    "window_end timestamp, failed boolean, batch long"
)


def _watermark(counted: DataFrame, lateness: str) -> DataFrame:
    """One row: the latest `fetched_at` less the lateness, null if there is none."""
    return counted.agg((F.max("fetched_at") - F.lit(lateness).cast("interval")).alias("watermark"))


def store_counted_responses(batch: DataFrame, batch_id: int, store_path: str, lateness: str) -> None:
    """Store the batch's responses that are neither late nor counted yet. Failed ones have no status
    or 400 and above."""
    before = _read_or_empty(batch.sparkSession, store_path, COUNTED_SCHEMA).where(F.col("batch") < batch_id)
    failed = F.col("status").isNull() | (F.col("status") >= 400)
    hourly = batch.select(
        "response_id", "source", "fetched_at", F.window("fetched_at", "1 hour").alias("w"), failed.alias("failed")
    )
    in_time = hourly.crossJoin(F.broadcast(_watermark(before, lateness))).where(
        "watermark is null or w.end > watermark"
    )
    first = F.min(F.struct("fetched_at", "source", "w", "failed")).alias("first")
    new = in_time.groupBy("response_id").agg(first).join(before.select("response_id"), "response_id", "left_anti")
    rows = new.select(
        "response_id", "first.source", "first.fetched_at", F.col("first.w.start").alias("window_start"),
        F.col("first.w.end").alias("window_end"), "first.failed",
    )
    rows.write.mode("overwrite").parquet(f"{store_path}/batch={batch_id}")


def windowed_fetch_counts(counted: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per feed and hour: responses, failed responses, and whether the watermark has passed the hour."""
    hours = counted.groupBy("source", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count(F.when(F.col("failed"), 1)).alias("n_failures")
    )
    return hours.crossJoin(F.broadcast(_watermark(counted, lateness))).select(
        "source", "window_start", "window_end", "n_responses", "n_failures",
        (F.col("window_end") <= F.col("watermark")).alias("is_final"),
    )


def run_fetch_counts_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count every response available under `source_path` in hourly windows, then stop; returns all
    windows so far, with is_final false for those that later responses can still change."""
    store_path = f"{out_dir}/counted"
    query = (
        response_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, batch_id: store_counted_responses(df, batch_id, store_path, lateness)
        )
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return windowed_fetch_counts(_read_or_empty(spark, store_path, COUNTED_SCHEMA), lateness)
