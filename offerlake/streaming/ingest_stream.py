"""Continuous ingestion: land feeds as page responses arrive.

Responses arrive as Parquet files in a folder, in any order and split into any batches. Each micro
batch (`foreachBatch`, progress kept in a checkpoint) does:

1. store: append the batch's responses that are not stored yet (a response logged twice, or a batch
   replayed after a failure, is stored once), partitioned by source and run day;
2. re-land: for the feed-days the batch touches (the days of its runs), rebuild the ingestion from
   all stored responses of those days, each parsed once, and overwrite exactly those day partitions of the landing;
3. state: write a new snapshot of the per-day state (winner run, records landed, last batch) and
   append the failed requests of the re-landed days, tagged with the batch.

No response is ever dropped as late: a later attempt, a late page or a newly arrived rerun simply
makes its day affected again, and the day is replaced as a whole. The current views (landed rows,
counts, errors) read the latest state snapshot, so once every response has arrived they equal the
batch ingestion of the same responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlake.functions.windows import previous_utc_day
from offerlake.operators.runs import distinct_runs, valid_runs
from offerlake.plans.ingest import LANDED_COLUMNS
from offerlake.plans.ingest_job import stored_model
from offerlake.plans.reports import error_report
from offerlake.plans.sink import write_daily_ndjson

STORE_SCHEMA = (
    "response_id long, run_id long, source string, day date, page_no int, attempt int, "
    "fetched_at timestamp, status int, content_range string, body string"
)
RESPONSE_COLUMNS = (
    "response_id", "run_id", "source", "day", "page_no", "attempt", "fetched_at",
    "status", "content_range", "body",
)


def response_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The recorded responses under `source_path` (a Parquet file or folder) as a stream."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def store_new_responses(batch: DataFrame, feed_runs: DataFrame, store_path: str) -> None:
    """Append the responses of a batch that are not stored yet, with their run's day."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["response_id"])
    stored = _read(spark, store_path)
    if stored is not None:
        new = new.join(stored.select("response_id"), "response_id", "left_anti")
    run_days = distinct_runs(feed_runs).select("run_id", previous_utc_day("run_ts").alias("day"))
    rows = new.join(run_days, "run_id", "left").select(*RESPONSE_COLUMNS)
    # One file a day as a rule: without the hint every task would write one for each day.
    rows.hint("rebalance", "source", "day").write.mode("append").partitionBy("source", "day").parquet(store_path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


LANDED_SCHEMA = "run_id long, page_no int, pos int, payload string, source string, day date"
ERROR_SCHEMA = (
    "run_id long, source string, day date, page_no int, status int, request string, body_head string"
)


def current_state(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest snapshot of the per-day state: source, day, n_runs, winner_run_id, n_records,
    last_batch. `before` leaves out the snapshots of that batch and later ones: a batch that is
    replayed starts from what it started from the first time."""
    state = _read(spark, f"{out_dir}/state")
    if state is not None and before is not None:
        state = state.where(F.col("batch") < before)
        state = None if state.isEmpty() else state
    if state is None:
        return None
    latest = state.agg(F.max("batch").alias("batch"))
    return state.join(latest, "batch").drop("batch")


def _ingest_batch(
    batch: DataFrame, batch_id: int, feeds: DataFrame, feed_runs: DataFrame, out_dir: str
) -> None:
    spark = batch.sparkSession
    store_path = f"{out_dir}/responses"
    batch_runs = batch.select("run_id").distinct()
    runs = valid_runs(feeds, feed_runs)
    state = current_state(spark, out_dir, before=batch_id)
    if state is None:
        affected = runs.select("source", "day").distinct()
    else:
        affected = runs.join(batch_runs, "run_id", "left_semi").select("source", "day").distinct()
    # The touched days are fixed before anything is written: the store and the state change below.
    affected = affected.checkpoint(eager=True)

    store_new_responses(batch, feed_runs, store_path)

    day_runs = runs.join(affected, ["source", "day"], "left_semi").select("run_id")
    # Tables with a row for each day are broadcast, so that bodies and records stay where they are read.
    responses = spark.read.parquet(store_path).join(F.broadcast(affected), ["source", "day"], "left_semi")
    model = stored_model(feeds, feed_runs.join(day_runs, "run_id", "left_semi"), responses, out_dir)
    landed = model.landed
    (
        landed.hint("rebalance", "source", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "day")
        .parquet(f"{out_dir}/landed")
    )
    winners = model.day_runs.where(F.col("winner_run_id").isNotNull()).select(
        "source", "day", F.col("winner_run_id").alias("run_id")
    )
    stored_landed = _read_or_empty(spark, f"{out_dir}/landed", LANDED_SCHEMA).join(
        F.broadcast(winners), ["source", "day", "run_id"], "left_semi"
    )
    withdrawn = None
    if state is not None:  # days that had landed and no longer do
        had = state.where(F.col("winner_run_id").isNotNull()).select("source", "day")
        withdrawn = had.join(affected, ["source", "day"], "left_semi").join(winners, ["source", "day"], "left_anti")
    write_daily_ndjson(stored_landed.select(*LANDED_COLUMNS), f"{out_dir}/landing", withdrawn)

    errors = error_report(model).withColumn("batch", F.lit(batch_id))
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors/batch={batch_id}")

    counts = stored_landed.groupBy("source", "day").agg(F.count(F.lit(1)).alias("n_records"))
    fresh = (
        affected.join(model.day_runs, ["source", "day"], "left")
        .join(counts, ["source", "day"], "left")
        .select(
            "source",
            "day",
            F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
            "winner_run_id",
            F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
            F.lit(batch_id).cast("long").alias("last_batch"),
        )
    )
    kept = None if state is None else state.join(affected, ["source", "day"], "left_anti")
    snapshot = fresh if kept is None else kept.unionByName(fresh)
    snapshot.write.mode("overwrite").parquet(f"{out_dir}/state/batch={batch_id}")


def run_ingest_stream(
    spark: SparkSession,
    feeds: DataFrame,
    feed_runs: DataFrame,
    source_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every response available under `source_path`, then stop.

    Restarting with the same `out_dir` resumes from the checkpoint: batches already committed are
    not processed again, and a batch replayed after a failure stores nothing twice.
    """
    stream = response_stream(spark, source_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: _ingest_batch(df, batch_id, feeds, feed_runs, out_dir)
        )
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed rows of every feed-day as the latest state has them."""
    state = current_state(spark, out_dir)
    landed = _read_or_empty(spark, f"{out_dir}/landed", LANDED_SCHEMA)
    if state is None:
        return spark.createDataFrame([], LANDED_SCHEMA).select(*LANDED_COLUMNS)
    winners = state.where(F.col("winner_run_id").isNotNull()).select(
        "source", "day", F.col("winner_run_id").alias("run_id")
    )
    return landed.join(F.broadcast(winners), ["source", "day", "run_id"], "left_semi").select(*LANDED_COLUMNS)


def batch_counts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records landed per feed-day that was run, as the latest state has them."""
    state = current_state(spark, out_dir)
    if state is None:
        return spark.createDataFrame([], "source string, day date, n_records long")
    return state.select("source", "day", "n_records")


def error_report_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failed requests of the latest re-landing of each feed-day."""
    state = current_state(spark, out_dir)
    errors = _read(spark, f"{out_dir}/errors")
    cols = ["run_id", "source", "day", "page_no", "status", "request", "body_head"]
    if state is None or errors is None:
        return spark.createDataFrame([], ERROR_SCHEMA)
    latest = state.select("source", "day", F.col("last_batch").alias("batch"))
    return errors.join(latest, ["source", "day", "batch"], "left_semi").select(*cols)


def run_dedup_stream(
    spark: SparkSession,
    feed_runs: DataFrame,
    source_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store each arriving response once, partitioned by source and run day; returns the store."""
    stream = response_stream(spark, source_path, max_files_per_trigger)
    store_path = f"{out_dir}/responses"
    query = (
        stream.writeStream.foreachBatch(lambda df, _: store_new_responses(df, feed_runs, store_path))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = _read(spark, store_path)
    if stored is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return stored.select(*RESPONSE_COLUMNS)
