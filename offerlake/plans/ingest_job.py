"""Running the ingestion: store the parsed pages once, land every feed-day, write the reports.

Layout under the job folder:

    pages/          the kept, classified responses (records parsed, body head kept), one copy a run
    landing/        NDJSON, source=<source>/day=<YYYY-MM-DD>/part-*.txt
    landed/         the same rows as Parquet with run_id, page_no and pos, same partitions
    batch_counts/   records landed per feed-day that was run, zero included
    error_report/   failed requests with status and body head
    attempts/       (resumable runs) which copies of the pages are complete, and which are landed
    commits/        (resumable runs) the feed-days whose partitions are complete

Responses are read once, when `pages` is written; everything after reads that copy, so a retried
task or a second report never reads (or, for a live feed, asks) a page again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlake.plans.ingest import FeedIngest, IngestOutputs, LANDED_COLUMNS, store_classified
from offerlake.plans.reports import batch_counts, error_report
from offerlake.plans.sink import write_daily_ndjson

LANDED_SCHEMA = "run_id long, page_no int, pos int, payload string, source string, day date"


def _write_landed(landed: DataFrame, days: DataFrame, out_dir: str) -> DataFrame:
    """Store the landed rows as Parquet, then write the NDJSON landing from that copy.

    `days` names the (source, day) pairs of the batch. Both writes replace only the partitions
    present in `landed`. The Parquet write
    rebalances on (source, day): adaptive execution splits a day too large for one task and packs
    small days together. Returns the stored rows of this batch.
    """
    spark = landed.sparkSession
    (
        landed.hint("rebalance", "source", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "day")
        .parquet(f"{out_dir}/landed")
    )
    stored = spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir}/landed").select(*LANDED_COLUMNS)
    batch = stored.join(days, ["source", "day"], "left_semi")
    write_daily_ndjson(batch, f"{out_dir}/landing")
    return batch


def stored_model(
    feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, out_dir: str
) -> FeedIngest:
    """The ingestion model over a stored copy of the classified pages. Every call stores the pages
    anew in a folder of its own, so earlier or half-written copies never stand in for them."""
    model = FeedIngest(feeds, feed_runs, page_responses)
    stored = store_classified(model, f"{out_dir}/pages/{uuid.uuid4().hex}")
    return FeedIngest(feeds, feed_runs, classified=stored)


def _resumed_model(
    feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, out_dir: str
) -> tuple[FeedIngest, str]:
    """The model of the attempt that is still open in this folder, or of a new one, and its name.

    An attempt is recorded once its pages are stored completely, and closed once all its days have
    landed."""
    spark = feeds.sparkSession
    attempts = _read_or_none(spark, f"{out_dir}/attempts")
    open_ = None
    if attempts is not None:
        states = attempts.groupBy("attempt").agg(F.max("at").alias("at"), F.bool_or("closed").alias("closed"))
        open_ = states.where("not closed").orderBy(F.desc("at")).first()
    if open_ is None:
        name = uuid.uuid4().hex
        store_classified(FeedIngest(feeds, feed_runs, page_responses), f"{out_dir}/pages/{name}")
        _record_attempt(spark, out_dir, name, closed=False)
    else:
        name = open_["attempt"]
    stored = spark.read.parquet(f"{out_dir}/pages/{name}")
    return FeedIngest(feeds, feed_runs, classified=stored), name


def _record_attempt(spark: SparkSession, out_dir: str, name: str, closed: bool) -> None:
    row = spark.range(1).select(F.lit(name).alias("attempt"), F.current_timestamp().alias("at"), F.lit(closed).alias("closed"))
    row.write.mode("append").parquet(f"{out_dir}/attempts")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored_responses_model(
    feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, out_dir: str
) -> FeedIngest:
    """The ingestion model over a stored copy of the responses themselves (bodies included).

    For steps that return the responses: every response is read from its source once, when the
    copy is written, however many times the model uses it.
    """
    path = f"{out_dir}/responses"
    page_responses.distinct().write.mode("overwrite").parquet(path)
    stored = feeds.sparkSession.read.schema(page_responses.schema).parquet(path)
    return FeedIngest(feeds, feed_runs, stored)


def run_ingestion(
    feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, out_dir: str
) -> tuple[FeedIngest, IngestOutputs]:
    """Land every feed and day in one write and write the count and error tables beside it."""
    model = stored_model(feeds, feed_runs, page_responses, out_dir)
    _write_landed(model.landed, model.landed_counts.select("source", "day"), out_dir)
    batch_counts(model).write.mode("overwrite").parquet(f"{out_dir}/batch_counts")
    error_report(model).write.mode("overwrite").parquet(f"{out_dir}/error_report")
    outputs = IngestOutputs(
        landing=f"{out_dir}/landing",
        batch_counts=f"{out_dir}/batch_counts",
        error_report=f"{out_dir}/error_report",
        pages=f"{out_dir}/pages",
    )
    return model, outputs


def rerun_days(
    feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, out_dir: str
) -> DataFrame:
    """Re-land only the feed-days that have a backfill run (trigger, trimmed and lower-cased, is
    `backfill`). All runs of a chosen day compete as usual; other days are not touched, and a chosen
    day that lands nothing keeps its earlier output."""
    model = stored_model(feeds, feed_runs, page_responses, out_dir)
    chosen = (
        model.runs.where(F.lower(F.trim("trigger")) == "backfill").select("source", "day").distinct()
    )
    rows = model.landed.join(chosen, ["source", "day"], "left_semi")
    return _write_landed(rows, chosen, out_dir)


def resumable_ingestion(
    feeds: DataFrame,
    feed_runs: DataFrame,
    page_responses: DataFrame,
    out_dir: str,
    n_batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Land the feed-days in `n_batches` batches, recording each batch's feed-days as committed.

    Restarting after a stop reuses the stored pages, skips committed feed-days, and rewrites
    whole partitions of the rest, so a partition half-written before a stop is replaced and the final
    landing equals one uninterrupted run. `stop_after` ends the run after that many batches (to
    exercise a restart). Once all batches have landed, the next call is a new ingestion of what it is
    given. Returns the landed rows as stored.
    """
    spark = feeds.sparkSession
    model, attempt = _resumed_model(feeds, feed_runs, page_responses, out_dir)
    days = model.day_runs.where(F.col("winner_run_id").isNotNull()).select("source", "day")
    days = days.withColumn("_batch", F.pmod(F.hash("source", "day"), F.lit(n_batches)))
    done = 0
    for batch in range(n_batches):
        if stop_after is not None and done >= stop_after:
            return _landed_rows(spark, out_dir, model)
        pending = days.where(F.col("_batch") == batch).drop("_batch")
        committed = _read_or_none(spark, f"{out_dir}/commits")
        if committed is not None:
            committed = committed.where(F.col("attempt") == attempt)
            pending = pending.join(committed.select("source", "day"), ["source", "day"], "left_anti")
        pending = pending.checkpoint()
        rows = model.landed.join(pending, ["source", "day"], "left_semi")
        written = _write_landed(rows, pending, out_dir)
        commits = written.groupBy("source", "day").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
        commits.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{out_dir}/commits")
        done += 1
    _record_attempt(spark, out_dir, attempt, closed=True)
    return _landed_rows(spark, out_dir, model)


def _landed_rows(spark: SparkSession, out_dir: str, model: FeedIngest) -> DataFrame:
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir}/landed").select(*LANDED_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], model.landed.schema)


def ingest_live(
    feeds: DataFrame,
    feed_runs: DataFrame,
    transport,
    out_dir: str,
    parallelism: int = 8,
) -> tuple[FeedIngest, IngestOutputs]:
    """Ask the live feeds through `transport` for every valid run, then land what came back.

    First the page 0 of every run is asked and stored; the rest of each run's plan comes from its
    stored first page (range steps up to the guard, or nbPages) and is asked and stored as well.
    All planned pages are asked at once, as a parallel read does; the stop rule then keeps each
    run's good prefix. The landing, counts and errors are written as by `run_ingestion`.
    """
    from offerlake.operators.paging import render_requests
    from offerlake.sources.transport import append_responses, fetch_pages

    store = f"{out_dir}/responses"
    first = FeedIngest(feeds, feed_runs, feed_runs.sparkSession.createDataFrame([], RESPONSE_SCHEMA))
    first_plan = first.plan.where(F.col("page_no") == 0)
    requests0 = first_plan.join(render_requests(first_plan, first.runs), ["run_id", "page_no"])
    stored = append_responses(fetch_pages(requests0, transport, parallelism), store)

    after_first = FeedIngest(feeds, feed_runs, stored)
    rest = after_first.plan.where(F.col("page_no") > 0)
    requests = rest.join(render_requests(rest, after_first.runs), ["run_id", "page_no"])
    append_responses(fetch_pages(requests, transport, parallelism), store)
    responses = feeds.sparkSession.read.parquet(store)
    return run_ingestion(feeds, feed_runs, responses, out_dir)


RESPONSE_SCHEMA = (
    "response_id long, run_id long, source string, page_no int, request_range string, attempt int, "
    "fetched_at timestamp, status int, content_range string, body string, elapsed_ms int"
)
