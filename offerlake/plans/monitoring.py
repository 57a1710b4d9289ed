"""Monitoring tables for the people who run the feeds.

* feed_health_daily: one row per feed and day that was run, with what the runs planned, asked,
  got wrong and landed; the table a daily check of the ingestion reads first.
* request_latency_quantiles: request times per feed and outcome, to size timeouts and the number
  of requests made at once.
* offer_lifetimes: for every stored offer of a feed, the first and last day it was seen and on how
  many days; re-published offers show up as long lifetimes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.responses import distinct_responses
from offerlake.plans.ingest import FeedIngest


def feed_health_daily(model: FeedIngest) -> DataFrame:
    """Per (source, day) with a valid run: runs, withheld runs, pages planned, issued and failed
    (issued with status 400 or more, or no status), and the records of the standing batch."""
    failed = F.col("status").isNull() | (F.col("status") >= 400)
    pages = model.pages.groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("pages_planned"),
        F.count(F.when(F.col("issued"), 1)).cast("long").alias("pages_issued"),
        F.count(F.when(F.col("issued") & F.col("found") & failed, 1)).cast("long").alias("pages_failed"),
    )
    runs = model.outcomes.groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.count(F.when(F.col("withheld"), 1)).cast("long").alias("runs_withheld"),
    )
    landed = model.landed_counts.withColumnRenamed("n_records", "records_landed")
    return (
        runs.join(pages, ["source", "day"], "left")
        .join(landed, ["source", "day"], "left")
        .select(
            "source",
            "day",
            "n_runs",
            "runs_withheld",
            F.coalesce("pages_planned", F.lit(0)).cast("long").alias("pages_planned"),
            F.coalesce("pages_issued", F.lit(0)).cast("long").alias("pages_issued"),
            F.coalesce("pages_failed", F.lit(0)).cast("long").alias("pages_failed"),
            F.coalesce("records_landed", F.lit(0)).cast("long").alias("records_landed"),
        )
    )


def request_latency_quantiles(page_responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source and outcome (ok: status below 400; http_error; no_status) of every distinct
    response: count, approximate median, 90th and 99th percentile and maximum of elapsed_ms."""
    resp = distinct_responses(page_responses.select("response_id", "source", "status", "elapsed_ms"))
    outcome = (
        F.when(F.col("status").isNull(), "no_status")
        .when(F.col("status") >= 400, "http_error")
        .otherwise("ok")
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    agg = resp.withColumn("outcome", outcome).groupBy("source", "outcome").agg(
        F.count(F.lit(1)).cast("long").alias("n_responses"),
        q.alias("_q"),
        F.max("elapsed_ms").cast("long").alias("max_ms"),
    )
    return agg.select(
        "source",
        "outcome",
        "n_responses",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
        "max_ms",
    )


def offer_lifetimes(typed: DataFrame) -> DataFrame:
    """Per (source, offer_id): first and last day stored, days seen and lines stored."""
    ids = typed.where(F.col("offer_id").isNotNull())
    return ids.groupBy("source", "offer_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").cast("long").alias("n_days"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
    )
