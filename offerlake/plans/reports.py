"""Reports over one ingestion: what was planned, asked, recorded and landed, and what failed.

Every report is a small aggregate or a filter over the ingestion model, so reports stay cheap next
to the ingestion itself and can be written as tables beside the landing zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.ranges import range_first, range_last, range_total
from offerlake.functions.windows import day_start_ts, previous_utc_day
from offerlake.operators.paging import plan_requests
from offerlake.operators.responses import distinct_responses, keep_latest_attempt
from offerlake.operators.runs import distinct_runs
from offerlake.operators.unwrap import concat_pages
from offerlake.plans.ingest import FeedIngest

SCAN_COLUMNS = (
    "run_id", "source", "day", "page_no", "request_range", "found", "status", "content_range", "body",
)


def classify_responses(model: FeedIngest) -> DataFrame:
    """The class of every kept response of a valid run."""
    return model.classified.select("run_id", "page_no", "response_id", "api", "class")


def plan_range_requests(model: FeedIngest) -> DataFrame:
    """Every offset range each range run would ask for, before the guard."""
    plan = plan_requests(model.runs.where(F.col("api") == "range"), model.classified, capped=False)
    return plan.select("run_id", "source", "day", "page_no", "range_start", "range_end", "request_range")


def cap_offsets(model: FeedIngest) -> DataFrame:
    """The range plan limited by each feed's guard: page 0, then starts up to guard + page size."""
    return model.plan.where(F.col("api") == "range").select(
        "run_id", "source", "day", "page_no", "range_start", "range_end", "request_range"
    )


def plan_page_requests(model: FeedIngest) -> DataFrame:
    """Page numbers each page-feed run reads: 0 to nbPages - 1 of its first page, uncapped."""
    return model.plan.where(F.col("api") == "page").select(
        "run_id", "source", "day", "page_no", "nb_pages"
    )


def scan_range_pages(model: FeedIngest) -> DataFrame:
    """One row per planned range request with its recorded response, if any."""
    return model.scan.where(F.col("api") == "range").select(*SCAN_COLUMNS)


def scan_numbered_pages(model: FeedIngest) -> DataFrame:
    """One row per planned page-feed request with its recorded response, if any."""
    return model.scan.where(F.col("api") == "page").select(*SCAN_COLUMNS)


def stop_at_first_bad_page(model: FeedIngest) -> DataFrame:
    """Which planned pages land: those before the first page that is not ok, unless it is fatal."""
    return model.pages.select("run_id", "page_no", "class", "landed")


def requests_issued(model: FeedIngest) -> DataFrame:
    """The requests a serial reader makes: each next page only after the previous one was ok."""
    return model.pages.where("issued").select("run_id", "source", "day", "page_no", "request_range")


def request_counts_per_run(model: FeedIngest) -> DataFrame:
    """Planned, issued, recorded and landed pages of every valid run."""
    return model.pages.groupBy("run_id", "source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("planned"),
        F.count(F.when(F.col("issued"), 1)).cast("long").alias("issued"),
        F.count(F.when(F.col("found"), 1)).cast("long").alias("recorded"),
        F.count(F.when(F.col("landed"), 1)).cast("long").alias("landed"),
    )


def page_counts(model: FeedIngest) -> DataFrame:
    """Records on each page read (issued and ok), beside the totals its run's first page announced.

    The first page's totals reach the run's other pages through a window over the run's page rows.
    """
    run = Window.partitionBy("run_id")
    first = F.max(F.when(F.col("page_no") == 0, F.struct("r_total", "nb_hits", "nb_pages"))).over(run)
    pages = model.pages.withColumn("_p0", first)
    ok = pages.where(F.col("issued") & (F.col("class") == "ok"))
    is_range = F.col("api") == "range"
    total = F.when(is_range, F.col("_p0.r_total")).otherwise(F.col("_p0.nb_hits"))
    return ok.select(
        "run_id",
        "source",
        "day",
        "page_no",
        F.col("n_records").cast("int").alias("n_records"),
        total.cast("long").alias("announced_total"),
        F.when(~is_range, F.col("_p0.nb_pages")).cast("int").alias("announced_pages"),
    )


def batch_counts(model: FeedIngest, landed: DataFrame | None = None) -> DataFrame:
    """Records landed for each feed and day that was run, zero included.

    `landed` may be a stored copy of the model's landed rows.
    """
    if landed is None:
        counts = model.landed_counts.withColumnRenamed("n_records", "_n")
    else:
        counts = landed.groupBy("source", "day").agg(F.count(F.lit(1)).alias("_n"))
    days = model.runs.select("source", "day").distinct()
    return days.join(counts, ["source", "day"], "left").select(
        "source", "day", F.coalesce("_n", F.lit(0)).cast("long").alias("n_records")
    )


def error_report(model: FeedIngest) -> DataFrame:
    """Every request made whose response failed with status 400 or more, with its body's start."""
    failed = model.pages.where(F.col("issued") & (F.col("status") >= 400))
    request = F.when(F.col("api") == "range", F.col("request_range")).otherwise(
        F.col("page_no").cast("string")
    )
    return failed.select(
        "run_id", "source", "day", "page_no", "status", request.alias("request"), "body_head"
    )


def day_outcomes(model: FeedIngest) -> DataFrame:
    """How far every valid run got, where it stopped and why, and whether it was withheld."""
    return model.outcomes.select(
        "run_id", "source", "day", "pages_landed", "records_landed", "stop_page", "stop_class", "withheld"
    )


def loss_report(model: FeedIngest) -> DataFrame:
    """Announced against landed records for every run whose first page was ok.

    One aggregate over the run's planned pages gives the first page's class and totals, the
    number of pages planned after it, whether any planned page failed to land, and the records
    landed; the uncapped plan length follows from the first page's range by arithmetic.
    """
    first = F.max(
        F.when(F.col("page_no") == 0, F.struct("class", "r_first", "r_total", "nb_hits"))
    )
    per_run = model.pages.groupBy("run_id").agg(
        first.alias("_p0"),
        (F.count(F.lit(1)) - 1).alias("_more"),
        F.max((~F.col("landed")).cast("int")).alias("_stopped"),
        F.sum(F.when(F.col("landed"), F.col("n_records")).otherwise(0)).cast("long").alias("landed"),
    )
    runs = model.runs.select("run_id", "source", "day", "api", "page_size")
    j = per_run.where(F.col("_p0.class") == "ok").join(runs, "run_id")
    is_range = F.col("api") == "range"
    announced = F.when(is_range, F.col("_p0.r_total")).otherwise(F.col("_p0.nb_hits")).cast("long")
    p, t = F.col("_p0.r_first"), F.col("_p0.r_total")
    uncapped = F.when(t > p, F.ceil((t - p) / F.col("page_size").cast("long"))).otherwise(0)
    capped = is_range & (uncapped > F.col("_more"))
    return j.select(
        "run_id",
        "source",
        "day",
        announced.alias("announced"),
        "landed",
        (announced - F.col("landed")).alias("lost"),
        F.coalesce(capped, F.lit(False)).alias("capped"),
        (F.col("_stopped") == 1).alias("stopped"),
    )


def dropped_good_pages(model: FeedIngest) -> DataFrame:
    """Good pages a parallel read fetched that never land because an earlier page failed."""
    return model.pages.where((F.col("class") == "ok") & ~F.col("landed")).select(
        "run_id", "page_no", F.col("n_records").cast("int").alias("n_records"), "stop_page"
    )


def fatal_days(model: FeedIngest) -> DataFrame:
    """Runs withheld entirely, with the page that could not be read and why."""
    stop = model.pages.where(F.col("withheld") & (F.col("page_no") == F.col("stop_page")))
    return stop.select(
        "run_id", "source", "day", "page_no", F.col("fatal_reason").alias("reason")
    )


def latest_run_per_day(model: FeedIngest) -> DataFrame:
    """Which run's batch stands for each feed and day."""
    return model.day_runs


def skip_empty_batches(model: FeedIngest) -> DataFrame:
    """For every feed and day that was run: whether anything is written."""
    return model.day_runs.select(
        "source", "day", "n_runs", F.col("winner_run_id").isNotNull().alias("written")
    )


def concat_pages_report(model: FeedIngest) -> DataFrame:
    """Records of every valid run's landed pages in arrival order, duplicates kept, not cleaned."""
    return concat_pages(model.run_records.select("run_id", "page_no", "pos", "payload"))


def unwrap_range_records(model: FeedIngest) -> DataFrame:
    """Records of every ok range page of a valid run, landed or not, as received."""
    ok = model.classified.where((F.col("api") == "range") & (F.col("class") == "ok"))
    return ok.select("run_id", "page_no", F.posexplode("records").alias("pos", "payload"))


def unwrap_page_hits(model: FeedIngest) -> DataFrame:
    """Hits of the first results element of every ok page-feed page, with its page and hit counts."""
    ok = model.classified.where((F.col("api") == "page") & (F.col("class") == "ok"))
    return ok.select(
        "run_id",
        "page_no",
        F.posexplode("records").alias("pos", "payload"),
        "nb_pages",
        "nb_hits",
    ).select("run_id", "page_no", "pos", "nb_pages", "nb_hits", "payload")


def missing_days(
    model: FeedIngest, landing_lines: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Backfill plan: feed-days in the span with nothing landed now or before, and the run instant
    (00:00:00 UTC of the next day) that asks for each."""
    span = model.feeds.select(
        "source",
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"),
    )
    new = model.landed_counts.select("source", "day")
    old = landing_lines.select("source", "day")
    gaps = span.join(new, ["source", "day"], "left_anti").join(old, ["source", "day"], "left_anti")
    return gaps.select("source", "day", day_start_ts(F.date_add("day", 1)).alias("backfill_run_ts"))


def retry_summary(page_responses: DataFrame) -> DataFrame:
    """Per source of the responses: rows, copies, pages, retried pages and pages a retry recovered."""
    rows = page_responses.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("response_id").cast("long").alias("_distinct"),
    )
    kept = keep_latest_attempt(page_responses.select(
        "response_id", "run_id", "source", "page_no", "attempt", "fetched_at", "status"
    ))
    attempts = page_responses.groupBy("source", "run_id", "page_no").agg(
        F.count_distinct("attempt").alias("_attempts")
    )
    pages = attempts.join(kept.select("run_id", "page_no", "status"), ["run_id", "page_no"], "left")
    recovered = (F.col("_attempts") > 1) & F.col("status").isNotNull() & (F.col("status") < 400)
    per_source = pages.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.count(F.when(F.col("_attempts") > 1, 1)).cast("long").alias("retried_pages"),
        F.count(F.when(recovered, 1)).cast("long").alias("recovered_pages"),
    )
    return rows.join(per_source, "source", "left").select(
        "source",
        "n_rows",
        (F.col("n_rows") - F.col("_distinct")).alias("duplicate_rows"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("retried_pages", F.lit(0)).cast("long").alias("retried_pages"),
        F.coalesce("recovered_pages", F.lit(0)).cast("long").alias("recovered_pages"),
    )


def persisted_responses(feed_runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Distinct responses with the day their run asks for (null when the run is unknown or has no
    instant), ready to be stored partitioned by source and day."""
    runs = distinct_runs(feed_runs).select("run_id", previous_utc_day("run_ts").alias("day"))
    resp = distinct_responses(page_responses)
    return resp.join(runs, "run_id", "left").select(
        "response_id", "run_id", "source", "day", "page_no", "attempt", "fetched_at",
        "status", "content_range", "body",
    )


def quarantine_bad_responses(model: FeedIngest) -> DataFrame:
    """Responses that cannot be used, with a reason: invalid_run, or the class of a kept response
    that failed (fatal, http_error, no_range). Superseded attempts and empty pages are not listed."""
    resp = distinct_responses(model.page_responses).select(
        "response_id", "run_id", "source", "page_no", "attempt", "status", "body"
    )
    valid = model.runs.select("run_id", F.lit(True).alias("_valid"))
    bad_class = model.classified.where(F.col("class").isin("fatal", "http_error", "no_range")).select(
        "response_id", F.col("class").alias("_class")
    )
    j = resp.join(valid, "run_id", "left").join(bad_class, "response_id", "left")
    reason = F.when(F.col("_valid").isNull(), F.lit("invalid_run")).otherwise(F.col("_class"))
    return j.where(reason.isNotNull()).select(
        "response_id",
        "run_id",
        "source",
        "page_no",
        "attempt",
        "status",
        reason.alias("reason"),
        F.substring("body", 1, 200).alias("body_head"),
    )


def parse_content_range(page_responses: DataFrame) -> DataFrame:
    """first, last and total of every distinct response's range header (null without a match)."""
    resp = distinct_responses(page_responses.select("response_id", "content_range")).where(
        F.col("content_range").isNotNull()
    )
    return resp.select(
        "response_id",
        range_first("content_range").alias("first"),
        range_last("content_range").alias("last"),
        range_total("content_range").alias("total"),
    )