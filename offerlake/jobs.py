"""Every job of the library as a function of (spark, tables_dir).

`tables_dir` is a folder holding the tables as `<name>.parquet` (`feeds`, `feed_runs`,
`page_responses`, `landing_lines`). Jobs that write (the landing zone, reports, quarantine tables)
write under a fresh folder inside the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
and return their rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import landing as landing_ops
from offerlake.operators import offers as offer_ops
from offerlake.operators.runs import previous_day_window as previous_day_window_op
from offerlake.operators.runs import validate_runs as validate_runs_op
from offerlake.plans import alarms, alerts, catalogue, market, reports
from offerlake.plans.ingest import FeedIngest
from offerlake.plans.ingest_job import (
    LANDED_SCHEMA,
    resumable_ingestion,
    run_ingestion,
    stored_model,
    stored_responses_model,
)
from offerlake.plans.ingest_job import rerun_days as rerun_days_job
from offerlake.plans.operations import LandingZone
from offerlake.plans.recommend import recommend_offers as recommend_offers_op
from offerlake.plans.sink import encode_ndjson as encode_ndjson_op
from offerlake.plans.sink import landing_manifest as landing_manifest_op
from offerlake.plans.sink import read_daily_ndjson
from offerlake.plans.sink import write_daily_ndjson as write_ndjson_partitions
from offerlake.plans.tastes import recommend_to_seekers
from offerlake.plans.warehouse import OfferWarehouse
from offerlake.plans.zone import landing_diff as landing_diff_op
from offerlake.plans.zone import merge_into_landing as merge_into_landing_op
from offerlake.sources.tables import FeedTables, read_table
from offerlake.storage import new_job_dir

# The search the feeds were configured with, re-run on stored offers.
SEARCH_KEYWORD = "data"
SEARCH_COUNTRY = "FR"
# October 2025, UTC: the window of the stored-offer time filters.
WINDOW_MIN_ISO = "2025-10-01T00:00:00Z"
WINDOW_MAX_ISO = "2025-10-31T23:59:59Z"
WINDOW_MIN_TS = 1759276800
WINDOW_MAX_TS = 1761955199
# The span of offer days the landing zone is expected to cover.
SPAN_FIRST_DAY = "2025-09-01"
SPAN_LAST_DAY = "2025-11-29"


def _model(spark: SparkSession, tables_dir: str) -> FeedIngest:
    t = FeedTables(spark, tables_dir)
    return FeedIngest(t.feeds, t.feed_runs, t.page_responses)


def _ingested(spark: SparkSession, tables_dir: str) -> FeedIngest:
    """The model over classified pages stored once in a fresh folder: for jobs that read the
    pages more than once, so no response body is parsed twice."""
    t = FeedTables(spark, tables_dir)
    return stored_model(t.feeds, t.feed_runs, t.page_responses, new_job_dir(spark, "classified_pages"))


def _responses_stored(spark: SparkSession, tables_dir: str) -> FeedIngest:
    """The model over responses stored once in a fresh folder: each response is read once."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "stored_responses")
    return stored_responses_model(t.feeds, t.feed_runs, t.page_responses, out)


def _zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.read_landing_zone(FeedTables(spark, tables_dir).landing_lines)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    zone = landing_ops.read_landing_zone(t.landing_lines)
    return landing_ops.objects_only(landing_ops.with_api(zone, t.feeds))


def _listed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects with copies of lines still in: whoever reads them removes the copies from the
    few columns it needs, so that no line text is shuffled."""
    t = FeedTables(spark, tables_dir)
    zone = landing_ops.valid_lines(t.landing_lines)
    return landing_ops.objects_only(landing_ops.with_api(zone, t.feeds))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.typed_offer_fields(_listed_objects(spark, tables_dir)).distinct()


# --- runs, responses and paging -------------------------------------------------------------


def validate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged run, valid or not, with its day; invalid runs go to a quarantine table."""
    t = FeedTables(spark, tables_dir)
    checked = validate_runs_op(t.feeds, t.feed_runs)
    out = new_job_dir(spark, "validate_runs")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def previous_day_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run instant mapped to the UTC day it asks for, with the day's bounds as ISO text and
    epoch seconds."""
    return previous_day_window_op(FeedTables(spark, tables_dir).feed_runs)


def persist_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct responses stored partitioned by source and run day; returns the stored copy."""
    t = FeedTables(spark, tables_dir)
    out = f"{new_job_dir(spark, 'persist_responses')}/responses"
    rows = reports.persisted_responses(t.feed_runs, t.page_responses)
    (
        rows.hint("rebalance", "source", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "day")
        .parquet(out)
    )
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be used, with a reason, written to a quarantine table."""
    rows = reports.quarantine_bad_responses(_model(spark, tables_dir))
    out = new_job_dir(spark, "quarantine_bad_responses")
    rows.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class (ok, empty, http_error, no_range, fatal) of every kept response of a valid run."""
    return reports.classify_responses(_model(spark, tables_dir))


def parse_content_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and total offsets of every range header, null where the header holds no range."""
    return reports.parse_content_range(FeedTables(spark, tables_dir).page_responses)


def plan_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offset range each range run would ask for after its first page, before the guard."""
    return reports.plan_range_requests(_model(spark, tables_dir))


def cap_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range plan limited by each feed's guard: at most 22 requests with guard 3000 and 150 a page."""
    return reports.cap_offsets(_model(spark, tables_dir))


def plan_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page numbers each page-feed run reads: 0 to nbPages - 1 of its first page, uncapped."""
    return reports.plan_page_requests(_model(spark, tables_dir))


def render_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request of every planned page: range-feed query parameters or the page feed's parameter string."""
    from offerlake.operators.paging import render_requests as render

    m = _model(spark, tables_dir)
    return render(m.plan, m.runs)


def scan_range_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned range request with its recorded response, pages after a failure included."""
    return reports.scan_range_pages(_responses_stored(spark, tables_dir))


def scan_numbered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned page-feed request with its recorded response, pages after a failure included."""
    return reports.scan_numbered_pages(_responses_stored(spark, tables_dir))


def stop_at_first_bad_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which planned pages land: those before a run's first page that is not ok, none if it is fatal."""
    return reports.stop_at_first_bad_page(_model(spark, tables_dir))


def requests_issued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests a serial reader makes: each next page only after the previous one was ok."""
    return reports.requests_issued(_model(spark, tables_dir))


def request_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned, issued, recorded and landed pages of every valid run, for quota and completeness checks."""
    return reports.request_counts_per_run(_model(spark, tables_dir))


def unwrap_range_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every ok range page, in order, as received."""
    return reports.unwrap_range_records(_model(spark, tables_dir))


def unwrap_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits of every ok page-feed page, with the page and hit counts of the first result."""
    return reports.unwrap_page_hits(_model(spark, tables_dir))


def concat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every run's landed pages in arrival order, duplicates kept, before the day's
    winner is chosen."""
    return reports.concat_pages_report(_ingested(spark, tables_dir))


# --- counts and errors ------------------------------------------------------------------------


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on each page read, beside the totals the run's first page announced."""
    return reports.page_counts(_model(spark, tables_dir))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed per feed-day that was run, zero included: the table the ingestion writes
    beside its landing."""
    t = FeedTables(spark, tables_dir)
    _, outputs = run_ingestion(t.feeds, t.feed_runs, t.page_responses, new_job_dir(spark, "batch_counts"))
    return spark.read.parquet(outputs.batch_counts)


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests, written as a table."""
    rows = reports.error_report(_model(spark, tables_dir))
    out = f"{new_job_dir(spark, 'error_report')}/error_report"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def day_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every valid run got: pages and records landed, where and why it stopped, withheld or not."""
    return reports.day_outcomes(_model(spark, tables_dir))


def loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced against landed records per run, flagging loss to the offset guard or an early stop."""
    return reports.loss_report(_model(spark, tables_dir))


def dropped_good_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good pages a parallel read fetched that never land because an earlier page of the run failed."""
    return reports.dropped_good_pages(_model(spark, tables_dir))


def fatal_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs withheld entirely, with the page that could not be read and why."""
    return reports.fatal_days(_model(spark, tables_dir))


def retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, copies, pages, retried pages and pages a retry recovered."""
    return reports.retry_summary(FeedTables(spark, tables_dir).page_responses)


def latest_run_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run's batch stands for each feed and day when a day was run several times."""
    return reports.latest_run_per_day(_model(spark, tables_dir))


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every feed and day that was run, whether anything is written (an empty rerun writes nothing)."""
    return reports.skip_empty_batches(_model(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill plan: feed-days of the span with nothing landed, and the run instant that asks for each."""
    t = FeedTables(spark, tables_dir)
    return reports.missing_days(_model(spark, tables_dir), t.landing_lines, SPAN_FIRST_DAY, SPAN_LAST_DAY)


# --- landing ---------------------------------------------------------------------------------


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feed and day of both APIs in one job, with counts and errors as tables."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "ingest_all_feeds")
    run_ingestion(t.feeds, t.feed_runs, t.page_responses, out)
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/landed").select(
        "source", "day", "run_id", "page_no", "pos", "payload"
    )


def _ingest_api(spark: SparkSession, tables_dir: str, api: str, job: str) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    feeds = t.feeds.where(F.col("api") == api)
    out = new_job_dir(spark, job)
    run_ingestion(feeds, t.feed_runs, t.page_responses, out)
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/landed").select(
        "source", "day", "run_id", "page_no", "pos", "payload"
    )


def ingest_range_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the range feeds: good page prefix, cleaned records, latest landing run per day."""
    return _ingest_api(spark, tables_dir, "range", "ingest_range_feed")


def ingest_page_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the page feeds: good page prefix, hits unchanged, latest landing run per day."""
    return _ingest_api(spark, tables_dir, "page", "ingest_page_feed")


def rerun_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-land only the feed-days that have a backfill run, leaving every other day as it was."""
    t = FeedTables(spark, tables_dir)
    return rerun_days_job(t.feeds, t.feed_runs, t.page_responses, new_job_dir(spark, "rerun_days"))


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop an ingestion after its first batch, restart it, and return the final landing."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "resume_after_stop")
    resumable_ingestion(t.feeds, t.feed_runs, t.page_responses, out, stop_after=1)
    return resumable_ingestion(t.feeds, t.feed_runs, t.page_responses, out)


def write_daily_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed records as daily NDJSON partitions and return the lines read back."""
    landed = _ingested(spark, tables_dir).landed
    root = f"{new_job_dir(spark, 'write_daily_ndjson')}/landing"
    write_ndjson_partitions(landed, root)
    return read_daily_ndjson(spark, root)


def encode_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record as one compact JSON line, non-ASCII text and nulls kept."""
    return encode_ndjson_op(_ingested(spark, tables_dir).landed)


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily object of each landed feed-day: its name, storage URI and line count."""
    m = _model(spark, tables_dir)
    counts = m.landed_counts.withColumnRenamed("n_records", "n_lines")
    return landing_manifest_op(counts, m.feeds)


def merge_into_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed batch into a landing-zone table: landed days replace their partitions wholly."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "merge_into_landing")
    landed = stored_model(t.feeds, t.feed_runs, t.page_responses, out).landed_lines
    return merge_into_landing_op(landed, t.landing_lines, f"{out}/zone")


def operate_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operate one standing zone over the run log, in two executions of consecutive dates, and return what
    each run created, replaced or left alone."""
    t = FeedTables(spark, tables_dir)
    zone = LandingZone(spark, new_job_dir(spark, "operate_landing_zone"))
    zone.open(t.landing_lines)
    days = validate_runs_op(t.feeds, t.feed_runs).where("valid").select(F.date_add("day", 1).alias("date")).distinct()
    dates = sorted(r.date for r in days.collect())
    for part in (dates[: len(dates) // 2], dates[len(dates) // 2:]):
        zone.execute(t.feeds, t.feed_runs, t.page_responses, part)
    return zone.record()


def landing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before replacing stored days: new and stored lines, and offer ids added and removed, per landed day."""
    t = FeedTables(spark, tables_dir)
    m = _ingested(spark, tables_dir)
    return landing_diff_op(m.landed, landing_ops.read_landing_zone(t.landing_lines), t.feeds)


# --- the landing zone ------------------------------------------------------------------------


def read_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landing lines; blank and broken lines are written to a quarantine table."""
    lines = FeedTables(spark, tables_dir).landing_lines
    out = new_job_dir(spark, "read_landing_zone")
    landing_ops.invalid_json_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return landing_ops.read_landing_zone(lines)


def invalid_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that are blank or not JSON, with the reason, written to a quarantine table."""
    lines = FeedTables(spark, tables_dir).landing_lines
    out = new_job_dir(spark, "invalid_json_lines")
    landing_ops.invalid_json_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def typed_offer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named offer fields of every stored JSON object as typed columns."""
    return _typed(spark, tables_dir)


def null_empty_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line with each empty JSON object replaced by null, at any depth."""
    from offerlake.functions.json import null_empty_objects as clean

    return _zone(spark, tables_dir).select(
        "file_name", "line_no", "source", "day", clean("payload").alias("cleaned")
    )


def empty_object_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty JSON objects left per feed and day of the landing zone."""
    return landing_ops.empty_object_census(_zone(spark, tables_dir))


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which field paths occur with which JSON types per api, and in how many lines."""
    return landing_ops.payload_field_census(_objects(spark, tables_dir))


def landed_bytes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and bytes of every feed-day of the landing zone, bad lines included."""
    return landing_ops.landed_bytes_per_day(FeedTables(spark, tables_dir).landing_lines)


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files written a day or more after their day ended, such as backfills."""
    return landing_ops.late_landings(FeedTables(spark, tables_dir).landing_lines)


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored line sizes per feed."""
    return landing_ops.line_length_quantiles(FeedTables(spark, tables_dir).landing_lines)


def filter_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers whose title holds the search keyword as a whole word."""
    return offer_ops.filter_keyword(_typed(spark, tables_dir), SEARCH_KEYWORD)


def filter_created_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored range-feed offers created in the window, both ends inclusive to the second."""
    return offer_ops.filter_created_between(_listed_objects(spark, tables_dir), WINDOW_MIN_ISO, WINDOW_MAX_ISO).distinct()


def filter_published_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page-feed offers whose integer publication epoch lies in the window."""
    return offer_ops.filter_published_between(_listed_objects(spark, tables_dir), WINDOW_MIN_TS, WINDOW_MAX_TS).distinct()


def filter_office_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page-feed offers with at least one office in the country."""
    return offer_ops.filter_office_country(_listed_objects(spark, tables_dir), SEARCH_COUNTRY).distinct()


def keyword_country_window_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page feed's search re-run on stored offers: keyword, day and office country."""
    return offer_ops.keyword_country_window_offers(_typed(spark, tables_dir), SEARCH_KEYWORD, SEARCH_COUNTRY)


def keyword_created_window_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range feed's search re-run on stored offers: keyword and creation inside the day."""
    return offer_ops.keyword_created_window_offers(_typed(spark, tables_dir), SEARCH_KEYWORD)


def daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines, JSON objects and keyword matches per feed and day."""
    return offer_ops.daily_keyword_counts(_zone(spark, tables_dir), _typed(spark, tables_dir), SEARCH_KEYWORD)


def country_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page-feed offers per day and office country code as written."""
    return offer_ops.country_offer_counts(_typed(spark, tables_dir))


def off_window_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers filed under a day other than their own creation or publication day."""
    return offer_ops.off_window_records(_typed(spark, tables_dir))


def repeated_offers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers stored more than once within one feed and day; nothing is removed."""
    return offer_ops.repeated_offers_report(_typed(spark, tables_dir))


def offer_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every offer per feed, merged into an offer table by (source, offer_id)."""
    from offerlake.plans.zone import upsert_offers

    rows = offer_ops.typed_offer_fields(_objects(spark, tables_dir), keep=("payload", "written_at"))
    out = f"{new_job_dir(spark, 'offer_upsert_by_id')}/offers"
    return upsert_offers(rows, out)


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range-feed offers that several saved searches landed on the same day."""
    return offer_ops.feed_overlap(_typed(spark, tables_dir))


def approx_distinct_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct offers per feed across all days."""
    return offer_ops.approx_distinct_offers(_typed(spark, tables_dir))


def approx_frequent_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent normalized job titles per api, with their counts."""
    return offer_ops.approx_frequent_titles(_typed(spark, tables_dir))


def recommend_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top stored offers for every saved search, scored by the words titles share with its keyword."""
    t = FeedTables(spark, tables_dir)
    return recommend_offers_op(_typed(spark, tables_dir), t.feeds)


# --- monitoring ------------------------------------------------------------------------------


def feed_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day that was run: runs, withheld runs, pages planned, issued and failed, and
    records landed."""
    from offerlake.plans.monitoring import feed_health_daily as health

    return health(_model(spark, tables_dir))


def request_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time quantiles per feed and outcome."""
    from offerlake.plans.monitoring import request_latency_quantiles as latency

    return latency(FeedTables(spark, tables_dir).page_responses)


def offer_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, days seen and lines stored of every offer of every feed."""
    from offerlake.plans.monitoring import offer_lifetimes as lifetimes

    return lifetimes(_typed(spark, tables_dir))


def batch_size_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed-days with far fewer or far more records than usual for a weekday or a weekend."""
    return alarms.batch_size_alarms(reports.batch_counts(_model(spark, tables_dir)))


def page_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers repeated in a run, moved to another page since the run before, or probably skipped."""
    return alarms.page_drift_report(_ingested(spark, tables_dir))


def error_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error answers grouped by message, numbers and ids aside."""
    return alarms.error_families(FeedTables(spark, tables_dir).page_responses)


# --- streaming -------------------------------------------------------------------------------


def _arrivals(tables_dir: str, name: str) -> str:
    """A file pattern over a table's Parquet files: what a file stream source watches."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def _stream_ingest(spark: SparkSession, tables_dir: str, job: str) -> str:
    from offerlake.streaming.ingest_stream import run_ingest_stream

    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, job)
    run_ingest_stream(spark, t.feeds, t.feed_runs, _arrivals(tables_dir, "page_responses"), out)
    return out


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land feeds as page responses arrive; returns the landing once all have arrived."""
    from offerlake.streaming.ingest_stream import landed_view

    return landed_view(spark, _stream_ingest(spark, tables_dir, "stream_ingest_responses"))


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed-day landed record counts kept up to date as page responses arrive."""
    from offerlake.streaming.ingest_stream import batch_counts_view

    return batch_counts_view(spark, _stream_ingest(spark, tables_dir, "stream_batch_counts"))


def stream_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests reported as their responses arrive (the latest view of each day)."""
    from offerlake.streaming.ingest_stream import error_report_view

    return error_report_view(spark, _stream_ingest(spark, tables_dir, "stream_error_report"))


def stream_dedup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store arriving responses once each, partitioned by feed and run day."""
    from offerlake.streaming.ingest_stream import run_dedup_stream

    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "stream_dedup_responses")
    return run_dedup_stream(spark, t.feed_runs, _arrivals(tables_dir, "page_responses"), out)


def stream_offer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current-offer table up to date as landing files appear."""
    from offerlake.streaming.offer_stream import run_offer_stream

    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "stream_offer_upsert")
    return run_offer_stream(spark, t.feeds, _arrivals(tables_dir, "landing_lines"), out)


def stream_windowed_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly responses and failures per feed by fetch time, late responses dropped by a watermark."""
    from offerlake.streaming.fetch_counts import run_fetch_counts_stream

    out = new_job_dir(spark, "stream_windowed_fetch_counts")
    return run_fetch_counts_stream(spark, _arrivals(tables_dir, "page_responses"), out)


# --- the offer catalogue ---------------------------------------------------------------------


def build_offer_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers of both APIs in one warehouse table, with tables for companies and cities."""
    offers = catalogue.offer_catalogue(_listed_objects(spark, tables_dir))
    return catalogue.write_catalogue(offers, new_job_dir(spark, "offer_catalogue"))


def refresh_offer_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a new batch in the standing zone, bring the offer catalogue up to date, and return which offers
    were added, updated or removed."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "refresh_offer_catalogue")
    warehouse = OfferWarehouse(spark, f"{out}/warehouse")
    warehouse.open(_listed_objects(spark, tables_dir))
    lines = stored_model(t.feeds, t.feed_runs, t.page_responses, out).landed_lines
    lines.write.parquet(f"{out}/landed")
    landed = spark.read.schema(lines.schema).parquet(f"{out}/landed")
    merge_into_landing_op(landed, t.landing_lines, f"{out}/zone")
    return warehouse.land(landed, t.feeds)


def jobs_on_both_apis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs advertised through both APIs, and which of them had each job first."""
    return catalogue.jobs_on_both_apis(catalogue.offer_catalogue(_listed_objects(spark, tables_dir)))


def weekly_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly offers per API in total and by company, city and contract type, for dashboards."""
    return catalogue.weekly_market_report(_listed_objects(spark, tables_dir))


def offer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each offer with its validity and changed fields, written as a table."""
    history = catalogue.offer_version_history(_listed_objects(spark, tables_dir))
    out = f"{new_job_dir(spark, 'offer_version_history')}/versions"
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def search_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most relevant stored offers for each saved search."""
    documents = catalogue.search_documents(_listed_objects(spark, tables_dir))
    out = f"{new_job_dir(spark, 'search_offers')}/documents"
    documents.write.parquet(out)
    stored = spark.read.schema(documents.schema).parquet(out)
    return catalogue.search_offers(stored, FeedTables(spark, tables_dir).feeds)


def saved_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored offer reported once to each saved search it matches. The older half of the days is
    alerted first, the newer half is added to it."""
    t = FeedTables(spark, tables_dir)
    out = new_job_dir(spark, "saved_search_alerts")
    typed = offer_ops.typed_offer_fields(_listed_objects(spark, tables_dir), keep=("written_at",))
    typed.where("offer_id is not null and title is not null").drop("country_codes", "offer_ts").write.parquet(f"{out}/lines")
    lines, searches = spark.read.parquet(f"{out}/lines"), alerts.saved_searches(t.feeds)
    first, last = lines.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        middle = first + (last - first) / 2
        alerts.add_alerts(lines.where(F.col("day") <= middle), searches, f"{out}/alerts")
    return alerts.add_alerts(lines.where(F.col("day") > middle) if first else lines, searches, f"{out}/alerts")


def market_tension_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers against the job seekers who would take them, by city and contract type."""
    offers = catalogue.offer_catalogue(_listed_objects(spark, tables_dir))
    return market.market_tension_report(offers, read_table(spark, tables_dir, "seekers"), FeedTables(spark, tables_dir).feeds)


def skill_pay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What skills employers ask for, what they pay, and which other skill goes with each."""
    return market.skill_pay_report(_listed_objects(spark, tables_dir))


def recommend_from_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best offers for each job seeker, learned from profiles and earlier reactions."""
    seekers, reactions = (read_table(spark, tables_dir, name) for name in ("seekers", "offer_reactions"))
    return recommend_to_seekers(seekers, reactions, _listed_objects(spark, tables_dir))
