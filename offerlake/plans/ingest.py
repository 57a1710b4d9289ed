"""The ingestion of both feed APIs over every feed and day at once.

    runs -> day windows -> kept page responses -> classes -> request plan -> scan
         -> first bad page per run -> landed pages -> records -> winner per feed-day
         -> cleaned records -> daily NDJSON partitions (+ counts and errors as tables)

Each (source, day) is independent: a fatal page withholds only its run and a failing day never
stops the job. When a day was run several times, the latest valid run that lands at least one
record stands for the day (a later partial run beats an earlier complete one; a later empty or
withheld run does not).

Shuffles: responses are keyed by (run_id, page_no) to pick the kept attempt. The first bad page
of a run and the winner of a day are windows over page-level rows (a few numbers a page, never
records), and the records join back by (run_id, page_no). Per-run and per-day figures are
aggregates over the same page rows. No task ever holds a whole run or a whole day of records.
These joins ask for a sort-merge join: chosen only after the shuffle, a broadcast join would read the
records by the tasks that wrote them, and those of the largest files would meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.paging import mark_landed, plan_requests, scan_pages
from offerlake.operators.responses import classify, run_responses
from offerlake.operators.runs import valid_runs
from offerlake.operators.unwrap import clean_range_payload, unwrap_records

LANDED_COLUMNS = ("source", "day", "run_id", "page_no", "pos", "payload")
PAGE_COLUMNS = (
    "run_id", "source", "day", "api", "run_ts", "page_no", "range_start", "range_end",
    "request_range", "nb_pages", "found", "response_id", "status", "class", "fatal_reason",
    "n_records", "body_head", "r_first", "r_total", "nb_hits",
)


class FeedIngest:
    """Lazily built DataFrames of one ingestion over the feed tables.

    `classified` may be given (for instance a stored copy of the classified pages) so that the
    responses are parsed once and every later step reads the same copy.
    """

    def __init__(
        self,
        feeds: DataFrame,
        feed_runs: DataFrame,
        page_responses: DataFrame | None = None,
        classified: DataFrame | None = None,
    ):
        self.feeds = feeds
        self.feed_runs = feed_runs
        self.page_responses = page_responses
        self._classified = classified

    @cached_property
    def runs(self) -> DataFrame:
        """Valid runs, one row each, with their day and feed settings."""
        return valid_runs(self.feeds, self.feed_runs)

    @cached_property
    def kept(self) -> DataFrame:
        """The kept response of each page of each valid run."""
        return run_responses(self.runs, self.page_responses)

    @cached_property
    def classified(self) -> DataFrame:
        """Kept responses with their class and parsed paging data."""
        if self._classified is not None:
            return self._classified
        return classify(self.kept)

    @cached_property
    def plan(self) -> DataFrame:
        return plan_requests(self.runs, self.classified, capped=True)

    @cached_property
    def scan(self) -> DataFrame:
        return scan_pages(self.plan, self.classified)

    @cached_property
    def pages(self) -> DataFrame:
        """Every planned page with class, found, landed and issued: page-level columns only."""
        light = self.scan.select(*PAGE_COLUMNS)
        return mark_landed(light)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per valid run: pages and records landed, where it stopped and why, withheld."""
        per_run = self.pages.groupBy("run_id").agg(
            F.sum(F.col("landed").cast("long")).alias("pages_landed"),
            F.sum(F.when(F.col("landed"), F.col("n_records")).otherwise(0)).cast("long").alias(
                "records_landed"
            ),
            F.first("stop_page").alias("stop_page"),
            F.first("stop_class").alias("stop_class"),
            F.first("withheld").alias("withheld"),
        )
        runs = self.runs.select("run_id", "source", "day", "api", "run_ts", "trigger")
        return (
            runs.join(per_run, "run_id", "left")
            .select(
                "run_id",
                "source",
                "day",
                "api",
                "run_ts",
                "trigger",
                F.coalesce("pages_landed", F.lit(0)).cast("long").alias("pages_landed"),
                F.coalesce("records_landed", F.lit(0)).cast("long").alias("records_landed"),
                "stop_page",
                "stop_class",
                F.coalesce("withheld", F.lit(False)).alias("withheld"),
            )
        )

    @cached_property
    def day_runs(self) -> DataFrame:
        """Per (source, day) with a valid run: run counts, the latest run and the winner."""
        latest = F.max(F.struct("run_ts", "run_id"))
        landing = F.max(F.when(F.col("records_landed") > 0, F.struct("run_ts", "run_id")))
        agg = self.outcomes.groupBy("source", "day").agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count(F.when(F.col("records_landed") > 0, F.lit(1))).alias("n_landing"),
            latest.alias("_latest"),
            landing.alias("_winner"),
        )
        return agg.select(
            "source",
            "day",
            F.col("n_runs").cast("long").alias("n_runs"),
            F.col("n_landing").cast("long").alias("n_landing"),
            F.col("_latest.run_id").alias("latest_run_id"),
            F.col("_winner.run_id").alias("winner_run_id"),
        )

    @cached_property
    def winners(self) -> DataFrame:
        """One row per (source, day) that lands: the run whose batch stands for it."""
        return self.day_runs.where(F.col("winner_run_id").isNotNull()).select(
            F.col("winner_run_id").alias("run_id")
        )

    @cached_property
    def landed_pages(self) -> DataFrame:
        """Landed pages of every valid run (before the winner of the day is chosen)."""
        return self.pages.where("landed")

    @cached_property
    def run_records(self) -> DataFrame:
        """Records of every valid run's landed pages, as received (not cleaned)."""
        recs = self.classified.select("run_id", "page_no", "source", "day", "api", "records")
        keys = self.landed_pages.select("run_id", "page_no").hint("merge")
        return unwrap_records(recs.join(keys, ["run_id", "page_no"], "left_semi"), "source", "day", "api")

    @cached_property
    def winner_pages(self) -> DataFrame:
        """(run_id, page_no) of the pages that land for each (source, day).

        Every landed page holds records, so the winner of a day is the latest run (run_ts, then
        run_id) among the runs with a landed page: a maximum over the day's landed page rows.
        """
        latest = F.max(F.struct("run_ts", "run_id")).over(Window.partitionBy("source", "day"))
        lp = self.landed_pages.select("run_id", "page_no", "source", "day", "run_ts", "n_records")
        marked = lp.withColumn("_latest", latest)
        return marked.where(F.col("run_id") == F.col("_latest.run_id")).select(
            "run_id", "page_no", "source", "day", "n_records"
        )

    @cached_property
    def landed_counts(self) -> DataFrame:
        """Records landed per (source, day) that lands, from page-level rows only."""
        return self.winner_pages.groupBy("source", "day").agg(
            F.sum("n_records").cast("long").alias("n_records")
        )

    @cached_property
    def landed(self) -> DataFrame:
        """The landed rows: the winner's records of each (source, day), range records cleaned."""
        recs = self.classified.select("run_id", "page_no", "source", "day", "api", "records")
        keys = self.winner_pages.select("run_id", "page_no").hint("merge")
        win = recs.join(keys, ["run_id", "page_no"], "left_semi")
        out = unwrap_records(win, "source", "day", "api")
        return clean_range_payload(out).select(*LANDED_COLUMNS)

    @cached_property
    def landed_lines(self) -> DataFrame:
        """The landed rows with line_no 1, 2, ... within each (source, day) in (page_no, pos) order.

        The lines before a page are counted over page rows, so numbering moves no record."""
        before = Window.partitionBy("source", "day").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
        offset = F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("_offset")
        keys = self.winner_pages.select("run_id", "page_no", offset).hint("merge")
        recs = self.classified.select("run_id", "page_no", "source", "day", "api", "records")
        out = unwrap_records(recs.join(keys, ["run_id", "page_no"]), "source", "day", "api", "_offset")
        line_no = (F.col("_offset") + F.col("pos") + 1).cast("int").alias("line_no")
        return clean_range_payload(out).select(*LANDED_COLUMNS, line_no)


@dataclass(frozen=True)
class IngestOutputs:
    """Where one ingestion wrote its tables."""

    landing: str
    batch_counts: str
    error_report: str
    pages: str


def store_classified(model: FeedIngest, path: str) -> DataFrame:
    """Write the classified pages once and return the stored copy.

    The raw body is replaced by its parsed records and its first 200 characters, which is all
    later steps use, so the copy is smaller than the responses and no body is parsed twice.
    Parquet is columnar: steps that need only page-level columns never read the records.
    """
    stored = model.classified.drop("body")
    stored.write.mode("overwrite").parquet(path)
    return stored.sparkSession.read.schema(stored.schema).parquet(path)
