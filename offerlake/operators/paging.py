"""Paging: which pages each run plans, which it really asks for, and which of them land.

A run reads its first page, then plans the rest from what that page announces:

* range feeds step both ends of the returned range by the page size until the start passes the
  announced total, and stop asking once the start passes the feed's guard (tested before the
  increment, so with guard 3000 and 150 a page the last start is 3150: at most 22 requests);
* page feeds ask pages 1 to nbPages - 1 of the first page's count, with no cap.

A serial reader stops at the first page that is not ok, so the pages before it land; if that page
is fatal the whole run is withheld. A parallel read fetches every planned page, and the same rule
is applied afterwards: the first bad page is a minimum over the run's page rows (a window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.windows import day_end_epoch, day_end_iso, day_start_epoch, day_start_iso

#: Pages planned for one run at most. No service answers that many, so an absurd total or page count
#: costs its own run a missing page and no other run anything.
MOST_PAGES = 100_000

PAGE_ZERO_COLUMNS = ("class", "r_first", "r_last", "r_total", "nb_pages", "nb_hits", "n_records")


def page_zero(classified: DataFrame) -> DataFrame:
    """One row per run that has a kept first page: its class and announced paging data."""
    cols = [F.col(c).alias(f"p0_{c}") for c in PAGE_ZERO_COLUMNS]
    return classified.where(F.col("page_no") == 0).select("run_id", *cols)


def _range_steps(runs_p0: DataFrame, capped: bool) -> F.Column:
    """Number of pages a range run plans after its first page."""
    size = F.col("page_size").cast("long")
    p, t = F.col("p0_r_first"), F.col("p0_r_total")
    uncapped = F.when(t > p, F.ceil((t - p) / size)).otherwise(F.lit(0)).cast("long")
    if not capped:
        return uncapped
    # Start p + k*size is asked while the previous start p + (k-1)*size is at most the guard.
    allowed = F.floor((F.col("guard").cast("long") - p) / size).cast("long") + F.lit(1)
    limit = F.when(F.col("guard").isNull(), uncapped).otherwise(F.greatest(allowed, F.lit(0)))
    return F.least(uncapped, limit)


def plan_requests(runs: DataFrame, classified: DataFrame, capped: bool = True) -> DataFrame:
    """Every planned request of every run: page 0, then the pages its first page announces.

    A run whose first page is not ok plans page 0 only. Range rows carry range_start, range_end
    and request_range (`start-end`); page rows carry nb_pages, the count of a first page that was
    read (null otherwise). `capped=False` gives the range plan before the guard.
    """
    j = runs.join(page_zero(classified), "run_id", "left")
    ok0 = F.coalesce(F.col("p0_class") == "ok", F.lit(False))
    is_range = F.col("api") == "range"
    range_more = _range_steps(j, capped)
    page_more = F.greatest(F.coalesce(F.col("p0_nb_pages"), F.lit(1)), F.lit(1)).cast("long") - 1
    more = F.when(~ok0, F.lit(0)).when(is_range, range_more).otherwise(page_more)
    more = F.least(more, F.lit(MOST_PAGES - 1)).cast("int")
    exploded = j.withColumn("page_no", F.explode(F.sequence(F.lit(0), more)))
    size = F.col("page_size").cast("long")
    k = F.col("page_no").cast("long")
    start = F.when(k == 0, F.lit(0).cast("long")).otherwise(F.col("p0_r_first") + k * size)
    end = F.when(k == 0, size - 1).otherwise(F.col("p0_r_last") + k * size)
    return exploded.select(
        "run_id",
        "source",
        "day",
        "api",
        "run_ts",
        "page_no",
        F.when(is_range, start).alias("range_start"),
        F.when(is_range, end).alias("range_end"),
        F.when(is_range, F.concat_ws("-", start, end)).alias("request_range"),
        F.when(~is_range & ok0, F.col("p0_nb_pages")).alias("nb_pages"),
    )


def scan_pages(plan: DataFrame, classified: DataFrame) -> DataFrame:
    """Each planned request with its kept response, if one was recorded (found).

    class is the response's class, or missing when nothing was recorded for the page.
    """
    resp = classified.drop("source", "day", "api")
    run_columns = ("run_ts", "trigger", "keyword", "page_size", "guard", "country", "prefix", "bucket")
    resp = resp.drop(*[c for c in (*run_columns, "nb_pages") if c in resp.columns])
    j = plan.join(resp, ["run_id", "page_no"], "left")
    return j.withColumn("found", F.col("response_id").isNotNull()).withColumn(
        "class", F.coalesce(F.col("class"), F.lit("missing"))
    )


def mark_landed(pages: DataFrame) -> DataFrame:
    """Adds stop_page, stop_class, withheld, landed and issued to every planned page.

    The first page that is not ok is a minimum over the run's pages (a window over the run with no
    ordering, on page-level rows only: no record travels through it). A page lands when it and
    every planned page before it are ok and the run is not withheld; a page is issued (asked by a
    serial reader) when no earlier page stopped the run.
    """
    first_bad = F.min(F.when(F.col("class") != "ok", F.struct("page_no", "class"))).over(
        Window.partitionBy("run_id")
    )
    j = pages.withColumn("_bad", first_bad).select(
        "*",
        F.col("_bad.page_no").alias("stop_page"),
        F.col("_bad.class").alias("stop_class"),
        F.coalesce(F.col("_bad.class") == "fatal", F.lit(False)).alias("withheld"),
    ).drop("_bad")
    before_stop = F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))
    issued = F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page"))
    landed = (F.col("class") == "ok") & before_stop & ~F.col("withheld")
    return j.withColumn("landed", landed).withColumn("issued", issued)


def render_requests(plan: DataFrame, runs: DataFrame) -> DataFrame:
    """The request of every planned page.

    Range feeds: the four query parameters (keyword as configured, the day's bounds as ISO text,
    the offset range). Page feeds: the `&`-joined parameter string, with the keyword
    form-encoded and the day's bounds as epoch seconds.
    """
    cfg = runs.select("run_id", "keyword", "page_size", "country")
    j = plan.join(cfg, "run_id", "inner")
    is_range = F.col("api") == "range"
    params = F.create_map(
        F.lit("motsCles"), F.col("keyword"),
        F.lit("minCreationDate"), day_start_iso("day"),
        F.lit("maxCreationDate"), day_end_iso("day"),
        F.lit("range"), F.col("request_range"),
    )
    query = F.concat(
        F.lit("query="), F.url_encode("keyword"),
        F.lit("&hitsPerPage="), F.col("page_size").cast("string"),
        F.lit("&page="), F.col("page_no").cast("string"),
        F.lit("&filters=published_at_timestamp>="), day_start_epoch("day").cast("string"),
        F.lit(" AND published_at_timestamp<="), day_end_epoch("day").cast("string"),
        F.lit(" AND offices.country_code:"), F.col("country"),
    )
    return j.select(
        "run_id",
        "page_no",
        F.when(is_range, params).alias("params"),
        F.when(~is_range, query).alias("query"),
    )
