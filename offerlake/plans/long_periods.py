"""Landing periods that hold more offers than one search can give.

A search of the range feed takes a window of whole seconds and gives its first few thousand offers only,
but it tells how many there are. So a window with too many is halved, and its halves again, until each
gives all it has. Every round asks the totals of all open windows at once; the number of rounds is at most
the number of times a period can be halved, about 22 for a month. One second cannot be halved: what it
holds beyond the limit is reported as lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json import as_json_text, null_empty_objects, shield_numbers, unshield_numbers
from offerlake.functions.ranges import range_total
from offerlake.functions.windows import epoch_iso, parse_iso_instant, utc_date
from offerlake.plans.sink import write_daily_ndjson
from offerlake.sources.transport import Transport, fetch_pages

#: Offers that one search gives at most, and offers a page.
MOST_OFFERS, PAGE_SIZE = 3300, 150
WINDOW = ["source", "window_start", "window_end"]


@dataclass(frozen=True)
class OfferSearch:
    """A search service as two functions of tables.

    `totals` takes windows (source, window_start, window_end; epoch seconds, both ends included) and adds
    `total`. `pages` takes such windows with page_no and gives their offers: the window's columns, page_no,
    pos, day (of the offer's creation, UTC) and payload.
    """

    totals: Callable[[DataFrame], DataFrame]
    pages: Callable[[DataFrame], DataFrame]


def covering_windows(periods: DataFrame, search: OfferSearch, out_dir: str, most: int = MOST_OFFERS) -> DataFrame:
    """Windows with their totals that cover the periods (source, window_start, window_end) without overlap,
    each with at most `most` offers or one second long. Totals are asked once and stored below `out_dir`."""
    spark, done, open_ = periods.sparkSession, [], periods.select(*WINDOW)
    while True:
        path = f"{out_dir}/totals/{len(done)}"
        search.totals(open_).select(*WINDOW, "total").write.parquet(path)
        asked = spark.read.parquet(path)
        over = (F.col("total") > most) & (F.col("window_end") > F.col("window_start"))
        done.append(asked.where(~over))
        split = asked.where(over)
        if split.isEmpty():
            return reduce(DataFrame.unionByName, done)
        middle = F.col("window_start") + F.floor((F.col("window_end") - F.col("window_start")) / 2)
        halves = F.array(
            F.struct(F.col("window_start").alias("a"), middle.alias("b")),
            F.struct((middle + 1).alias("a"), F.col("window_end").alias("b")),
        )
        open_ = split.select("source", F.inline(halves)).toDF(*WINDOW)


def land_periods(
    periods: DataFrame, search: OfferSearch, out_dir: str, most: int = MOST_OFFERS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Land every offer of the periods below `out_dir` and return the landed rows.

    Writes `offers` (each page asked once), `landing` (NDJSON partitions by source and day, lines in the
    order of windows and pages) and `lost` (source, second, total, lost) for seconds beyond the limit.
    """
    spark = periods.sparkSession
    windows = covering_windows(periods, search, out_dir, most)
    lost = windows.where(F.col("total") > most).select(
        "source", F.timestamp_seconds("window_start").alias("second"), "total", (F.col("total") - most).alias("lost")
    )
    lost.write.parquet(f"{out_dir}/lost")
    last = F.floor((F.least("total", F.lit(most)) - 1) / page_size).cast("int")
    requests = windows.where("total > 0").select(*WINDOW, F.explode(F.sequence(F.lit(0), last)).alias("page_no"))
    offers = search.pages(requests)
    offers.write.parquet(f"{out_dir}/offers")
    stored = spark.read.schema(offers.schema).parquet(f"{out_dir}/offers")
    write_daily_ndjson(stored.withColumn("page_no", F.struct("window_start", "page_no")), f"{out_dir}/landing")
    return stored


def live_search(transport: Transport, keywords: DataFrame, parallelism: int = 8, page_size: int = PAGE_SIZE) -> OfferSearch:
    """The range feed behind a transport (see `offerlake.sources.transport`). `keywords` holds source and
    keyword. A total is asked with a range of one offer. A total or page that fails stops the job, so
    that no gap lands unseen; what has been asked is asked again by the next call."""
    def ask(windows: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
        params = F.create_map(
            F.lit("motsCles"), F.col("keyword"), F.lit("minCreationDate"), epoch_iso("window_start"),
            F.lit("maxCreationDate"), epoch_iso("window_end"), F.lit("range"), F.concat_ws("-", first, last),
        )
        named = windows.join(keywords.select("source", "keyword"), "source").withColumn("run_id", F.xxhash64(*WINDOW))
        requests = named.select(
            "*", F.lit("range").alias("api"), params.alias("params"), F.concat_ws("-", first, last).alias("request_range"),
            F.lit(None).cast("string").alias("query"),
        )
        answers = fetch_pages(requests, transport, parallelism).select("run_id", "source", "page_no", "status", "content_range", "body")
        status = F.coalesce(F.col("status").cast("string"), F.lit("none"))
        failed = F.raise_error(F.concat(F.lit("no answer for "), F.col("source"), F.lit(", status "), status)).cast("int")
        good = F.when(F.col("status") < 400, F.col("status")).otherwise(failed)
        return named.join(answers, ["run_id", "source", "page_no"]).withColumn("status", good)

    def totals(windows: DataFrame) -> DataFrame:
        found = ask(windows.withColumn("page_no", F.lit(0)), F.lit(0), F.lit(0))
        unknown = F.raise_error(F.lit("an answer names no total")).cast("long")
        total = F.when(F.col("status") == 204, 0).otherwise(F.coalesce(range_total("content_range"), unknown))
        return found.select(*WINDOW, total.alias("total"))

    def pages(requests: DataFrame) -> DataFrame:
        start = F.col("page_no") * page_size
        answers = ask(requests, start, start + page_size - 1).where("status > 0").withColumn("body", shield_numbers(F.col("body")))
        texts = F.from_json("body", "struct<resultats: array<string>>").resultats
        records = as_json_text(texts, F.try_variant_get(F.try_parse_json("body"), "$.resultats", "array<variant>"))
        rows = answers.select(*WINDOW, "page_no", F.posexplode(records).alias("pos", "payload"))
        created = utc_date(parse_iso_instant(F.get_json_object("payload", "$.created_at")))
        day = F.coalesce(created, utc_date(F.timestamp_seconds("window_start")))
        return rows.select(*WINDOW, "page_no", "pos", day.alias("day"), null_empty_objects(unshield_numbers(F.col("payload"))).alias("payload"))

    return OfferSearch(totals, pages)
