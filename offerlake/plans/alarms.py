"""What went wrong without an error message: batches of odd size and drifting pages; and the error
messages themselves, grouped into families."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.offers import offer_ids_from_payload
from offerlake.plans.ingest import FeedIngest

#: Earlier days of the same kind that a day is compared with: at least, and at most.
FEWEST_DAYS, MOST_DAYS = 3, 8
#: Characters that end a word of an error message.
BETWEEN_WORDS = r" \t\n\r\"'<>(){}\[\],;="


def batch_size_alarms(counts: DataFrame) -> DataFrame:
    """An alarm for each feed-day (source, day, n_records) with under half or over twice the records of its
    latest days of the same kind, weekdays or weekends. Their median is expected, so one odd day changes
    little and a lasting change stops raising alarms. Later days never change a row."""
    weekend = F.dayofweek("day").isin(1, 7)
    before = Window.partitionBy("source", weekend).orderBy("day").rowsBetween(-MOST_DAYS, -1)
    sizes = counts.withColumn("_sizes", F.array_sort(F.collect_list("n_records").over(before)))
    n = F.size("_sizes")
    middle = (F.get("_sizes", F.floor((n - 1) / 2).cast("int")) + F.get("_sizes", F.floor(n / 2).cast("int"))) / 2
    usual = sizes.withColumn("expected", F.when(n >= FEWEST_DAYS, middle))
    drop, surge = F.col("n_records") < F.col("expected") / 2, F.col("n_records") > F.col("expected") * 2
    return usual.select("source", "day", "n_records", "expected", F.when(drop, "drop").when(surge, "surge").alias("alarm"))


def page_drift_report(model: FeedIngest) -> DataFrame:
    """Offers that a run holds more than once (repeated), on another page than the run before it (moved), or
    not at all although it read past their place (skipped). Runs are compared within their source and day;
    runs without records are left out."""
    records = offer_ids_from_payload(model.run_records).select("run_id", "source", "day", "page_no", "offer_id")
    offers = records.groupBy("run_id", "offer_id").agg(F.min("page_no").alias("page_now"), F.count("*").alias("_n"))
    offers = offers.where("offer_id is not null")
    last = records.groupBy("run_id", "source", "day").agg(F.max("page_no").alias("_last"))
    order = Window.partitionBy("source", "day").orderBy("run_ts", "run_id")
    runs = last.join(model.runs.select("run_id", "run_ts"), "run_id").withColumn("_before", F.lag("run_id").over(order))
    runs = runs.select("run_id", "source", "day", "_last", "_before")
    earlier = offers.select(F.col("run_id").alias("_before"), "offer_id", F.col("page_now").alias("page_before"))
    earlier = earlier.join(runs.select("run_id", "_before"), "_before").drop("_before")
    both = offers.join(earlier, ["run_id", "offer_id"], "full_outer").join(runs, "run_id")
    now, before = F.col("page_now"), F.col("page_before")
    kinds = F.array(
        F.when(F.col("_n") > 1, "repeated"),
        F.when(now != before, "moved"),
        F.when(now.isNull() & (before < F.col("_last")), "skipped"),
    )
    return both.withColumn("kind", F.explode(F.array_compact(kinds))).select(
        "run_id", "source", "day", "offer_id", "kind", "page_before", "page_now"
    )


def error_families(page_responses: DataFrame) -> DataFrame:
    """Error answers whose bodies differ only in words with digits, as one row: how many, from how many
    feeds, with which statuses, and since when. Each response counts once, whatever became of its run."""
    word = rf"(?<![^{BETWEEN_WORDS}])[^{BETWEEN_WORDS}0-9]*+[0-9][^{BETWEEN_WORDS}]*+"
    template = F.regexp_replace(F.coalesce("body", F.lit("")), word, "#").alias("template")
    errors = page_responses.where("status >= 400").select("response_id", "source", "status", "fetched_at", template)
    return errors.distinct().groupBy("template").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"), F.count("*").alias("n_responses"),
        F.count_distinct("source").alias("n_sources"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
    )
