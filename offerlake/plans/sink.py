"""The NDJSON landing zone: one partition per feed and day, rerun-safe.

Files live under `root/source=<source>/day=<YYYY-MM-DD>/`. A write replaces exactly the
partitions present in its input (dynamic partition overwrite) and leaves every other partition
alone, so an empty batch never erases an earlier day, and rewriting the same input gives the same
lines. Lines are written in (page_no, pos) order: the batch is range-partitioned on
(source, day, page_no, pos), so a large day is split over several ordered files instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.json import encode_json_line
from offerlake.sources.landing_files import read_ndjson_lines

ORDER = ("source", "day", "page_no", "pos")
# Keeps a landed file far below what a reader can take whole.
LINES_PER_FILE = 100_000


def encode_ndjson(records: DataFrame) -> DataFrame:
    """Each record as one compact JSON line: key order and nulls kept, non-ASCII as itself."""
    return records.select("source", "day", "page_no", "pos", encode_json_line("payload").alias("line"))


def write_daily_ndjson(
    records: DataFrame, root: str, cleared: DataFrame | None = None, files_per_write: int | None = None
) -> None:
    """Write records (source, day, page_no, pos, payload) as daily NDJSON partitions under root.

    Only the (source, day) partitions present in `records` are replaced. Those in `cleared` are
    replaced by a blank line, which readers skip. Adaptive execution sizes the ordered partitions by
    volume unless `files_per_write` fixes their number, and a file holds at most LINES_PER_FILE
    lines.
    """
    cut = (files_per_write, *ORDER) if files_per_write else ORDER
    ordered = records.select(*ORDER, "payload").repartitionByRange(*cut).sortWithinPartitions(*ORDER)
    lines = encode_ndjson(ordered).select("source", "day", "line")
    if cleared is not None:
        lines = lines.union(cleared.select("source", "day", F.lit("")))
    (
        lines
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .partitionBy("source", "day")
        .text(root)
    )


def read_daily_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing zone back: source and day from the partition layout, and line_no counting
    1, 2, ... within each (source, day) across its files in name order.

    Blank lines are left out. Line numbers are a file's offset (a running sum over the per-file counts,
    one row per file) plus the line's place in the file.
    """
    lines = read_ndjson_lines(spark, root).where("line <> ''").withColumn("pos", F.col("line_no") - 1)
    per_file = lines.groupBy("source", "day", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("source", "day").orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_file.select(
        "source", "day", "file_name", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return lines.join(offsets, ["source", "day", "file_name"]).select(
        "source",
        "day",
        (F.col("_offset") + F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def landing_manifest(counts: DataFrame, feeds: DataFrame) -> DataFrame:
    """The logical object of each landed feed-day: `<prefix>/offres_<YYYY-MM-DD>.json`, its
    `gs://<bucket>/...` URI and line count. `counts` holds (source, day, n_lines) of the landed
    feed-days."""
    j = counts.join(feeds.select("source", "prefix", "bucket"), "source", "inner")
    name = F.concat(F.col("prefix"), F.lit("/offres_"), F.date_format("day", "yyyy-MM-dd"), F.lit(".json"))
    return j.select(
        "source",
        "day",
        name.alias("object_name"),
        F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/"), name).alias("uri"),
        "n_lines",
    )
