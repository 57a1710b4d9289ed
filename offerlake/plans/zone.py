"""Changing the landing zone: merging a new batch into it, diffing a batch against it, and the
current-offer table.

Partitions are (source, day). A merge rewrites exactly the partitions the new batch lands, with
dynamic partition overwrite, and never deletes a partition the batch does not land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlake.functions.json import encode_json_line
from offerlake.operators.landing import distinct_lines
from offerlake.operators.offers import offer_ids_from_payload
from offerlake.storage import shared_dir

ZONE_SCHEMA = "origin string, file_name string, line_no int, line string, source string, day date"
ZONE_COLUMNS = ("source", "day", "origin", "file_name", "line_no", "line")


def day_line_numbers(landed: DataFrame) -> DataFrame:
    """Adds line_no 1, 2, ... within each (source, day) in (page_no, pos) order.

    A page's first line number is a running sum over the day's page sizes (one row per page),
    joined back to the records, so no task orders a whole day of records. Rows that have their
    line_no already stay as they are.
    """
    if "line_no" in landed.columns:
        return landed
    sizes = landed.groupBy("source", "day", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("source", "day").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "source", "day", "page_no", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    j = landed.join(offsets.hint("merge"), ["source", "day", "page_no"])  # keeps records spread by page
    return j.withColumn("line_no", (F.col("_offset") + F.col("pos") + 1).cast("int")).drop("_offset")


def _write_zone(rows: DataFrame, path: str) -> None:
    (
        rows.hint("rebalance", "source", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "day")
        .parquet(path)
    )


def merge_into_landing(landed: DataFrame, landing_lines: DataFrame, zone_path: str) -> DataFrame:
    """Upsert a landed batch into a landing-zone table at `zone_path` and return the merged zone.

    The table is created from `landing_lines` if it does not exist yet (origin kept). Each
    (source, day) the batch lands is replaced wholly by its lines (origin new, file_name null,
    line_no in (page_no, pos) order); every other partition stays as it was, bad lines included.
    """
    spark = landed.sparkSession
    ready = f"{zone_path.rstrip('/')}_ready"
    try:
        spark.read.schema("at timestamp").parquet(ready).limit(0).collect()
    except AnalysisException:  # never created, or stopped before all of it was copied
        old = distinct_lines(landing_lines).select(
            "source", "day", F.lit("kept").alias("origin"), "file_name", "line_no", "line"
        )
        _write_zone(old, zone_path)
        spark.range(1).select(F.current_timestamp().alias("at")).write.mode("overwrite").parquet(ready)
    new = day_line_numbers(landed).select(
        "source",
        "day",
        F.lit("new").alias("origin"),
        F.lit(None).cast("string").alias("file_name"),
        "line_no",
        encode_json_line("payload").alias("line"),
    )
    _write_zone(new, zone_path)
    return spark.read.schema(ZONE_SCHEMA).parquet(zone_path).select(*ZONE_COLUMNS)


def landing_diff(landed: DataFrame, zone: DataFrame, feeds: DataFrame) -> DataFrame:
    """For each feed-day a batch lands: its rows, the rows stored now, and offer ids added/removed."""
    api = feeds.select("source", "api")
    new_n = landed.groupBy("source", "day").agg(F.count(F.lit(1)).cast("long").alias("n_new"))
    old_n = zone.groupBy("source", "day").agg(F.count(F.lit(1)).cast("long").alias("n_old"))
    new_ids = offer_ids_from_payload(landed.join(api, "source")).select("source", "day", "offer_id")
    old_ids = offer_ids_from_payload(zone.join(api, "source")).select("source", "day", "offer_id")
    new_ids = new_ids.where(F.col("offer_id").isNotNull()).distinct().withColumn("_new", F.lit(1))
    old_ids = (
        old_ids.where(F.col("offer_id").isNotNull())
        .join(new_n.select("source", "day"), ["source", "day"], "left_semi")
        .distinct()
        .withColumn("_old", F.lit(1))
    )
    both = new_ids.join(old_ids, ["source", "day", "offer_id"], "full_outer")
    changes = both.groupBy("source", "day").agg(
        F.count(F.when(F.col("_old").isNull(), 1)).cast("long").alias("added"),
        F.count(F.when(F.col("_new").isNull(), 1)).cast("long").alias("removed"),
    )
    return (
        new_n.join(old_n, ["source", "day"], "left")
        .join(changes, ["source", "day"], "left")
        .select(
            "source",
            "day",
            "n_new",
            F.coalesce("n_old", F.lit(0)).cast("long").alias("n_old"),
            F.coalesce("added", F.lit(0)).cast("long").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        )
    )


OFFER_SCHEMA = (
    "source string, offer_id string, day date, written_at timestamp, file_name string, "
    "line_no int, payload string, bucket int"
)
OFFER_BUCKETS = 16


def _latest(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("day", "written_at", "file_name", "line_no", "payload"))
    agg = rows.groupBy("source", "offer_id", "bucket").agg(latest.alias("_v"))
    return agg.select(
        "source", "offer_id", "_v.day", "_v.written_at", "_v.file_name", "_v.line_no", "_v.payload",
        "bucket",
    )


def upsert_offers(rows: DataFrame, table_path: str, n_buckets: int = OFFER_BUCKETS) -> DataFrame:
    """Merge offer lines into the current-offer table at `table_path`, keyed by (source, offer_id).

    The version with the latest day wins, then the latest write, then the greatest file name and
    line number; an older day arriving late never replaces a newer version. The table is split
    into `n_buckets` partitions by a hash of the key, and a merge rewrites only the buckets its
    rows fall in (dynamic partition overwrite). The batch is reduced to one version per key first;
    the merged buckets are checkpointed before the write, so the write never reads the partitions
    it replaces. Returns the current table.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    bucket = F.pmod(F.xxhash64("source", "offer_id"), F.lit(n_buckets)).cast("int")
    incoming = rows.where(F.col("offer_id").isNotNull()).select(
        "source", "offer_id", "day", "written_at", "file_name", "line_no", "payload", bucket.alias("bucket")
    )
    incoming = _latest(incoming).checkpoint()
    touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
    current = read_offer_table(spark, table_path)
    if current is None:
        merged = incoming
    else:
        merged = _latest(incoming.unionByName(current.where(F.col("bucket").isin(touched)))).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )
    return read_offer_table(spark, table_path).select(
        "source", "offer_id", "day", "file_name", "line_no", "payload"
    )


def read_offer_table(spark, table_path: str) -> DataFrame | None:
    """The current offer table, or None before the first merge."""
    try:
        table = spark.read.schema(OFFER_SCHEMA).parquet(table_path)
        table.limit(0).collect()
        return table
    except AnalysisException:
        return None
