"""Taking records out of page bodies and putting landed pages together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.json import null_empty_objects


def unwrap_records(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record of each page, pos being its 0-based place in the page's record list.

    `pages` holds a `records` array of JSON text (resultats of a range page, hits of the first
    results element of a page-feed page). Extra columns named in `keep` are carried along.
    """
    return pages.select(
        "run_id", "page_no", *keep, F.posexplode("records").alias("pos", "payload")
    )


def clean_range_payload(records: DataFrame) -> DataFrame:
    """Range-feed records land with every empty object replaced by null; page-feed hits as received."""
    cleaned = F.when(F.col("api") == "range", null_empty_objects("payload")).otherwise(
        F.col("payload")
    )
    return records.withColumn("payload", cleaned)


def concat_pages(landed_records: DataFrame) -> DataFrame:
    """Records of each run's landed pages appended in arrival order, duplicates kept.

    seq numbers a run's records in (page_no, pos) order from 0. The offset of each page is a
    running sum over the run's page counts (one row per page), joined back to the records, so no
    task orders a whole run's records.
    """
    page_sizes = landed_records.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = page_sizes.select(
        "run_id", "page_no", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    j = landed_records.join(offsets, ["run_id", "page_no"], "inner")
    return j.select(
        "run_id",
        (F.col("_offset") + F.col("pos")).cast("long").alias("seq"),
        "page_no",
        "pos",
        "payload",
    )
