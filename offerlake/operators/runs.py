"""The run log: which runs count, and the day each one asks for.

A run asks for the UTC day before its run instant. A run counts (is valid) when its source names a
configured feed exactly and it has a run instant; the log may hold a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.windows import (
    day_end_epoch,
    day_end_iso,
    day_start_epoch,
    day_start_iso,
    previous_utc_day,
)

FEED_COLUMNS = ("api", "keyword", "page_size", "guard", "country", "prefix", "bucket")


def distinct_runs(feed_runs: DataFrame) -> DataFrame:
    """One row per run_id: repeated log lines are copies of each other, so a row-level distinct
    removes them."""
    return feed_runs.select("run_id", "source", "run_ts", "trigger").distinct()


def validate_runs(feeds: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Every logged run with its target day, its feed's api, and whether (and why not) it counts.

    reason is null for a valid run, unknown_source when the source is not a feed (compared
    exactly: case and spaces count), else no_run_ts.
    """
    runs = distinct_runs(feed_runs)
    known = feeds.select("source", "api")
    j = runs.join(known, "source", "left")
    reason = F.when(F.col("api").isNull(), F.lit("unknown_source")).when(
        F.col("run_ts").isNull(), F.lit("no_run_ts")
    )
    return j.select(
        "run_id",
        "source",
        "run_ts",
        "trigger",
        previous_utc_day("run_ts").alias("day"),
        "api",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_runs(feeds: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Valid runs with their day and the settings of their feed (api, page size, guard, ...)."""
    runs = distinct_runs(feed_runs).where(F.col("run_ts").isNotNull())
    cfg = feeds.select("source", *FEED_COLUMNS)
    return runs.join(cfg, "source", "inner").select(
        "run_id",
        "source",
        "run_ts",
        "trigger",
        previous_utc_day("run_ts").alias("day"),
        *FEED_COLUMNS,
    )


def previous_day_window(feed_runs: DataFrame) -> DataFrame:
    """Each run instant mapped to the previous UTC day and its bounds, as ISO text and epoch seconds."""
    runs = distinct_runs(feed_runs).where(F.col("run_ts").isNotNull())
    day = previous_utc_day("run_ts")
    return runs.select("run_id", day.alias("day")).select(
        "run_id",
        "day",
        day_start_iso("day").alias("min_iso"),
        day_end_iso("day").alias("max_iso"),
        day_start_epoch("day").alias("min_ts"),
        day_end_epoch("day").alias("max_ts"),
    )
