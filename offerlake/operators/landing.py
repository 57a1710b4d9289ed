"""The landing zone as a table of lines: valid JSON lines, rejected lines and their statistics.

A landing line is one offer as JSON text. The zone may hold blank lines, truncated JSON, a
byte-order mark before a first line, and files listed twice; (file_name, line_no) names a line.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json import count_empty_objects, is_complete_json, strip_json_text
from offerlake.functions.windows import day_start_epoch

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(landing_lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file listed twice gives copies of whole rows, so a
    row-level distinct (a hash aggregate that removes copies map-side) is enough."""
    cols = ["source", "day", "file_name", "line_no", "line", "written_at"]
    return landing_lines.select(*cols).distinct()


def line_sizes(landing_lines: DataFrame) -> DataFrame:
    """UTF-8 size of every line, once per (file_name, line_no); the text itself is not shuffled."""
    return landing_lines.select("source", "day", *LINE_KEY, F.octet_length("line").alias("size")).distinct()


def _checked(lines: DataFrame) -> DataFrame:
    trimmed = lines.withColumn("_text", strip_json_text("line"))
    return trimmed.withColumn("_valid", is_complete_json("_text"))


def read_landing_zone(landing_lines: DataFrame) -> DataFrame:
    """Valid lines with their partition columns: payload is the trimmed JSON text, is_null marks
    the literal null. Blank and broken lines are left out (see invalid_json_lines)."""
    return valid_lines(distinct_lines(landing_lines))


def valid_lines(lines: DataFrame) -> DataFrame:
    """The same for lines as they are listed: a line of a file listed twice comes out twice. For
    jobs that remove copies later, from fewer columns."""
    good = _checked(lines).where("_valid")
    return good.select(
        "source",
        "day",
        "file_name",
        "line_no",
        F.col("_text").alias("payload"),
        (F.col("_text") == "null").alias("is_null"),
        "written_at",
    )


def invalid_json_lines(landing_lines: DataFrame) -> DataFrame:
    """Lines that are blank or not one complete JSON value, with the reason and the line's start."""
    bad = _checked(distinct_lines(landing_lines)).where(~F.col("_valid"))
    reason = F.when(F.col("_text") == "", F.lit("blank")).otherwise(F.lit("not_json"))
    return bad.select(
        "file_name", "line_no", "source", "day", reason.alias("reason"),
        F.substring("line", 1, 200).alias("head"),
    )


def with_api(zone: DataFrame, feeds: DataFrame) -> DataFrame:
    """Lines whose source is a configured feed (exact match), with the feed's api."""
    return zone.join(feeds.select("source", "api"), "source", "inner")


def objects_only(zone: DataFrame) -> DataFrame:
    """Lines whose value is a JSON object."""
    return zone.where(F.col("payload").startswith("{"))


def landed_bytes_per_day(landing_lines: DataFrame) -> DataFrame:
    """Files, lines and bytes (UTF-8, one line break each) of every feed-day, bad lines included."""
    lines = line_sizes(landing_lines)
    return lines.groupBy("source", "day").agg(
        F.count_distinct("file_name").cast("long").alias("n_files"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum(F.col("size") + 1).cast("long").alias("n_bytes"),
    )


def late_landings(landing_lines: DataFrame, min_delay_hours: int = 24) -> DataFrame:
    """Files written at least `min_delay_hours` after their day ended (for instance backfills)."""
    files = landing_lines.groupBy("file_name").agg(
        F.first("source").alias("source"),
        F.first("day").alias("day"),
        F.max("written_at").alias("written_at"),
        F.count_distinct("line_no").cast("long").alias("n_lines"),
    )
    day_end_micros = (day_start_epoch("day") + F.lit(86_400)) * F.lit(1_000_000)
    delay = F.floor((F.unix_micros("written_at") - day_end_micros) / F.lit(3_600_000_000)).cast("long")
    return files.withColumn("delay_hours", delay).where(F.col("delay_hours") >= min_delay_hours).select(
        "file_name", "source", "day", "written_at", "delay_hours", "n_lines"
    )


def empty_object_census(zone: DataFrame) -> DataFrame:
    """Empty objects left in each feed-day of valid lines: lines holding one and their total."""
    n = count_empty_objects("payload")
    return zone.withColumn("_n", n).groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count(F.when(F.col("_n") > 0, 1)).cast("long").alias("lines_with_empty"),
        F.sum("_n").cast("long").alias("n_empty"),
    )


def line_length_quantiles(landing_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of UTF-8 line sizes per feed, bad lines included.

    percentile_approx keeps a bounded sketch per group and returns values that occur in the data;
    with this accuracy the rank error is far below one percent.
    """
    lines = line_sizes(landing_lines)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("n_lines"), q.alias("_q"))
    return agg.select(
        "source",
        "n_lines",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _paths(value, prefix: str, out: set) -> None:
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}.{key}" if prefix else key
            out.add((path, _json_type(child)))
            _paths(child, path, out)
    elif isinstance(value, list):
        path = f"{prefix}[]"
        for child in value:
            out.add((path, _json_type(child)))
            _paths(child, path, out)


def _line_paths(batches):
    for pdf in batches:
        apis, paths, types = [], [], []
        for api, payload in zip(pdf["api"], pdf["payload"]):
            seen: set = set()
            _paths(json.loads(payload), "", seen)
            for path, kind in seen:
                apis.append(api)
                paths.append(path)
                types.append(kind)
        yield pd.DataFrame({"api": apis, "path": paths, "json_type": types})


def payload_field_census(objects: DataFrame) -> DataFrame:
    """Which field paths occur with which JSON types, per api, and in how many lines.

    A path is `name`, `parent.name`, or `parent[]` for any element of an array. Each line is walked
    once in Arrow batches and yields its distinct (path, type) pairs; the counting is a partial
    aggregate, so a common path does not gather in one task.
    """
    pairs = objects.select("api", "payload").mapInPandas(
        _line_paths, "api string, path string, json_type string"
    )
    return pairs.groupBy("api", "path", "json_type").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
