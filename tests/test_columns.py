"""Day windows, range headers and keyword matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from offerlake.functions.ranges import range_first, range_last, range_total
from offerlake.functions.windows import (
    day_end_epoch,
    day_end_iso,
    day_start_epoch,
    day_start_iso,
    parse_iso_instant,
    previous_utc_day,
)

WINDOW_CASES = [
    ("2024-01-16T06:00:00Z", "2024-01-15", 1705276800, 1705363199),
    ("2024-03-01T00:00:00Z", "2024-02-29", 1709164800, 1709251199),
    ("2024-01-01T23:59:59Z", "2023-12-31", 1703980800, 1704067199),
    ("2024-04-01T00:30:00+02:00", "2024-03-30", 1711756800, 1711843199),
]


def test_previous_day_window_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(c[0],) for c in WINDOW_CASES], "t string").select(
            F.to_timestamp("t").alias("ts")
        )
        out = df.select(previous_utc_day("ts").alias("day")).select(
            "day",
            day_start_iso("day"),
            day_end_iso("day"),
            day_start_epoch("day"),
            day_end_epoch("day"),
        )
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (_, day, lo, hi), row in zip(WINDOW_CASES, rows):
        assert row[0] == dt.date.fromisoformat(day)
        assert row[1] == f"{day}T00:00:00Z" and row[2] == f"{day}T23:59:59Z"
        assert (row[3], row[4]) == (lo, hi)


def test_parse_iso_instant(spark):
    texts = [
        "2025-10-01T00:00:00Z",
        "2025-10-01T00:00:00.5Z",
        "2025-10-01T02:00:00+02:00",
        "2025-10-01T00:00:00",
        "2025-02-30T00:00:00Z",
        "not a date",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_instant("t"))).collect()]
    base = 1759276800 * 1_000_000
    assert got == [base, base + 500_000, base, None, None, None]


def test_content_range(spark):
    headers = ["offres 150-299/2741", "offres */5", "", "x 0-0/1 y", "9-8/99999999999999999999"]
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [tuple(r) for r in df.select(range_first("h"), range_last("h"), range_total("h")).collect()]
    assert got == [(150, 299, 2741), (None, None, None), (None, None, None), (0, 0, 1), (9, 8, None)]
