"""Landing jobs on the sf0.01 tables against plain-Python statements of their results."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from offerlake import jobs


def _landed_keys(rows):
    return sorted((r[0], r[1], r[2], r[3], r[4]) for r in rows)


def _zone_lines(folder):
    lines = pd.read_parquet(f"{folder}/landing_lines.parquet").drop_duplicates(["file_name", "line_no"])
    out = []
    for r in lines.itertuples():
        text = r.line[1:] if r.line.startswith("﻿") else r.line
        text = text.strip(" \t\n\r")
        try:
            value = json.loads(text)
        except ValueError:
            continue
        out.append((r.source, r.day.date() if hasattr(r.day, "date") else r.day, value))
    return out


def _offer_id(api, value):
    key = "id" if api == "range" else "objectID"
    if isinstance(value, dict) and isinstance(value.get(key), str):
        return value[key]
    return None


def test_scans_from_the_stored_responses(spark, sf_check):
    from offerlake.plans import reports
    from offerlake.plans.ingest import FeedIngest
    from offerlake.sources.tables import FeedTables

    t = FeedTables(spark, sf_check)
    model = FeedIngest(t.feeds, t.feed_runs, t.page_responses)
    for job, report in ((jobs.scan_range_pages, reports.scan_range_pages), (jobs.scan_numbered_pages, reports.scan_numbered_pages)):
        got = sorted(tuple(r) for r in job(spark, sf_check).collect())
        assert got == sorted(tuple(r) for r in report(model).collect())
