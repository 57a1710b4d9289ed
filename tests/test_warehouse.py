"""The refreshed catalogue against one built anew from all lines of the zone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.operators import landing
from offerlake.plans.catalogue import offer_catalogue
from offerlake.plans.ingest_job import stored_model
from offerlake.plans.warehouse import OfferWarehouse
from offerlake.plans.zone import day_line_numbers
from offerlake.sources.tables import FeedTables
from offerlake.storage import new_job_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_equal_a_new_build(spark, data_root, scale, monkeypatch):
    folder, made = f"{data_root}/{scale}", []
    monkeypatch.setattr(jobs, "OfferWarehouse", lambda *a: made.append(OfferWarehouse(*a)) or made[0])
    changes = {(r.api, r.offer_id): r for r in jobs.refresh_offer_catalogue(spark, folder).collect()}

    t = FeedTables(spark, folder)
    merged = jobs.merge_into_landing(spark, folder)
    old = t.landing_lines.select("file_name", "line_no", "written_at").distinct()
    lines = merged.join(old, ["file_name", "line_no"], "left").select(
        "source", "day", F.coalesce("file_name", "source").alias("file_name"), "line_no", "line",
        F.coalesce("written_at", F.lit("2100-01-01").cast("timestamp")).alias("written_at"),
    )
    zone = landing.with_api(landing.read_landing_zone(lines), t.feeds)
    key = lambda rows: {(r.api, r.offer_id): tuple(r)[2:] for r in rows.collect()}
    after, before = key(offer_catalogue(landing.objects_only(zone))), key(jobs.build_offer_catalogue(spark, folder))
    assert key(made[0].offers()) == after
    expected = {k for k in {*before, *after} if before.get(k) != after.get(k)}
    assert set(changes) == expected
    for k, r in changes.items():
        assert r.change == ("added" if k not in before else "updated" if k in after else "removed")
        assert tuple(r)[3:] == after.get(k, before.get(k))
    again = stored_model(t.feeds, t.feed_runs, t.page_responses, new_job_dir(spark, "again")).landed
    assert made[0].land(again, t.feeds).collect() == [] and key(made[0].offers()) == after


def test_files_do_not_grow_with_days(spark, tmp_path):
    first, days = dt.datetime(2025, 10, 1), 40
    rows = [("f", (first + dt.timedelta(i)).date(), "f", 1, f'{{"id": "{i}"}}', first, "range") for i in range(days)]
    columns = "source string, day date, file_name string, line_no int, payload string, written_at timestamp, api string"
    warehouse = OfferWarehouse(spark, str(tmp_path))
    assert warehouse.open(spark.createDataFrame(rows, columns).coalesce(2)).count() == days
    assert len(list(Path(tmp_path, "lines").rglob("*.parquet"))) <= 2
    # The first day lands again without any offer, the second with another one.
    landed = [("f", rows[0][1], 0, 0, "null"), ("f", rows[1][1], 0, 0, '{"id": "new"}')]
    batch = spark.createDataFrame(landed, "source string, day date, page_no int, pos int, payload string")
    changes = warehouse.land(batch, spark.createDataFrame([("f", "range")], "source string, api string"))
    assert {(r.offer_id, r.change) for r in changes.collect()} == {("0", "removed"), ("1", "removed"), ("new", "added")}


def test_lines_are_numbered_by_pages(spark, sf_check):
    t = FeedTables(spark, sf_check)
    model = stored_model(t.feeds, t.feed_runs, t.page_responses, new_job_dir(spark, "numbered"))
    rows = lambda table: sorted(map(tuple, table.select("source", "day", "line_no", "page_no", "pos", "payload").collect()))
    numbered = rows(model.landed_lines)
    assert numbered and numbered == rows(day_line_numbers(model.landed))
