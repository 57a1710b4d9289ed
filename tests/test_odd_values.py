"""One odd value must not stop a job or change other rows. All bodies here are made up."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from offerlake.functions.ranges import range_total
from offerlake.operators.offers import epoch_instant
from offerlake.plans import reports
from offerlake.plans.ingest import FeedIngest
from offerlake.plans.ingest_job import RESPONSE_SCHEMA, resumable_ingestion, run_ingestion
from offerlake.plans.sink import read_daily_ndjson

FEEDS = "source string, api string, keyword string, page_size int, guard int, country string, prefix string, bucket string"
RUNS = "run_id long, source string, run_ts timestamp, trigger string"


def tables(spark, pages):
    """One run a page: pages are (api, status, header, body)."""
    at = datetime(2025, 9, 2, 6, tzinfo=timezone.utc)
    feeds = [(f"f{i}", api, "data", 150, 3000, "FR", "p", "b") for i, (api, *_) in enumerate(pages)]
    runs = [(i, f"f{i}", at, "schedule") for i in range(len(pages))]
    rows = [(i, i, f"f{i}", 0, None, 1, at, status, header, body, 5) for i, (_, status, header, body) in enumerate(pages)]
    return spark.createDataFrame(feeds, FEEDS), spark.createDataFrame(runs, RUNS), spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_classes_of_odd_bodies(spark):
    header, hit = "offres 0-0/1", '{"hits":[{"a":1}],"nbPages":1}'
    cases = [
        ("range", header, '{"resultats":[{"a":1}]}<html>', "fatal"),
        ("range", header, "{'resultats':[{'a':1}]}", "fatal"),
        ("range", header, '{"resultats":[{"a":1}]}{}', "fatal"),
        ("range", header, ' {"resultats":[{"a":1}]}\n', "ok"),
        ("range", "offres 0-0/9223372036854775808", '{"resultats":[{"a":1}]}', "ok"),
        ("page", None, f'{{"results":[{hit},7]}}', "ok"),
        ("page", None, '{"results":[5]}', "fatal"),
        ("page", None, '{"results":[0]}', "empty"),
        ("page", None, '{"results":["0"]}', "fatal"),
        ("page", None, '{"results":[null]}', "empty"),
        ("page", None, '{"results":[]}', "fatal"),
    ]
    model = FeedIngest(*tables(spark, [(api, 200, h, body) for api, h, body, _ in cases]))
    found = {r.run_id: r["class"] for r in model.classified.select("run_id", "class").collect()}
    assert [found[i] for i in range(len(cases))] == [c[-1] for c in cases]


def test_records_that_are_no_objects(spark):
    records = ["abc", 5, "5", None, {"a": {}}, [1, "x"], True]
    pages = [("range", 200, "offres 0-6/7", json.dumps({"resultats": records})), ("page", 200, None, json.dumps({"results": [{"hits": records, "nbPages": 1}]}))]
    model = FeedIngest(*tables(spark, pages))
    for unwrapped in (reports.unwrap_range_records(model), reports.unwrap_page_hits(model)):
        rows = sorted(unwrapped.collect(), key=lambda r: r.pos)
        assert [json.loads(r.payload) if r.payload is not None else None for r in rows] == records


def test_large_numbers(spark):
    headers = [("a 1-2/9223372036854775807",), ("a 1-2/9223372036854775808",), ("a 1-2/00000000000000000000007",), ("x",), (None,)]
    found = spark.createDataFrame(headers, "h string").select(range_total("h")).collect()
    assert [r[0] for r in found] == [9223372036854775807, None, 7, None, None]
    seconds = spark.createDataFrame([(1_757_000_000,), (1_757_000_000_000_000,), (9_223_372_036_854_775_807,)], "s long")
    assert [r[0] is not None for r in seconds.select(epoch_instant(F.col("s"))).collect()] == [True, False, False]


@pytest.mark.parametrize("name", ["run", "resume"])
def test_a_second_ingestion_lands_what_is_new(spark, tmp_path, name):
    """The first call sees half of the responses, the second all of them, in the same folder."""
    pages = [("range", 200, "offres 0-0/1", f'{{"resultats":[{{"id":"{i}","s":"\\ud83d"}}]}}') for i in range(6)]
    feeds, runs, responses = tables(spark, pages)
    for part in (responses.where("run_id < 3"), responses):
        if name == "run":
            run_ingestion(feeds, runs, part, str(tmp_path / name))
        else:
            resumable_ingestion(feeds, runs, part, str(tmp_path / name), n_batches=2)
    lines = read_daily_ndjson(spark, str(tmp_path / name / "landing")).collect()
    assert sorted(json.loads(r.line)["id"] for r in lines) == [str(i) for i in range(6)]


def test_restart_over_half_written_pages(spark, tmp_path):
    feeds, runs, responses = tables(spark, [("range", 200, "offres 0-0/1", '{"resultats":[{"id":"7"}]}')])
    (tmp_path / "pages" / "broken").mkdir(parents=True)
    assert resumable_ingestion(feeds, runs, responses, str(tmp_path), n_batches=1).count() == 1
