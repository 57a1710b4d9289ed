"""Response bodies made up for the tests: repeated keys, long numbers and absurd totals."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from offerlake.operators import paging
from offerlake.plans import reports
from offerlake.plans.ingest import FeedIngest

FEEDS = "source string, api string, keyword string, page_size int, guard int, country string, prefix string, bucket string"
RUNS = "run_id long, source string, run_ts timestamp, trigger string"
PAGES = (
    "response_id long, run_id long, source string, page_no int, request_range string, attempt int, "
    "fetched_at timestamp, status int, content_range string, body string, elapsed_ms int"
)
AT = dt.datetime(2025, 10, 2, 6)


def model(spark, pages):
    feeds = [("r", "range", "data", 2, None, None, "p", "b"), ("p", "page", "data", 2, None, "FR", "p", "b")]
    runs = sorted({(run, source, AT, "schedule") for run, source, *_ in pages})
    rows = [(i, run, source, page, None, 1, AT, 200, header, body, 5) for i, (run, source, page, header, body) in enumerate(pages)]
    return FeedIngest(spark.createDataFrame(feeds, FEEDS), spark.createDataFrame(runs, RUNS), spark.createDataFrame(rows, PAGES))


@pytest.fixture(params=["true", "false"])
def repeated_keys(spark, request):
    """Sessions that let variants repeat a key, and plain ones."""
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", request.param)
    yield
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)


def test_no_record_is_lost_or_changed(spark, repeated_keys):
    records = [
        '{"a":1,"a":2}', '"text"', '"a \\"b\\" [1"', "null", "1e400", "12345678901234567890.5", "-7",
        '{"x":1e400,"y":[0.1234567890123456789,{"z":-1.5E-7}],"s":"1e400, 12345678901234567890"}',
    ]
    listed = ", ".join(records)
    m = model(spark, [
        (1, "r", 0, "offres 0-1/2", f'{{"resultats":[{listed}]}}'),
        (2, "p", 0, None, f'{{"results":[{{"hits":[{listed}],"nbPages":1,"nbHits":8}}]}}'),
    ])
    assert {r["class"] for r in reports.classify_responses(m).collect()} == {"ok"}
    for found in (reports.unwrap_range_records(m), reports.unwrap_page_hits(m)):
        exact = lambda text: json.loads(text, parse_float=str, parse_int=str, object_pairs_hook=list)
        got = [r.payload or "null" for r in found.orderBy("pos").collect()]
        assert list(map(exact, got)) == list(map(exact, records))


def test_absurd_totals_stay_in_their_run(spark, monkeypatch):
    monkeypatch.setattr(paging, "MOST_PAGES", 50)
    body = '{"resultats":[{"id":"a"},{"id":"b"}]}'
    hits = '{"results":[{"hits":[{"objectID":"a"}],"nbPages":%d,"nbHits":1}]}'
    m = model(spark, [
        (1, "r", 0, "offres 0-1/9000000000000000000", body), (1, "r", 1, "offres 2-3/4", body),
        (2, "r", 0, "offres 0-1/2", body),
        (3, "p", 0, None, hits % (2**31 - 1)), (4, "p", 0, None, hits % 2), (4, "p", 1, None, hits % 2),
    ])
    planned = {r.run_id: r.planned for r in reports.request_counts_per_run(m).collect()}
    assert planned == {1: 50, 2: 2, 3: 50, 4: 2}
    landed = {r.run_id: (r.pages_landed, r.stop_class) for r in reports.day_outcomes(m).collect()}
    assert landed == {1: (2, "missing"), 2: (1, "missing"), 3: (1, "missing"), 4: (2, None)}
