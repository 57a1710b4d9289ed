"""The ingestion against a serial reading of the same recorded responses, and paging cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from offerlake.plans.ingest import FeedIngest
from offerlake.plans.reports import day_outcomes, requests_issued
from offerlake.sources.tables import FeedTables


def _canon(text):
    return json.dumps(json.loads(text), ensure_ascii=False) if text is not None else "null"


FEEDS = [
    ("rng", "range", "data", 150, 3000, None, "range-feed/data", "bucket"),
    ("pg", "page", "data", 30, None, "FR", "page-feed/data", "bucket"),
]
FEED_SCHEMA = (
    "source string, api string, keyword string, page_size int, guard int, country string, "
    "prefix string, bucket string"
)
RESP_SCHEMA = (
    "response_id long, run_id long, source string, page_no int, attempt int, fetched_at timestamp, "
    "status int, content_range string, body string"
)


def _range_body(n: int, start: int = 0) -> str:
    return json.dumps({"resultats": [{"id": f"R{start + i}"} for i in range(n)]})


def _page_body(n: int, nb_pages=3) -> str:
    first = {"hits": [{"objectID": f"H{i}"} for i in range(n)], "nbHits": 90}
    if nb_pages is not None:
        first["nbPages"] = nb_pages
    return json.dumps({"results": [first]})


def _model(spark, responses, runs=None):
    feeds = spark.createDataFrame(FEEDS, FEED_SCHEMA)
    runs = runs or [(1, "rng", dt.datetime(2024, 1, 16, 6), "schedule"), (2, "pg", dt.datetime(2024, 1, 16, 6), "schedule")]
    run_df = spark.createDataFrame(runs, "run_id long, source string, run_ts timestamp, trigger string")
    rows = []
    for i, (run_id, source, page_no, status, header, body) in enumerate(responses):
        rows.append((i, run_id, source, page_no, 1, dt.datetime(2024, 1, 16, 6, 0, i), status, header, body))
    resp = spark.createDataFrame(rows, RESP_SCHEMA)
    return FeedIngest(feeds, run_df, resp)


@pytest.mark.parametrize(
    "total, requests, last_range, records",
    [(1, 2, "150-150", 1), (40, 2, "150-189", 40), (150, 2, "150-299", 150), (151, 3, "300-449", 151),
     (3000, 21, "3000-3149", 3000), (3150, 22, "3150-3299", 3150), (3151, 22, "3150-3299", 3151),
     (5000, 22, "3150-3299", 3300)],
)
def test_range_paging_limits(spark, total, requests, last_range, records):
    responses = []
    start, page = 0, 0
    while start < max(total, 1) + 150 * 30 and page < 40:
        n = max(0, min(150, total - start))
        last = start + n - 1
        header = f"offres {start}-{last}/{total}" if n else None
        status = 206 if n else 416
        body = _range_body(n, start) if n else '{"message":"out of range"}'
        if page == 0:
            header = f"offres 0-{min(149, total - 1)}/{total}"
        responses.append((1, "rng", page, status, header, body))
        start += 150
        page += 1
    m = _model(spark, responses, runs=[(1, "rng", dt.datetime(2024, 1, 16, 6), "schedule")])
    issued = requests_issued(m).orderBy("page_no").collect()
    assert len(issued) == requests
    assert issued[-1].request_range == last_range
    assert m.landed.count() == records


OUTCOME_CASES = [
    # (pages as (status, header, body) for the range feed, landed page numbers, withheld)
    ([(206, "offres 0-1/450", _range_body(2)), (500, None, "err"), (206, "offres 300-301/450", _range_body(2))], [0], False),
    ([(206, "offres 0-1/450", _range_body(2)), (206, "offres 150-150/450", '{"resultats":[]}'), (206, "offres 300-301/450", _range_body(2))], [0], False),
    ([(401, None, "denied")], [], False),
    ([(206, "offres 0-1/450", _range_body(2)), (200, "offres 150-151/450", "<html>oops</html>")], [], True),
    ([(206, "offres 0-1/450", _range_body(2)), (500, None, "err"), (200, None, "<html></html>")], [0], False),
    ([(206, "offres 0-1/450", _range_body(2)), (204, None, None)], [0], False),
    ([(206, "offres 0-1/450", _range_body(2)), (206, None, _range_body(2))], [0], False),
    ([(206, None, _range_body(2))], [], True),
    ([(206, "offres */5", _range_body(2))], [], True),
]


@pytest.mark.parametrize("pages, landed, withheld", OUTCOME_CASES)
def test_range_outcomes(spark, pages, landed, withheld):
    responses = [(1, "rng", i, s, h, b) for i, (s, h, b) in enumerate(pages)]
    m = _model(spark, responses)
    got = sorted({r.page_no for r in m.landed.collect()})
    assert got == landed
    out = {r.run_id: r for r in day_outcomes(m).collect()}
    assert out[1].withheld is withheld


PAGE_CASES = [
    ([(200, _page_body(30)), (500, "err"), (200, _page_body(30))], [0], False),
    ([(200, _page_body(30)), (204, "")], [], True),
    ([(200, '{"results":[]}')], [], True),
    ([(200, _page_body(30, nb_pages=None))], [], True),
    ([(200, _page_body(30, nb_pages=0))], [0], False),
    ([(200, _page_body(30)), (200, json.dumps({"results": [{"hits": [{"objectID": "H0"}]}, {"hits": []}]})), (200, _page_body(5))], [0, 1, 2], False),
]


@pytest.mark.parametrize("pages, landed, withheld", PAGE_CASES)
def test_page_outcomes(spark, pages, landed, withheld):
    responses = [(2, "pg", i, s, None, b) for i, (s, b) in enumerate(pages)]
    m = _model(spark, responses)
    got = sorted({r.page_no for r in m.landed.collect()})
    assert got == landed
    out = {r.run_id: r for r in day_outcomes(m).collect()}
    assert out[2].withheld is withheld


def test_repeated_record_is_kept(spark):
    body0 = json.dumps({"resultats": [{"id": "A"}, {"id": "B"}]})
    body1 = json.dumps({"resultats": [{"id": "B"}, {"id": "C"}]})
    m = _model(spark, [(1, "rng", 0, 206, "offres 0-1/4", body0), (1, "rng", 1, 206, "offres 150-151/4", body1)])
    ids = [json.loads(r.payload)["id"] for r in m.landed.orderBy("page_no", "pos").collect()]
    assert ids == ["A", "B", "B", "C"]


def test_landed_records_are_spread_by_page(spark, sf_small, capsys):
    t = FeedTables(spark, sf_small)
    landed = FeedIngest(t.feeds, t.feed_runs, t.page_responses).landed
    landed.collect()
    landed.explain()
    executed = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert any("SortMergeJoin [run_id" in x and "LeftSemi" in x for x in executed.splitlines())
