"""Reports over small ingestions built here: winners, losses, fatal reasons, requests."""

from __future__ import annotations

import datetime as dt
import json

from offerlake.operators.paging import render_requests
from offerlake.plans import reports
from offerlake.plans.ingest import FeedIngest

FEED_SCHEMA = (
    "source string, api string, keyword string, page_size int, guard int, country string, "
    "prefix string, bucket string"
)
RUN_SCHEMA = "run_id long, source string, run_ts timestamp, trigger string"
RESP_SCHEMA = (
    "response_id long, run_id long, source string, page_no int, attempt int, fetched_at timestamp, "
    "status int, content_range string, body string"
)
FEEDS = [
    ("rng", "range", "big data", 150, 300, None, "range-feed/big-data", "raw"),
    ("pg", "page", "data & cloud", 30, None, "FR", "page-feed/data", "raw"),
]
T0 = dt.datetime(2024, 1, 16, 6)


def _range(n, start=0):
    return json.dumps({"resultats": [{"id": f"R{start + i}", "s": {}} for i in range(n)]})


def _hits(n, nb_pages=2, nb_hits=45):
    return json.dumps({"results": [{"hits": [{"objectID": f"H{i}"} for i in range(n)], "nbPages": nb_pages, "nbHits": nb_hits}]})


def _model(spark, runs, responses):
    feeds = spark.createDataFrame(FEEDS, FEED_SCHEMA)
    run_df = spark.createDataFrame(runs, RUN_SCHEMA)
    rows = [
        (i, run_id, src, page, attempt, T0 + dt.timedelta(seconds=i), status, header, body)
        for i, (run_id, src, page, attempt, status, header, body) in enumerate(responses)
    ]
    return FeedIngest(feeds, run_df, spark.createDataFrame(rows, RESP_SCHEMA))


def test_later_partial_run_beats_earlier_complete_one(spark):
    runs = [
        (1, "rng", T0, "schedule"),
        (2, "rng", T0 + dt.timedelta(hours=1), "poll"),
        (3, "rng", T0 + dt.timedelta(hours=2), "poll"),
    ]
    responses = [
        (1, "rng", 0, 1, 206, "offres 0-1/2", _range(2)),
        (1, "rng", 1, 1, 204, None, None),
        (2, "rng", 0, 1, 206, "offres 0-0/5", _range(1)),
        (2, "rng", 1, 1, 500, None, "boom"),
        (3, "rng", 0, 1, None, None, None),
    ]
    m = _model(spark, runs, responses)
    row = reports.latest_run_per_day(m).first()
    assert (row.n_runs, row.n_landing, row.latest_run_id, row.winner_run_id) == (3, 2, 3, 2)
    assert sorted(r.run_id for r in m.landed.collect()) == [2]
    assert [json.loads(r.payload) for r in m.landed.collect()] == [{"id": "R0", "s": None}]
    fatal = reports.fatal_days(m).collect()
    assert [(r.run_id, r.page_no, r.reason) for r in fatal] == [(3, 0, "no_status")]


def test_retry_keeps_the_highest_attempt(spark):
    runs = [(1, "rng", T0, "schedule")]
    responses = [
        (1, "rng", 0, 1, 206, "offres 0-1/2", _range(2)),
        (1, "rng", 1, 1, 503, None, "later"),
        (1, "rng", 1, 2, 416, None, "done"),
    ]
    m = _model(spark, runs, responses)
    errors = reports.error_report(m).collect()
    assert [(r.page_no, r.status, r.request, r.body_head) for r in errors] == [(1, 416, "150-151", "done")]


def test_cap_and_loss(spark):
    runs = [(1, "rng", T0, "schedule")]
    responses = [(1, "rng", k, 1, 206, f"offres {150 * k}-{150 * k + 149}/1000", _range(150, 150 * k)) for k in range(4)]
    responses += [(1, "rng", 4, 1, 206, "offres 600-749/1000", _range(150, 600))]
    m = _model(spark, runs, responses)
    uncapped = reports.plan_range_requests(m).count()
    capped = [r.request_range for r in reports.cap_offsets(m).orderBy("page_no").collect()]
    assert uncapped == 8
    assert capped == ["0-149", "150-299", "300-449", "450-599"]
    loss = reports.loss_report(m).first()
    assert (loss.announced, loss.landed, loss.lost, loss.capped, loss.stopped) == (1000, 600, 400, True, False)


def test_dropped_good_pages_and_counts(spark):
    runs = [(2, "pg", T0, "schedule")]
    body3 = json.dumps({"results": [{"hits": [{"objectID": "x"}], "nbPages": 9, "nbHits": 1}]})
    responses = [
        (2, "pg", 0, 1, 200, None, _hits(30, nb_pages=4, nb_hits=95)),
        (2, "pg", 1, 1, 502, None, "<html>bad gateway</html>"),
        (2, "pg", 2, 1, 200, None, _hits(30)),
        (2, "pg", 3, 1, 200, None, body3),
    ]
    m = _model(spark, runs, responses)
    dropped = sorted((r.page_no, r.n_records, r.stop_page) for r in reports.dropped_good_pages(m).collect())
    assert dropped == [(2, 30, 1), (3, 1, 1)]
    counts = [(r.page_no, r.n_records, r.announced_total, r.announced_pages) for r in reports.page_counts(m).collect()]
    assert counts == [(0, 30, 95, 4)]
    per_run = reports.request_counts_per_run(m).first()
    assert (per_run.planned, per_run.issued, per_run.recorded, per_run.landed) == (4, 2, 4, 1)


def test_render_requests(spark):
    runs = [(1, "rng", T0, "schedule"), (2, "pg", T0, "schedule")]
    responses = [
        (1, "rng", 0, 1, 206, "offres 0-0/1", _range(1)),
        (2, "pg", 0, 1, 200, None, _hits(1, nb_pages=1)),
    ]
    m = _model(spark, runs, responses)
    got = {(r.run_id, r.page_no): (r.params, r.query) for r in render_requests(m.plan, m.runs).collect()}
    assert got[(1, 0)][0] == {
        "motsCles": "big data",
        "minCreationDate": "2024-01-15T00:00:00Z",
        "maxCreationDate": "2024-01-15T23:59:59Z",
        "range": "0-149",
    }
    assert got[(1, 1)][0]["range"] == "150-150"
    assert got[(2, 0)] == (
        None,
        "query=data+%26+cloud&hitsPerPage=30&page=0&filters=published_at_timestamp>=1705276800"
        " AND published_at_timestamp<=1705363199 AND offices.country_code:FR",
    )


def test_unknown_sources_and_missing_instants_are_quarantined(spark):
    runs = [(1, "RNG", T0, "schedule"), (2, "rng", None, None), (3, "rng", T0, None)]
    responses = [(1, "RNG", 0, 1, 206, "offres 0-0/1", _range(1)), (3, "rng", 0, 1, 206, "offres 0-0/1", "{")]
    m = _model(spark, runs, responses)
    q = sorted((r.run_id, r.reason) for r in reports.quarantine_bad_responses(m).collect())
    assert q == [(1, "invalid_run"), (3, "fatal")]
