"""Landing-zone jobs on the sf0.01 and odd tables against the plain-Python statement."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from nulled_json import load_nulled
from offerlake import jobs

from zone_reader import matches, typed, zone

SCALES = ["sf0.01", "odd"]


def _epoch_us(value):
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, typed(folder)


def test_typed_offer_fields(spark, case):
    folder, rows = case
    want = sorted(
        (r["file_name"], r["line_no"], r["api"], r["offer_id"], r["title"], _epoch_us(r["offer_ts"]),
         tuple(r["country_codes"]) if r["country_codes"] is not None else None)
        for r in rows
    )
    got = sorted(
        (r.file_name, r.line_no, r.api, r.offer_id, r.title, _epoch_us(r.offer_ts),
         tuple(r.country_codes) if r.country_codes is not None else None)
        for r in jobs.typed_offer_fields(spark, folder).collect()
    )
    assert got == want


def test_filter_keyword(spark, case):
    folder, rows = case
    want = sorted((r["file_name"], r["line_no"], r["title"]) for r in rows if matches(r["title"]))
    got = sorted((r.file_name, r.line_no, r.title) for r in jobs.filter_keyword(spark, folder).collect())
    assert got == want


def test_filter_created_between(spark, case):
    folder, rows = case
    lo = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    want = sorted(
        (r["file_name"], r["line_no"], _epoch_us(r["offer_ts"]))
        for r in rows if r["api"] == "range" and r["offer_ts"] is not None and lo <= r["offer_ts"] < hi
    )
    got = sorted((r.file_name, r.line_no, _epoch_us(r.created_at)) for r in jobs.filter_created_between(spark, folder).collect())
    assert got == want


def _day_start(day):
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def test_keyword_windows(spark, case):
    folder, rows = case
    want_rng = sorted(
        (r["file_name"], r["line_no"]) for r in rows
        if r["api"] == "range" and matches(r["title"]) and r["offer_ts"] is not None
        and _day_start(r["day"]) <= r["offer_ts"] < _day_start(r["day"]) + dt.timedelta(days=1)
    )
    want_pg = sorted(
        (r["file_name"], r["line_no"]) for r in rows
        if r["api"] == "page" and matches(r["title"]) and r["offer_ts"] is not None
        and _day_start(r["day"]) <= r["offer_ts"] <= _day_start(r["day"]) + dt.timedelta(seconds=86399)
        and "FR" in r["country_codes"]
    )
    got_rng = sorted((r.file_name, r.line_no) for r in jobs.keyword_created_window_offers(spark, folder).collect())
    got_pg = sorted((r.file_name, r.line_no) for r in jobs.keyword_country_window_offers(spark, folder).collect())
    assert got_rng == want_rng
    assert got_pg == want_pg


def test_off_window_records(spark, case):
    folder, rows = case
    want = sorted(
        (r["file_name"], r["line_no"], r["offer_ts"].date(), (r["day"] - r["offer_ts"].date()).days)
        for r in rows if r["offer_ts"] is not None and r["offer_ts"].date() != r["day"]
    )
    got = sorted((r.file_name, r.line_no, r.record_day, r.lag_days) for r in jobs.off_window_records(spark, folder).collect())
    assert got == want


def test_feed_overlap_and_upsert(spark, case):
    folder, rows = case
    sources = {}
    for r in rows:
        if r["api"] == "range" and r["offer_id"] is not None:
            sources.setdefault((r["day"], r["offer_id"]), set()).add(r["source"])
    want = sorted((d, o, len(s), tuple(sorted(s))) for (d, o), s in sources.items() if len(s) >= 2)
    got = sorted((r.day, r.offer_id, r.n_sources, tuple(r.sources)) for r in jobs.feed_overlap(spark, folder).collect())
    assert got == want

    best = {}
    for r in rows:
        if r["offer_id"] is None:
            continue
        key = (r["source"], r["offer_id"])
        rank = (r["day"], r["written_at"], r["file_name"], r["line_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    want_up = sorted((s, o, r["day"], r["file_name"], r["line_no"]) for (s, o), (_, r) in best.items())
    got_up = sorted(
        (r.source, r.offer_id, r.day, r.file_name, r.line_no) for r in jobs.offer_upsert_by_id(spark, folder).collect()
    )
    assert got_up == want_up


def _count_empty(value):
    if isinstance(value, dict):
        return 1 if not value else sum(_count_empty(v) for v in value.values())
    if isinstance(value, list):
        return sum(_count_empty(v) for v in value)
    return 0


def test_empty_objects(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = zone(folder)
    census = {}
    for z in lines:
        n = _count_empty(z["value"])
        c = census.setdefault((z["source"], z["day"]), [0, 0, 0])
        c[0] += 1
        c[1] += int(n > 0)
        c[2] += n
    got = {(r.source, r.day): [r.n_lines, r.lines_with_empty, r.n_empty] for r in jobs.empty_object_census(spark, folder).collect()}
    assert got == census
    cleaned = {(r.file_name, r.line_no): r.cleaned for r in jobs.null_empty_objects(spark, folder).collect()}
    for z in lines:
        assert json.loads(cleaned[(z["file_name"], z["line_no"])]) == load_nulled(json.dumps(z["value"]))


def test_approximations_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = typed(folder)
    exact = {}
    for r in rows:
        if r["offer_id"] is not None:
            exact.setdefault(r["source"], set()).add(r["offer_id"])
    for r in jobs.approx_distinct_offers(spark, folder).collect():
        n = len(exact[r.source])
        assert abs(r.approx_distinct - n) <= 0.05 * n
    titles, totals = {}, {}
    for r in rows:
        if r["title"] is not None:
            t = " ".join(r["title"].split()).lower()
            titles[(r["api"], t)] = titles.get((r["api"], t), 0) + 1
            totals[r["api"]] = totals.get(r["api"], 0) + 1
    got = {(r.api, r.title): r.approx_count for r in jobs.approx_frequent_titles(spark, folder).collect()}
    for (api, title), n in titles.items():
        if n >= 0.01 * totals[api]:
            assert abs(got[(api, title)] - n) <= 0.05 * n
    for (api, title) in got:
        assert titles[(api, title)] >= 0.005 * totals[api]
