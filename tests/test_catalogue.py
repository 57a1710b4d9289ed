"""The offer catalogue and its reports against a plain-Python statement over the stored lines."""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from offerlake import jobs

from zone_reader import typed


def plain(text: str) -> str:
    bare = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", text.lower()))
    return " ".join(regex.findall(r"[\p{L}\p{Nd}]+", bare))


def text_at(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def fields(line: dict) -> dict:
    value, on_range = line["value"], line["api"] == "range"
    offices = value.get("offices") if isinstance(value.get("offices"), list) else []
    cities = [text_at(value, "location", "label")] if on_range else [text_at(x, "city") for x in offices]
    return {
        "company": text_at(value, "company" if on_range else "organization", "name"),
        "contract_type": text_at(value, "contract_type"),
        "cities": [x for x in cities if x is not None],
        "text": text_at(value, "description" if on_range else "summary") or "",
    }


def order(line: dict):
    return line["day"], line["written_at"], line["file_name"], line["line_no"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, [x | fields(x) for x in typed(folder) if x["offer_id"] is not None]


@pytest.fixture(scope="module")
def current(case):
    offers = {}
    for line in sorted(case[1], key=order):
        offers[line["api"], line["offer_id"]] = line
    return offers


def instant(value):
    return None if value is None else value.replace(tzinfo=None)


def test_catalogue(spark, case, current):
    folder, lines = case
    sources = defaultdict(set)
    for x in lines:
        sources[x["api"], x["offer_id"]].add(x["source"])
    got = {
        (r.api, r.offer_id): (r.day, r.title, r.company, r.contract_type, r.cities, r.offer_ts, r.sources)
        for r in jobs.build_offer_catalogue(spark, folder).collect()
    }
    assert got == {
        key: (x["day"], x["title"], x["company"], x["contract_type"], x["cities"], instant(x["offer_ts"]),
              sorted(sources[key]))
        for key, x in current.items()
    }


def test_jobs_on_both_apis(spark, case, current):
    seen = defaultdict(lambda: {"range": [], "page": []})
    for (api, _), x in current.items():
        if x["title"] is not None and x["company"] is not None:
            for city in {plain(c) for c in x["cities"]}:
                job = plain(x["company"]), plain(x["title"]), city
                if all(job):
                    seen[job][api].append(instant(x["offer_ts"]))
    want = {}
    for job, found in seen.items():
        if found["range"] and found["page"]:
            firsts = {api: min((t for t in ts if t), default=None) for api, ts in found.items()}
            first = min((t for t in firsts.values() if t), default=None)
            apis = [api for api, t in firsts.items() if t == first and first]
            name = "both" if len(apis) == 2 else apis[0] if apis else None
            want[job] = (len(found["range"]), len(found["page"]), first, name)
    rows = jobs.jobs_on_both_apis(spark, case[0]).collect()
    assert {(r.company, r.title, r.city): tuple(r)[3:] for r in rows} == want
    assert len(rows) == len(want)


def test_weekly_market_report(spark, case):
    offers = {}
    for x in sorted(case[1], key=order):
        offers[x["day"] - dt.timedelta(x["day"].weekday()), x["api"], x["offer_id"]] = x
    counts = Counter()
    for (week, api, _), x in offers.items():
        values = [("total", "all"), ("company", x["company"]), ("contract_type", x["contract_type"])]
        for dimension, value in values + [("city", c) for c in set(x["cities"])]:
            if value is not None:
                counts[week, api, dimension, value] += 1
    week = dt.timedelta(7)
    want = {
        k: (n, n / counts[k[0], k[1], "total", "all"], n - counts.get((k[0] - week, *k[1:]), 0))
        for k, n in counts.items()
    }
    assert {tuple(r)[:4]: tuple(r)[4:] for r in jobs.weekly_market_report(spark, case[0]).collect()} == want


def test_offer_version_history(spark, case):
    days = defaultdict(dict)
    for x in sorted(case[1], key=order):
        days[x["api"], x["offer_id"]][x["day"]] = x["value"]
    want = {}
    for key, stored in days.items():
        versions = []
        for day, value in stored.items():
            if versions and versions[-1][3] == value:
                versions[-1][1] += 1
                continue
            before = versions[-1][3] if versions else value
            names = sorted(n for n in {*before, *value} if (n in before, before.get(n)) != (n in value, value.get(n)))
            versions.append([day, 1, names, value])
        for i, (day, n, names, value) in enumerate(versions):
            end = versions[i + 1][0] - dt.timedelta(1) if i + 1 < len(versions) else None
            want[*key, i + 1] = (day, end, n, names, value)
    got = {
        tuple(r)[:3]: (*tuple(r)[3:7], json.loads(r.payload))
        for r in jobs.offer_version_history(spark, case[0]).collect()
    }
    assert got == want


def test_search_offers(spark, case, current):
    words = {k: (plain(x["title"] or "") + " " + plain(x["text"])).split() for k, x in current.items()}
    counts = {k: Counter(x) for k, x in words.items()}
    mean = sum(map(len, words.values())) / len(words)
    want = {}
    for search in {plain(x) for x in pd.read_parquet(f"{case[0]}/feeds.parquet").keyword if x} - {""}:
        scores = Counter()
        for word in set(search.split()):
            n = sum(word in x for x in counts.values())
            for key, found in counts.items():
                if f := found[word]:
                    length = 0.25 + 0.75 * len(words[key]) / mean
                    scores[key] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * length)
        best = sorted(scores, key=lambda k: (-round(scores[k], 6), k))[:20]
        want |= {(search, i + 1): (*k, current[k]["title"], round(scores[k], 6)) for i, k in enumerate(best)}
    got = {(r.search, r.rank): tuple(r)[2:] for r in jobs.search_offers(spark, case[0]).collect()}
    assert {k: x[:3] for k, x in got.items()} == {k: x[:3] for k, x in want.items()}
    assert all(abs(got[k][3] - want[k][3]) < 2e-6 for k in want)


def test_repeated_names_keep_their_last_value_in_any_session(spark):
    from offerlake.operators.offers import offer_details

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    line = '{"id": "A1", "title": "old", "title": "new", "company": {"name": 5}}'
    rows = spark.sql("select 'f' file_name, 1 line_no, 's' source, date'2025-10-01' day, 'range' api, "
                     "timestamp'2025-10-02' written_at").selectExpr("*", f"'{line}' payload")
    found = offer_details(rows).first()
    assert (found.offer_id, found.title, found.company, found.cities) == ("A1", "new", None, [])
