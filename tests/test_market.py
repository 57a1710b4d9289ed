"""Market reports and search alerts against a plain-Python statement over the stored lines."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import median

import pandas as pd

from offerlake import jobs
from test_catalogue import case, current, order  # noqa: F401
from zone_reader import matches


def test_market_tension(spark, case, current):
    folder, _ = case
    supply = Counter((api, city, x["contract_type"]) for (api, _), x in current.items() if x["contract_type"] is not None for city in set(x["cities"]))
    api = dict(pd.read_parquet(f"{folder}/feeds.parquet")[["source", "api"]].itertuples(index=False))
    seekers = pd.read_parquet(f"{folder}/seekers.parquet").astype(object)
    seekers = [(api[r.source], *(None if pd.isna(x) else x for x in (r.city, r.contract_type))) for r in seekers.itertuples() if r.source in api]
    places = set(supply) | {s for s in seekers if None not in s}
    expected = set()
    for p in places:
        n = sum(s[0] == p[0] and s[1] in (None, p[1]) and s[2] in (None, p[2]) for s in seekers)
        expected.add((*p, supply[p], n, supply[p] / n if n else None))
    found = jobs.market_tension_report(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_skill_pay(spark, case, current):
    offers, pays, with_it = Counter(), defaultdict(list), defaultdict(Counter)
    for (api, _), line in current.items():
        if api != "range":
            continue
        value = line["value"]
        listed = value.get("skills") if isinstance(value.get("skills"), list) else []
        skills = {x["label"] for x in listed if isinstance(x, dict) and isinstance(x.get("label"), str)}
        salary = value.get("salary")
        label = salary.get("label") if isinstance(salary, dict) else None
        span = re.fullmatch("Annuel de ([0-9]+) à ([0-9]+) EUR", label) if isinstance(label, str) else None
        for skill in skills:
            offers[skill] += 1
            with_it[skill].update(skills - {skill})
            if span:
                pays[skill].append((int(span[1]) + int(span[2])) / 2)
    expected = set()
    for skill, n in offers.items():
        best = min(with_it[skill].items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
        expected.add((skill, n, len(pays[skill]), median(pays[skill]) if pays[skill] else None, *best))
    assert {tuple(r) for r in jobs.skill_pay_report(spark, case[0]).collect()} == expected


def test_alerts_equal_one_filter_per_search(spark, case):
    folder, lines = case
    keywords = pd.read_parquet(f"{folder}/feeds.parquet")["keyword"].dropna()
    expected = {}
    for search in {k.strip().lower() for k in keywords} - {""}:
        for line in sorted(lines, key=lambda x: (x["day"], x["written_at"], x["file_name"], x["line_no"])):
            if matches(line["title"], search):
                expected.setdefault((search, line["api"], line["offer_id"]), (line["day"], line["source"], line["title"]))
    found = jobs.saved_search_alerts(spark, folder).collect()
    assert {tuple(r) for r in found} == {(*k, *v) for k, v in expected.items()} and len(found) == len(expected)
