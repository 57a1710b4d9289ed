"""Alarms on batch sizes, page drift and error families on rows made up for the tests, and on the tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from statistics import median

import pandas as pd
import pytest

from offerlake import jobs
from offerlake.plans import alarms


def test_alarms_on_a_planted_drop_and_quiet_weekends(spark):
    first = dt.date(2025, 9, 1)  # a Monday
    sizes = {first + dt.timedelta(i): 5 if i % 7 > 4 else 100 + i % 7 for i in range(70)}
    sizes[first + dt.timedelta(30)] = 20
    sizes |= {first + dt.timedelta(i): 300 for i in range(42, 70) if i % 7 < 5}  # a lasting rise
    rows = [("a", d, n) for d, n in sizes.items()] + [("b", d, 0) for d in list(sizes)[:9]]
    found = alarms.batch_size_alarms(spark.createDataFrame(rows, "source string, day date, n_records long")).collect()
    for r in found:
        kind = lambda d: d.weekday() > 4
        before = [n for s, d, n in sorted(rows) if s == r.source and d < r.day and kind(d) == kind(r.day)][-8:]
        expected = median(before) if len(before) >= 3 else None
        alarm = None if expected is None else "drop" if r.n_records < expected / 2 else "surge" if r.n_records > 2 * expected else None
        assert (r.expected, r.alarm) == (expected, alarm)
    raised = [(r.day - first).days for r in sorted(found) if r.alarm]
    assert raised[0] == 30 and len(found) == len(rows) and raised[-1] < 56


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_drift(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    runs = {r.run_id: r for r in jobs.validate_runs(spark, folder).where("valid").collect()}
    pages, last = defaultdict(lambda: defaultdict(list)), Counter()
    for r in jobs.concat_pages(spark, folder).collect():
        value = json.loads(r.payload or "null")
        offer = value.get("id" if runs[r.run_id].api == "range" else "objectID") if isinstance(value, dict) else None
        last[r.run_id] = max(last[r.run_id], r.page_no)
        own = pages[r.run_id]
        if isinstance(offer, str):
            own[offer].append(r.page_no)
    expected, before = set(), {}
    for run in sorted(pages, key=lambda x: (runs[x].run_ts, x)):
        day = (runs[run].source, runs[run].day)
        now, then = pages[run], pages[before[day]] if day in before else {}
        for offer in {*now, *then}:
            a, b = min(then.get(offer, []), default=None), min(now.get(offer, []), default=None)
            kinds = ["repeated"] * (len(now.get(offer, [])) > 1) + ["moved"] * (None not in (a, b) and a != b)
            kinds += ["skipped"] * (b is None and a < last[run])
            expected |= {(run, *day, offer, kind, a, b) for kind in kinds}
        before[day] = run
    found = jobs.page_drift_report(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_families(spark, data_root, scale):
    rows = pd.read_parquet(f"{data_root}/{scale}/page_responses.parquet").drop_duplicates("response_id")
    families = defaultdict(list)
    for r in rows[rows.status >= 400].itertuples():
        words = re.split("([ \t\n\r\"'<>(){}\\[\\],;=]+)", r.body if isinstance(r.body, str) else "")
        families["".join("#" if re.search("[0-9]", w) else w for w in words)].append(r)
    expected = {
        t: (sorted({int(r.status) for r in own}), len(own), len({r.source for r in own}), min(r.fetched_at for r in own), max(r.fetched_at for r in own))
        for t, own in families.items()
    }
    found = jobs.error_families(spark, f"{data_root}/{scale}").collect()
    utc = lambda t: pd.Timestamp(t.astimezone(dt.timezone.utc).replace(tzinfo=None))
    plain = lambda t: pd.Timestamp(t).tz_localize(None)
    assert {r.template: (list(r.statuses), r.n_responses, r.n_sources, utc(r.first_at), utc(r.last_at)) for r in found} == {
        t: (*v[:3], plain(v[3]), plain(v[4])) for t, v in expected.items()
    }
