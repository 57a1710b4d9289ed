"""Recommendations on offers built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from offerlake.plans.recommend import newest_of_each_kind, recommend_offers

TYPED_SCHEMA = (
    "file_name string, line_no int, source string, day date, api string, offer_id string, "
    "title string, offer_ts timestamp, country_codes array<string>"
)
FEEDS_SCHEMA = "source string, keyword string, country string"
D = dt.date(2025, 10, 1)


def test_recommendations_follow_the_search(spark):
    offers = [
        ("a", 1, "rng", D, "range", "o1", "Data engineer big data", None, None),
        ("a", 2, "rng", D, "range", "o2", "Big data architect", None, None),
        ("a", 3, "rng", D, "range", "o3", "Boulanger", None, None),
        ("b", 1, "pg", D, "page", "o4", "Data analyst", None, ["BE"]),
        ("b", 2, "pg", D, "page", "o5", "Data scientist", None, ["FR"]),
        ("b", 3, "pg", D + dt.timedelta(days=1), "page", "o1", "Data engineer big data", None, ["FR"]),
    ]
    feeds = [("seek-big-data", "big data", None), ("seek-data-fr", "data", "FR")]
    typed = spark.createDataFrame(offers, TYPED_SCHEMA)
    got = recommend_offers(typed, spark.createDataFrame(feeds, FEEDS_SCHEMA), top_k=2).collect()
    by_seeker = {}
    for r in got:
        by_seeker.setdefault(r.seeker, []).append((r.rank, r.offer_id))
    assert sorted(by_seeker["seek-big-data"]) == [(1, "o1"), (2, "o2")]
    fr = dict(sorted(by_seeker["seek-data-fr"]))
    assert set(fr.values()) == {"o1", "o5"}
    assert "o3" not in {o for v in by_seeker.values() for _, o in v}


def _plain_words(text):
    return {w for w in re.split(r"[\W_]+", text.lower()) if len(w) > 1}


def _plain_recommendations(offers, feeds, top_k):
    """Every search against every offer."""
    words = {o[5]: _plain_words(o[6]) for o in offers}
    idf = {
        w: math.log((len(offers) + 1) / (sum(w in x for x in words.values()) + 1)) for x in words.values() for w in x
    }
    rows = []
    for seeker, keyword, country in feeds:
        scored = []
        for o in offers:
            shared = _plain_words(keyword) & words[o[5]]
            if shared and (country is None or country in (o[8] or [])):
                phrase = re.search(rf"(?i)(?<!\w){re.escape(keyword)}(?!\w)", o[6]) is not None
                scored.append((-round(sum(idf[w] for w in sorted(shared)) + phrase, 6), -o[3].toordinal(), o[5]))
        rows += [(seeker, i, o, -score) for i, (score, _, o) in enumerate(sorted(scored)[:top_k], 1)]
    return sorted(rows)


def test_recommendations_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    parts = ["data", "Big", "DATA", "engineer", "c++", "Ingénieur", "BI", "&", "reporting", "-", "big_data", "cloud"]
    offers = [
        ("f", i, "s", D + dt.timedelta(days=rng.randrange(4)), "page", f"o{i:03}",
         " ".join(rng.choices(parts, k=rng.randrange(1, 6))), None, rng.choice([None, [], ["FR"], ["BE", "FR", None]]))
        for i in range(300)
    ]
    keywords = ["data", "big data", "Big Data", "c++", "BI & reporting", "ingénieur cloud", "data engineer", "none"]
    feeds = [(f"{k}/{c}/{n}", k, c) for k in keywords for c in (None, "FR", "BE", "CH") for n in range(2)]
    got = recommend_offers(spark.createDataFrame(offers, TYPED_SCHEMA), spark.createDataFrame(feeds, FEEDS_SCHEMA), 7)
    rows = sorted((r.seeker, r.rank, r.offer_id, r.score) for r in got.collect())
    assert rows == _plain_recommendations(offers, feeds, 7)


def test_searches_meet_only_the_newest_offers_of_a_kind(spark):
    schema = "offer_id string, title string, day date, country_codes array<string>"
    rows = [(f"o{i:02}", f"Data engineer {i}", D + dt.timedelta(days=i), None) for i in range(50)]
    offers = spark.createDataFrame(rows, schema)
    words = offers.selectExpr("offer_id", "'data' as word")
    phrases = offers.selectExpr("offer_id", "'data' as keyword")
    got = newest_of_each_kind(offers, words, phrases, 3)
    assert sorted(r.offer_id for r in got.collect()) == ["o47", "o48", "o49"]
