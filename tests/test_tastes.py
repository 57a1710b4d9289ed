"""Recommendations to job seekers: exact ranking on made-up rows, and later reactions on the tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.plans import tastes
from offerlake.sources.tables import read_table

OBJECTS = "file_name string, line_no int, source string, day date, written_at timestamp, api string, payload string"
SEEKERS = "seeker_id long, source string, headline string, contract_type string, city string, joined_at timestamp"
REACTIONS = "reaction_id long, seeker_id long, offer_id string, reaction string, reacted_at timestamp"
DAY, NOW = dt.date(2025, 10, 1), dt.datetime(2025, 12, 1)


def traits(title, contract, cities):
    words = {f"word {w}" for w in (title or "").lower().split() if len(w) > 1}
    return words | {f"contract {contract}"} - {"contract None"} | {f"city {c}" for c in cities if c is not None}


def test_blocks_and_kinds_give_the_offers_of_a_full_comparison(spark, monkeypatch):
    """All seekers, offers and reactions here are made up for the test."""
    monkeypatch.setattr(tastes, "TASTE_WEIGHT", 0.0)
    monkeypatch.setattr(tastes, "SEEKER_BLOCK", 5)
    monkeypatch.setattr(tastes, "KIND_BLOCK", 7)
    draw = random.Random(4)
    words, contracts, cities = ["data", "cloud", "chef", "bi", "web"], ["CDI", "CDD", None], ["Lyon", "Lille", "Nantes"]
    offers = {
        (f"feed{i % 2}", f"o{i}"): (" ".join(draw.sample(words, 2)), draw.choice(contracts), draw.choice(cities))
        for i in range(160)
    }
    lines = [
        ("f", i, source, DAY, NOW, "range", json.dumps(
            {"id": key, "title": title, "contract_type": contract, "location": {"label": city}}))
        for i, ((source, key), (title, contract, city)) in enumerate(offers.items())
    ]
    lines += lines[:9] + [("f", 999, "feed0", DAY, NOW, "range", '{"id": "untitled"}')]
    people = [
        (n, f"feed{n % 2}", draw.choice([None, "", *words]), draw.choice(contracts), draw.choice([None, *cities]), NOW)
        for n in range(24)
    ]
    people += [people[0], (50, "nowhere", "data", None, None, NOW), (51, None, "data", None, None, NOW)]
    done = [
        (i, n, f"o{draw.randrange(80) * 2 + n % 2}", draw.choice(["applied", "saved", "dismissed"]), NOW + dt.timedelta(hours=i))
        for i, n in enumerate(draw.choices(range(24), k=260))
    ]
    done += [done[0], (900, None, "o1", "applied", NOW), (901, 3, None, "applied", NOW), (902, 3, "gone", None, NOW)]
    found = tastes.recommend_to_seekers(
        spark.createDataFrame(people, SEEKERS), spark.createDataFrame(done, REACTIONS),
        spark.createDataFrame(lines, OBJECTS), top_k=4,
    ).collect()

    last = {(r[1], r[2]): r[3] for r in done[:260]}
    likes = Counter(offer for (_, offer), what in last.items() if what != "dismissed")
    held = Counter(t for title, contract, city in offers.values() for t in traits(title, contract, [city]))
    expected = {}
    for n, source, headline, contract, city, _ in people[:24]:
        wants = traits(headline, contract, [city])
        scores = [
            (-round(math.log1p(likes[key]) + sum(math.log(len(offers) / held[t]) for t in wants & traits(a, b, [c])), 6), key)
            for (feed, key), (a, b, c) in offers.items() if feed == source and (n, key) not in last
        ]
        expected[n] = [-score for score, _ in sorted(scores)[:4]]
    got = {n: [r.score for r in sorted(found, key=lambda r: r.rank) if r.seeker_id == n] for n in expected}
    assert {r.seeker_id for r in found} == set(expected)
    for n in expected:
        assert len(got[n]) == 4 and all(abs(a - b) < 2e-6 for a, b in zip(got[n], expected[n])), n
    assert not {(r.seeker_id, r.offer_id) for r in found} & set(last)


def test_nothing_to_recommend(spark):
    people = spark.createDataFrame([(1, "feed", "data", None, None, NOW)], SEEKERS)
    none = spark.createDataFrame([], REACTIONS)
    offer = spark.createDataFrame([("f", 1, "feed", DAY, NOW, "range", '{"id": "a", "title": "data"}')], OBJECTS)
    assert tastes.recommend_to_seekers(people, none, offer.limit(0)).count() == 0
    assert tastes.recommend_to_seekers(people.limit(0), none, offer).count() == 0
    assert [r.offer_id for r in tastes.recommend_to_seekers(people, none, offer).collect()] == ["a"]


def test_later_reactions_are_foreseen_better_than_by_popularity(spark, sf_check):
    seekers, reactions = read_table(spark, sf_check, "seekers"), read_table(spark, sf_check, "offer_reactions")
    before = F.col("reacted_at") < F.lit("2025-12-15").cast("timestamp")
    known = reactions.where(before)
    found = tastes.recommend_to_seekers(seekers, known, jobs._listed_objects(spark, sf_check)).toPandas()
    liked = reactions.where("reaction <> 'dismissed'").join(seekers, "seeker_id")
    later = {tuple(r) for r in liked.where(~before).select("seeker_id", "offer_id").collect()}
    seen = {tuple(r) for r in known.select("seeker_id", "offer_id").collect()}
    votes = liked.where(before).groupBy("source", "offer_id").agg(F.countDistinct("seeker_id").alias("n")).collect()
    popular = set()
    for seeker, source in seekers.select("seeker_id", "source").collect():
        own = sorted((-v.n, v.offer_id) for v in votes if v.source == source and (seeker, v.offer_id) not in seen)
        popular |= {(seeker, offer) for _, offer in own[:10]}
    hits = len(later & set(zip(found["seeker_id"], found["offer_id"])))
    assert hits > 2 * len(later & popular)
