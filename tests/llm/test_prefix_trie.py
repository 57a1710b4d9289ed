"""The prefix trie against a plain-Python trie of the same conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from offerlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, part string"


def plain_trie(turns, ids=()):
    """Rows of the trie from sequences held in memory."""
    said = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(rows)) for c, rows in said.items()}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [out[p] for p in children[path]]
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == path)
        out[path] = (
            min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(below),
            sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(own) - 1) * words,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda r: r[:2])


def made_up_turns(seed: int, conversations: int, longest: int):
    """Conversations made up for the test: few different turns, so that many openings are shared."""
    rng = random.Random(seed)
    rows = []
    for _ in range(conversations):
        conv = rng.randrange(-50, 10**6)
        for turn in range(rng.randint(1, longest)):
            text = rng.choice(["hello", "hello", "tell me more", "a b c\x1cd", "", None])
            rows.append((conv, turn if turn else None, ("user", "assistant", None)[turn % 3], text, 1, "k"))
    seen = set()
    return [r for r in rows if not (r[:2] in seen or seen.add(r[:2]))]


@pytest.fixture(autouse=True, params=[7, 200_000])
def block(request, monkeypatch):
    """Conversations and the tour cross many ranges and blocks, or lie in one."""
    monkeypatch.setattr(trie, "NODES_AT_ONCE", request.param)
    monkeypatch.setattr("offerlake.llm.support.POSITION_BLOCK_ROWS", request.param)
    settings = request.getfixturevalue("spark").conf
    settings.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(min(request.param, 10_000)))
    settings.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param > 7).lower())
    yield
    settings.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    settings.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def check(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    known = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = trie.prefix_trie(turns, known)
    got = sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2])
    assert got == plain_trie(rows, ids or ())


def test_equals_the_plain_trie(spark):
    check(spark, made_up_turns(1, 120, 6))


def test_long_and_equal_conversations(spark):
    deep = [(5, t, "user", f"turn {t % 3}", 0, "k") for t in range(300)]
    copies = [(c, t, "user", f"turn {t % 3}", 0, "k") for c in range(100, 160) for t in range(4)]
    repeated = [(9, 1, "user", "again", 0, "k")] * 3
    check(spark, deep + copies + repeated + [(11, None, None, None, None, None)], ids=[1, 5, 9, 11, 700, *range(100, 160)])


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
