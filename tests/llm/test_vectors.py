"""Vector links and searches against plain comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import near_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, x string, block int"


@pytest.fixture(scope="module")
def made_vectors():
    """Made-up vectors: loose ones, tight clusters, chains of near ones, copies, scaled copies and
    unusable ones."""
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=16) for _ in range(250)]
    for centre in rng.normal(size=(6, 16)):
        rows += [centre + rng.normal(size=16) * 0.12 for _ in range(25)]
    step, side = rng.normal(size=(2, 16))
    rows += [step * math.cos(a) + side * math.sin(a) for a in np.arange(0, 1.5, 0.2)]
    rows += [rows[0]] * 7 + [rows[1] * 3]
    rows = [[float(np.float32(v)) for v in x] for x in rows]
    labels = [i // 7 % 2 if i < 250 else 1 for i in range(len(rows))]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, [math.nan] * 16, rows[0], [1.0, 2.0]]
    labels += [1, 1, 1, 1, 1, 1, None, 1]
    ids = np.random.default_rng(9).permutation(len(rows)).tolist()
    return [(i, x, y, "x", 1) for i, x, y in zip(ids, rows, labels)]


def usable(x) -> bool:
    return bool(x) and all(v is not None and math.isfinite(v) for v in x)


@pytest.mark.parametrize("tile", [1024, 5])
def test_links_and_groups(spark, made_vectors, tile):
    fit = [(i, np.array(x), y) for i, x, y, *_ in made_vectors if usable(x) and any(x) and y is not None]
    partners = {i: set() for i, *_ in made_vectors}
    for i, x, a in fit:
        for j, y, b in fit:
            if i != j and a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                partners[i].add(j)
    filters = near_vectors.CapFilters(codewords=64)
    found = near_vectors.near_vectors(spark.createDataFrame(made_vectors, SCHEMA), filters=filters, tile=tile).collect()
    assert sorted(r.vec_id for r in found) == sorted(partners)
    expected, got = sum(map(len, partners.values())), sum(r.n_links for r in found)
    assert 0.97 * expected <= got <= expected
    assert all(r.n_links <= len(partners[r.vec_id]) for r in found)
    label = {i: i for i in partners}
    for _ in partners:
        label = {i: min([label[i], *(label[j] for j in own)]) for i, own in partners.items()}
    assert np.mean([r.component_id == label[r.vec_id] for r in found]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_shared_filters_count_once():
    lists = np.array([[1, 5, 9], [5, 9, -1], [9, -1, -1]])
    i, j = np.array([0, 0, 1]), np.array([1, 2, 2])
    assert near_vectors.first_shared(lists, i, j, 5).tolist()[0]
    assert near_vectors.first_shared(lists, i, j, 9).tolist() == [False, True, True]


@pytest.mark.parametrize("size", [4096, 40])
def test_exact_top_k(spark, made_vectors, size, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", size)
    monkeypatch.setattr(top_k, "QUERIES", size // 8)
    frame = spark.createDataFrame(made_vectors + made_vectors[:3], SCHEMA)
    found = top_k.top_k(frame, F.col("vec_id") % 20 == 0, 20).collect()
    whole = {i: [math.floor(64 * v) for v in x] for i, x, *_ in made_vectors if usable(x)}
    expected = set()
    for q in whole:
        if q % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q and len(x) == len(whole[q])]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_large_components_count_in_full(spark):
    rng = np.random.default_rng(4)
    sizes = [90_000, 120_000, 150_000, 1e9, 2e9, 3e15] + [1] * 30
    rows = [(i, (rng.normal(size=8) * size).tolist()) for i, size in enumerate(sizes)] + [(40, [1e300] * 8), (41, [-1e300] * 8)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), 5).collect()
    whole = {i: [math.floor(64 * v) for v in x] for i, x in rows}
    cut = lambda n: min(max(n, -2**63), 2**63 - 1)
    expected = set()
    for q in whole:
        scores = sorted((-cut(sum(a * b for a, b in zip(whole[q], x))), i) for i, x in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(none).count() == 0
    assert top_k.top_k(none, F.col("vec_id") % 20 == 0).count() == 0
