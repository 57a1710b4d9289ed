"""Quality scores: the preference fit against its own loss, and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np

from offerlake.llm import quality, queries


def test_preferences_are_learned_from_differences():
    rng = np.random.default_rng(1)
    truth = np.array([2, -1, 0.5, 0], np.float32)
    rows = rng.normal(size=(3000, 4)).astype(np.float32)
    order = np.argsort(rows @ truth)
    poor, good = rows[order[:1000]], rows[order[2000:]]
    weights = quality.fit_preferences(good, poor)
    assert np.corrcoef(weights, truth)[0, 1] > 0.98

    def loss(w):  # of every pair, by hand
        return np.log1p(np.exp(-(good[:200] @ w)[:, None] + (poor[:200] @ w)[None, :])).mean()

    assert loss(weights) < 0.5 * loss(truth / 10)
    moved = quality.fit_preferences(good + 7, poor + 7)  # only differences matter
    assert np.allclose(moved, weights, atol=1e-3)


def test_long_texts_are_read_whole():
    junk = "The end. " * 200_000
    flat, longer = quality.features(["The end. " * 50, junk + "#$% " * 200_000])
    kinds, slots = quality._patterns((junk + "#$% " * 200_000).encode())
    assert kinds[ord("#")] == 200_000 and kinds.sum() == 9 * 200_000 + 4 * 200_000
    assert slots.sum() == kinds.sum() - 2
    assert abs(flat - longer).max() > 0.1


def test_held_out_documents(spark, sf_check):
    rows = queries.score_quality(spark, sf_check).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_check}/labels.parquet").collect()}
    judged = [(r, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(rows) == spark.read.parquet(f"{sf_check}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert np.mean([r.predicted == y for r, y in judged]) > 0.95
    assert np.mean([r.predicted == 0 for r, y in judged if y == 0]) > 0.9


def test_odd_rows(spark, docs, made_docs, no_docs):
    labels = spark.createDataFrame(
        [(r[0], int(i % 3 > 0) if i % 7 else None) for i, r in enumerate(made_docs)], "doc_id long, quality int"
    )
    model = quality.train_on(docs, labels)
    scores = quality.quality_scores(docs, model).collect()
    assert len(scores) == len(made_docs) and all(0 <= r.score <= 1 for r in scores)
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert kept.count() == sum(r.score >= quality.CUT for r in scores)
    assert quality.quality_scores(no_docs, quality.train_on(no_docs, labels)).collect() == []
    good_only = quality.train_on(docs, labels.where("quality = 1"))
    assert {r.score >= quality.CUT for r in quality.quality_scores(docs, good_only).collect()} == {True}
