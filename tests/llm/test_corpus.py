"""Mixing, sharding, language and toxicity: exact laws, and accuracy on held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from offerlake.llm import language, mixing, queries, shards, toxicity


def test_mixture_meets_targets(docs, made_docs):
    mixture = mixing.plan_mixture(docs)
    rows = mixture.taken().collect()
    sizes = defaultdict(int)
    for _, text, _, source, *_ in made_docs:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = dict(zip(names, [5, 2, 1, 5]))
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        part = {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
        over = [s for s in open_ if part[s] > 2 * sizes[s]]
        if not over:
            target |= part
            break
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
            open_.remove(s)
    source_of = {r[0]: r[3] for r in made_docs}
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[source_of[r.doc_id]]
        assert r.target == pytest.approx(target[source_of[r.doc_id]])
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert len(rows) == len(made_docs)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in names)
    again = mixing.plan_mixture(docs.repartition(5)).taken().collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    out = mixture.rows(docs)
    assert out.columns == docs.columns
    counts = Counter(r.doc_id for r in out.collect())
    copies = Counter(r[0] for r in made_docs)
    assert all(counts[r.doc_id] * r.size == r.taken * copies[r.doc_id] for r in rows if r.size)


def test_mixture_shows_what_each_shard_gets(docs):
    mixture = mixing.plan_mixture(docs)
    sizes, expected = {}, Counter()
    for r in mixture.taken().collect():
        sizes[r.doc_id] = r.size
        assert sum(d.words for d in r.taken_by_shard) == r.taken
        expected.update({(r.doc_id, d.shard): d.words for d in r.taken_by_shard})
    got = Counter()
    for r in mixture.sharded_rows(docs).collect():
        got[r.row.doc_id, r.shard] += sizes[r.row.doc_id]
    assert got == expected and len({shard for _, shard in got}) == 16


def test_split_is_exact():
    draws = np.array([1000, 0, 37, 5])
    split = mixing.split_draws(draws, 7, np.random.default_rng(0))
    assert (split.sum(axis=0) == draws).all() and np.ptp(split.sum(axis=1)) <= 3


def test_shards_are_even_and_keep_copies_together(docs, made_docs):
    rows = shards.assign_shards(docs, 4).collect()
    assert len(rows) == len(made_docs)
    placed = defaultdict(list)
    for r in rows:
        placed[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in placed.values())
    assert max(map(len, placed.values())) - min(map(len, placed.values())) <= 1
    text_of = {r[0]: r[1] or "" for r in made_docs}
    homes = defaultdict(set)
    for r in rows:
        data = text_of[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        homes[text_of[r.doc_id]].add(r.shard)
    assert all(len(x) == 1 for x in homes.values())


def test_a_group_larger_than_a_shard(spark):
    """Made-up case: three quarters of the rows share one text."""
    rows = [(i, "same" if i % 4 else f"own {i}") for i in range(400)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert Counter(r.shard for r in found) == {k: 100 for k in range(4)}


def _split_groups(spark, sizes: list[int], count: int) -> int:
    """Groups of equal texts that lie in more than one shard, for made-up groups of these sizes."""
    rows = [(i, f"text {g}") for i, g in enumerate(g for g, n in enumerate(sizes) for _ in range(n))]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), count).collect()
    taken = Counter(r.shard for r in found)
    assert len(found) == len(rows) and sorted(taken.values()) == sorted(shards.quotas(len(rows), count))
    homes = defaultdict(set)
    for r in found:
        homes[rows[r.doc_id][1]].add(r.shard)
    return sum(len(x) > 1 for x in homes.values())


@pytest.mark.parametrize("sizes, split", [
    ([5] * 320, 0),
    ([2, 3, 4, 7] * 100, 0),
    ([500] + [2] * 550, 1),
    ([60] * 16 + [2] * 320, 0),
])
def test_groups_that_fit_a_shard_stay_whole(spark, sizes, split):
    """Every text has a copy, so no single document is there to fill gaps."""
    assert _split_groups(spark, sizes, 16) == split


def test_languages_of_held_out_documents(spark, sf_check):
    truth = {r.doc_id: r.lang for r in queries.read_documents(spark, sf_check).select("doc_id", "lang").collect()}
    rows = [r for r in queries.predict_languages(spark, sf_check).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.95


def test_language_of_odd_texts(docs, made_docs, no_docs):
    model = language.train_on(docs)
    rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    for doc_id, text, *_ in made_docs:
        assert 0 <= rows[doc_id].score <= 1
        assert (rows[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert language.identify_languages(no_docs, language.train_on(no_docs)).count() == 0


def test_toxicity_of_held_out_documents(spark, sf_check):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_check}/labels.parquet").collect()}
    rows = [r for r in queries.score_toxicity(spark, sf_check).collect() if r.held_out and r.doc_id in labels]
    scores = np.array([r.score for r in rows])
    toxic = np.array([labels[r.doc_id] for r in rows]) == 1
    better = (scores[toxic][:, None] > scores[~toxic][None, :]).mean()
    assert better > 0.85 and all(r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_of_odd_texts(docs, made_docs, no_docs):
    """Made-up labels: texts that hold a certain made-up word."""
    texts = [f"{r[1]} {'grobian' if i % 3 else ''}" for i, r in enumerate(made_docs[:60])]
    net = toxicity.train(texts, [int(i % 3 > 0) for i in range(60)])
    rows = toxicity.toxicity_scores(docs, net).collect()
    assert len(rows) == len(made_docs) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.toxicity_scores(no_docs, net).count() == 0


def test_toxicity_reads_long_words_to_their_end():
    """Made-up texts without white space; a made-up word near their end decides the label."""
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("日本語中文字典山川"), 300)) + ("粗野話語" if i % 2 else "") + "。" * 9 for i in range(200)]
    net = toxicity.train(texts[:150], [i % 2 for i in range(150)])
    words = [toxicity.split_words(x) for x in texts[150:]]
    toxic = toxicity._score_words(net, {"ids": {}, "vectors": []}, words) > 0
    assert np.mean(toxic == np.arange(150, 200) % 2) > 0.9


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.train(["a b", "c d"] * 4, [1, 0] * 4)
    x, mask = rng.normal(size=(5, 3, 6 * toxicity.HIDDEN)), np.ones((5, 3), bool)
    mask[3:, 1] = False
    for name in ("gates", "candidate", "attention", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    slope = np.array([0.3, -1.0, 0.5])
    d_x, grads = net.backward(x, mask, slope, net.forward(x, mask, keep=True))
    loss = lambda: float(net.forward(x, mask) @ slope)
    for value, grad in zip((x, net.gates, net.candidate, net.attention, net.output, net.bias), (d_x, *grads)):
        at = tuple(rng.integers(0, n) for n in value.shape)
        keep, step = value[at], 1e-2
        value[at] = keep + step
        up = loss()
        value[at] = keep - step
        down = loss()
        value[at] = keep
        assert (up - down) / (2 * step) == pytest.approx(grad[at], abs=2e-3)
