"""SimHash groups against plain comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import xxhash

from offerlake.llm import simhash
from offerlake.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int], linked) -> dict[int, int]:
    """Smallest reachable key of each key, by repeated passes over all pairs."""
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and linked(values[a], values[b]):
                    label[a], changed = label[b], True
    return label


def test_groups_equal_all_pairs(docs, made_docs):
    prints = {r[0]: plain_fingerprint(r[1]) for r in made_docs}
    expected = plain_groups(prints, lambda x, y: (x ^ y).bit_count() <= 4)
    rows = simhash.near_copies(docs).collect()
    assert len(rows) == len(made_docs)
    assert {r.doc_id: r.fp & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_links_of_crowded_cells(spark):
    """Made-up fingerprints around a few centres, with tiles smaller than a cell."""
    rng = np.random.default_rng(1)
    values = {0, 1, -1, 7}
    for centre in rng.integers(-(2**63), 2**63 - 1, 6).tolist():
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 5), replace=False).tolist()
            value = (centre ^ sum(1 << b for b in flips)) & (1 << 64) - 1
            values.add(value - (value >> 63 << 64))
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    labels = {r.node: r.component for r in connected_components(simhash.near_fingerprints(frame, tile=8)).collect()}
    expected = plain_groups({v: v for v in values}, lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: labels.get(v, v) for v in values} == expected


def test_one_of_each_group_stays(docs, made_docs):
    kept = simhash.keep_one_of_each(docs)
    groups = {r.component_id for r in simhash.near_copies(docs).collect()}
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == groups


def test_empty_table(no_docs):
    assert simhash.near_copies(no_docs).count() == 0
