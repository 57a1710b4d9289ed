"""Source divergence against a plain-Python statement of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from offerlake.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audit(rows, term_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= term_docs), key=str.encode)
        groups = {s: c for (x, s), c in uses.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                limit = top if part == "term" else None
                out += [(lang, s, part, item, v, i) for i, (v, item) in enumerate(found[:limit], 1)]
    return sorted(out)


def test_equals_the_plain_statement(spark):
    rng = random.Random(5)
    words = ["Data", "été", "Über", "ÉCOLE", "x1y", "don't", "日本", "a_b", "zz"] + [f"w{chr(97 + i)}" for i in range(25)]
    rows = []
    for _ in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "é", None, ""])
        lang = rng.choice(["en", "en", "fr", None])
        text = rng.choice(["", None, " ".join(rng.choices(words, k=rng.randint(1, 30))), "Data Data zz"])
        rows.append((text, lang, source))
    rows += [("only here", "xx", "a"), (None, "xx", "b"), ("\x00\x7f 12", "yy", "a"), ("x" * 100_000, "en", "s3")]
    df = spark.createDataFrame([(i, *r, "k", 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, term string, uses int")
    for term_docs, top in ((30, 50), (5, 3), (1, 7)):
        found = [tuple(r) for r in audit_sources(df.repartition(5), term_docs, top).collect()]
        assert sorted(found) == audit(rows, term_docs, top)


def test_blocks_of_terms_add_up(spark, docs, made_docs, monkeypatch):
    monkeypatch.setattr("offerlake.llm.source_audit.COMPARED_AT_ONCE", 50)
    monkeypatch.setattr("offerlake.llm.source_audit.COUNTED_AT_ONCE", 40)
    found = [tuple(r) for r in audit_sources(docs, 2, 10).collect()]
    assert sorted(found) == audit([(r[1], r[2], r[3]) for r in made_docs], 2, 10)


def test_empty_table(no_docs):
    assert audit_sources(no_docs).collect() == []
