"""Language identification in two levels: the language family first, then linear support vector
machines that each separate two languages of that family.

A text is described by counts of hashed byte sequences of two to four bytes over its whole length.
One machine per family (against all others) picks the family; within it, one machine for each pair
of languages votes. Training runs in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import bounded_sample, shipped

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he"),
}
#: Slots for hashed byte sequences.
SLOTS = 4096
#: Bound of the training sample, in documents and characters of each.
TRAIN_DOCS, TRAIN_CHARS = 4000, 20_000
#: Passes of the solver over the sample, and the weight of its penalty.
PASSES, PENALTY = 150, 1e-4
#: Bytes hashed at once.
CHUNK = 1 << 20
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def features(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of the slot counts, scaled to length 1. Letters are lowered,
    digits and punctuation weigh as they occur."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
        for at in range(0, len(data), CHUNK):
            part = data[at: at + CHUNK + 3].astype(np.uint32)
            code = part
            for span in (2, 3, 4):
                code = code[:-1] * np.uint32(0x01000193) + part[span - 1:] if len(code) > 1 else code[:0]
                slots = (code[:CHUNK] * np.uint32(0x9E3779B1)) >> np.uint32(20)
                rows[i] += np.bincount(slots, minlength=SLOTS)
    rows = np.sqrt(rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    families: list[str]
    members: list[list[str]]  # languages of each family
    pairs: list[tuple[int, int, int]]  # family, and two positions among its members
    weights: np.ndarray  # a row for each family, then one for each pair
    offsets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text; texts without a letter get `und`, 0."""
        readable = [bool(x) and LETTER.search(x) is not None for x in texts]
        margins = features([x if ok else "" for x, ok in zip(texts, readable)]) @ self.weights.T + self.offsets
        n = len(self.families)
        family = margins[:, :n].argmax(axis=1)
        langs, scores = [], np.zeros(len(texts))
        sure = 1 / (1 + np.exp(-3 * margins.astype(np.float64)))
        for i, (f, ok) in enumerate(zip(family.tolist(), readable)):
            if not ok:
                langs.append(UNDETERMINED)
                continue
            votes, trust = [0.0] * len(self.members[f]), [1.0] * len(self.members[f])
            for k, (of, a, b) in enumerate(self.pairs, n):
                if of == f:
                    won, p = (a, sure[i, k]) if margins[i, k] >= 0 else (b, 1 - sure[i, k])
                    votes[won] += 1 + p / 1000  # margins settle ties between votes
                    trust[won] = min(trust[won], p)
            best = max(range(len(votes)), key=votes.__getitem__)
            langs.append(self.members[f][best])
            scores[i] = trust[best] * (sure[i, f] if n > 1 else 1)
        return langs, scores


def fit_machine(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss for labels -1 and 1, both sides weighing the same."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b = w, b
    for step in range(PASSES):
        slack = np.maximum(0, 1 - y * (x @ ahead + ahead_b)) * weight * y
        new = ahead + (slack @ x - PENALTY * ahead)
        new_b = ahead_b + float(slack.sum())
        pull = step / (step + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return w, b


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    x, lang = features(texts), np.array(langs, dtype=object)
    names = sorted(set(langs))
    families = sorted({family_of(v) for v in names})
    members = [[v for v in names if family_of(v) == f] for f in families]
    group = np.array([family_of(v) for v in langs], dtype=object)
    rows = [fit_machine(x, np.where(group == f, 1, -1).astype(np.float32)) for f in families]
    pairs = [(f, a, b) for f, own in enumerate(members) for a, b in combinations(range(len(own)), 2)]
    for f, a, b in pairs:
        use = (lang == members[f][a]) | (lang == members[f][b])
        rows.append(fit_machine(x[use], np.where(lang[use] == members[f][a], 1, -1).astype(np.float32)))
    weights = np.array([w for w, _ in rows], np.float32).reshape(-1, SLOTS)
    return LanguageModel(families, members, pairs, weights, np.array([b for _, b in rows], np.float32))


def train_on(docs: DataFrame, limit: int = TRAIN_DOCS) -> LanguageModel:
    """Fit on at most `limit` documents with a language and a text of at most TRAIN_CHARS
    characters, drawn by a hash of doc_id."""
    named = docs.where(f"lang is not null and text is not null and length(text) <= {TRAIN_CHARS}")
    named = named.select("doc_id", "text", "lang")
    rows = bounded_sample(named, named.select("doc_id").distinct(), limit).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if not rows:
        return LanguageModel([UNDETERMINED], [[UNDETERMINED]], [], np.zeros((1, SLOTS), np.float32), np.zeros(1, np.float32))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score) from every whole text. A text that is null or has no letter
    gets `und` with score 0. Rows come out as often as they came in; other columns are not read; an
    empty table gives an empty result."""
    load = shipped(docs.sparkSession, model)  # bounded by the number of languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                langs, scores = model.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
