"""Quality scores learned from preferences between documents (a Bradley-Terry model).

Every document has a worth, a weighted sum of its features, and the chance that one document is
preferred to another is the logistic function of the difference of their worths. The weights are
fitted to pairs of labelled documents, one good and one poor, so only differences matter and a rare
label needs no weighting. The line between good and poor is then drawn at a quantile of the worths: as
large a share of the labelled documents lies below it as is labelled poor.

Features say how a text is written, not what it says or in which language: shares of kinds of
characters, repetition of words and lines, and short patterns of character kinds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import bounded_sample, shipped

#: Bounds of the training sample: documents, and characters of each.
TRAIN_DOCS, TRAIN_CHARS = 4000, 20_000
#: Preference pairs drawn for each step, steps of the solver, and the weight of its penalty.
PAIRS, STEPS, PENALTY = 4096, 600, 1e-3
#: Score of a document at the quantile between poor and good.
CUT = 0.3
#: Slots for patterns of three character kinds, and bytes read at once.
SLOTS, CHUNK = 512, 1 << 20
#: Kinds of bytes: capitals, other letters (all of UTF-8 beyond ASCII), digits; the rest stand for
#: themselves.
KINDS = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


def _patterns(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the byte kinds and of hashed patterns of three kinds, over the whole text."""
    kinds, slots = np.zeros(128), np.zeros(SLOTS)
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, len(raw), CHUNK):
        part = KINDS[raw[at: at + CHUNK + 2]]
        kinds += np.bincount(part[:CHUNK], minlength=128)
        wide = part.astype(np.uint32)
        code = (wide[:-2] * np.uint32(128) + wide[1:-1]) * np.uint32(128) + wide[2:]
        slots += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1), minlength=SLOTS)
    return kinds, slots


def _repetition(parts: list[bytes]) -> tuple[float, float]:
    """Share of different parts, and share of the most common one."""
    seen = Counter(parts)
    return len(seen) / max(len(parts), 1), max(seen.values(), default=0) / max(len(parts), 1)


def features(texts: list[str | None]) -> np.ndarray:
    """One row per text. A null text is read as an empty one."""
    rows = np.zeros((len(texts), 11 + SLOTS), np.float32)
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        kinds, slots = _patterns(data)
        words, size = data.split(), max(len(data), 1)
        letters = kinds[65] + kinds[97]
        rows[i, :11] = (
            np.log1p(len(data)) / 10, min(len(data) / max(len(words), 1), 50) / 10,
            kinds[65] / max(letters, 1), letters / size, kinds[48] / size, kinds[32] / size, kinds[10] / size,
            *_repetition(words), *_repetition(data.splitlines()),
        )
        rows[i, 11:] = np.sqrt(slots / size)
    return rows


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float  # worth at the quantile

    def worth(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.spread) @ self.weights

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1, rising with the worth; CUT at the quantile."""
        above = self.worth(features(texts)).astype(np.float64) - self.cut + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def fit_preferences(better: np.ndarray, worse: np.ndarray, seed: int = 5) -> np.ndarray:
    """Weights under which rows of `better` are preferred to rows of `worse`: logistic loss on the
    differences of random pairs, minimised by steps of adaptive size."""
    rng = np.random.default_rng(seed)
    w = np.zeros(better.shape[1], np.float32)
    mean, square, total = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        ahead = better[rng.integers(len(better), size=PAIRS)] - worse[rng.integers(len(worse), size=PAIRS)]
        doubt = 1 / (1 + np.exp(np.clip(ahead @ w, -30, 30)))
        slope = PENALTY * w - doubt @ ahead / PAIRS
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        w = w - 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        if step > STEPS // 2:
            total += w
    return total / (STEPS - STEPS // 2)


def train(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit to labelled texts (1 good, 0 poor). With one label only, all texts score alike."""
    rows, y = features(texts), np.array(labels, bool)
    if not y.any() or y.all():
        flat = np.zeros(11 + SLOTS, np.float32)
        return QualityModel(flat, flat + 1, flat, 5.0 if len(y) and not y.any() else -5.0)
    centre, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    scaled = (rows - centre) / spread
    weights = fit_preferences(scaled[y], scaled[~y])
    return QualityModel(centre, spread, weights, float(np.quantile(scaled @ weights, 1 - y.mean())))


def train_on(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> QualityModel:
    """Fit on at most `limit` labelled documents, drawn by a hash of doc_id among those of at most
    TRAIN_CHARS characters. Rows with a null label or text are left out."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    short = docs.where(f"text is not null and length(text) <= {TRAIN_CHARS}").select("doc_id", "text")
    rows = bounded_sample(short, short.select("doc_id").distinct().join(known, "doc_id"), limit).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))  # training doesn't depend on how the rows arrive
    return train([r.text for r in rows], [int(r.quality > 0) for r in rows])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (doc_id, score) from every whole text. A null text is scored as an empty one. Rows come out
    as often as they came in; other columns are not read; an empty table gives an empty result."""
    load = shipped(docs.sparkSession, model)  # a few kilobytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = CUT) -> DataFrame:
    """The documents, all columns unchanged, whose score reaches the threshold."""
    load = shipped(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(model.score(part.column("text").to_pylist()) >= threshold))

    return docs.mapInArrow(run, docs.schema)
