"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

A text is read as words. Each word enters the network as a learned vector of its own (for words
seen often enough in training) next to the sum of vectors of its character sequences, so inflected
and unseen forms are covered. Long words, such as whole sentences in scripts without spaces, enter
as several overlapping pieces. The text is cut into overlapping windows; the network reads each
window in both directions, attention weighs its words, and the text's score is that of its worst
window. Training runs in numpy on a bounded sample of labelled documents.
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

#: Words in a window, and how far the next window starts behind it.
WINDOW, STRIDE = 48, 32
#: Sizes: word vector, character vector, hidden state of one direction.
WORD_DIMS, CHAR_DIMS, HIDDEN = 4, 4, 8
#: Slots for hashed character sequences, and the sequence lengths (word start included).
CHAR_SLOTS, CHAR_SPANS = 1 << 16, (4, 6)
#: UTF-8 bytes of a word at most; longer ones are read in pieces that share enough bytes for every
#: character sequence to lie in one of them.
WORD_BYTES, SHARED_BYTES = 96, max(CHAR_SPANS) - 1
#: Words known by themselves occur in at least this many training documents.
WORD_DOCS = 3
#: Bounds of the training sample: documents, and characters of each.
TRAIN_DOCS, TRAIN_CHARS = 4000, 8_000
EPOCHS, BATCH = 16, 128
#: Epochs before which the worst windows are searched anew, and folds for the starting vectors.
SEARCHES, FOLDS = (0, 1, 3, 6, 10), 4
#: Windows read at once, and words whose vectors a task keeps.
WINDOWS_AT_ONCE, CACHE_WORDS = 1024, 400_000
#: Words whose character sequences are looked up at once.
WORDS_AT_ONCE = 10_000


def _pieces(word: str) -> Iterator[str]:
    """The word in pieces of at most WORD_BYTES, cut between characters."""
    data, start = word.encode("utf-8", "surrogatepass"), 0
    while len(data) - start > WORD_BYTES:
        end = start + WORD_BYTES
        while data[end] & 0xC0 == 0x80:  # inside a character
            end -= 1
        yield data[start:end].decode("utf-8", "surrogatepass")
        start = end - SHARED_BYTES
        while data[start] & 0xC0 == 0x80:
            start -= 1
    yield data[start:].decode("utf-8", "surrogatepass")


def split_words(text: str | None) -> list[str]:
    """The text's words in lower case, long ones in pieces."""
    words = (text or "").lower().split()
    short = WORD_BYTES // 4  # characters that fit in any script
    if max(map(len, words), default=0) <= short:
        return words
    return [x for w in words for x in ((w,) if len(w) <= short else _pieces(w))]


def char_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all character sequences of the words, and where each word's begin. Sequences are
    taken from the UTF-8 bytes, with a mark before the first."""
    data = [b"^" + w.encode("utf-8", "surrogatepass") for w in words]
    size = np.fromiter(map(len, data), np.int64, len(data))
    text = np.frombuffer(b"".join(data) + bytes(max(CHAR_SPANS)), np.uint8).astype(np.uint32)
    ends = np.cumsum(size)
    n = int(ends[-1]) if len(data) else 0
    room = np.repeat(ends, size) - np.arange(n)  # bytes from here to the word's end
    found, owner = [], np.repeat(np.arange(len(data)), size)
    keep_owner = []
    code = np.zeros(n, np.uint32)
    for i in range(max(CHAR_SPANS)):
        code = code * np.uint32(0x01000193) + text[i: i + n] + np.uint32(1)
        if i + 1 in CHAR_SPANS:
            fits = room >= i + 1
            slot = (code[fits] * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHAR_SLOTS.bit_length() + 1)
            found.append(slot)
            keep_owner.append(owner[fits])
    slots, owners = np.concatenate(found), np.concatenate(keep_owner)
    order = np.argsort(owners, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(data) + 1))


def sum_vectors(table: np.ndarray, slots: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of table rows over each word's slots."""
    total = np.vstack((np.zeros((1, table.shape[1])), np.cumsum(table[slots], axis=0, dtype=np.float64)))
    return (total[begin[1:]] - total[begin[:-1]]).astype(np.float32)


def windows_of(n: int) -> np.ndarray:
    """Window starts that cover n words; a text without words has one empty window."""
    return np.arange(0, max(n - WINDOW, 0) + STRIDE, STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """The parameters; both directions share one block-shaped step."""

    words: dict[str, int]
    word_table: np.ndarray
    char_table: np.ndarray
    inputs: np.ndarray  # input dims x 6 hidden: gates z, r and candidate of both directions
    gate_bias: np.ndarray
    gates: np.ndarray  # 2 x hidden x 2 hidden
    candidate: np.ndarray  # 2 x hidden x hidden
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def trained(self) -> list[np.ndarray]:
        return [self.inputs, self.gate_bias, self.gates, self.candidate, self.attention, self.output, self.bias]

    def embed(self, words: list[str]) -> np.ndarray:
        parts = [self._embed(words[i: i + WORDS_AT_ONCE]) for i in range(0, max(len(words), 1), WORDS_AT_ONCE)]
        return np.concatenate(parts)

    def _embed(self, words: list[str]) -> np.ndarray:
        slots, begin = char_slots(words)
        own = self.word_table[[self.words.get(w, 0) for w in words]]
        return np.hstack((own, np.clip(sum_vectors(self.char_table, slots, begin), -12, 12)))

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of windows. x: steps x windows x input dims after the input product, 6 hidden
        wide; mask: steps x windows, which positions hold words."""
        steps, n, _ = x.shape
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.zeros((2, steps, n, HIDDEN), np.float32)
        kept = []
        wide = 3 * HIDDEN
        for t in range(steps):
            now = np.stack((x[t, :, :wide], x[steps - 1 - t, :, wide:]))
            on = np.stack((mask[t], mask[steps - 1 - t]))[..., None]
            zr = _sigmoid(now[..., : 2 * HIDDEN] + h @ self.gates)
            z, r = zr[..., :HIDDEN] * on, zr[..., HIDDEN:]
            c = np.tanh(now[..., 2 * HIDDEN:] + (r * h) @ self.candidate)
            if keep:
                kept.append((h, z, r, c, on))
            h = h + z * (c - h)
            states[0, t], states[1, steps - 1 - t] = h[0], h[1]
        both = np.concatenate((states[0], states[1]), axis=-1)
        weight = np.where(mask, both @ self.attention, np.float32(-1e4))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[..., None] * both).sum(axis=0)
        logit = pooled @ self.output + self.bias[0]
        return (logit, both, weight, pooled, kept) if keep else logit

    def backward(self, x, mask, slope, found):
        """Gradients of the parameters behind the input product, and of x, for logit slopes."""
        logit, both, weight, pooled, kept = found
        steps = len(x)
        d_out, d_bias = pooled.T @ slope, np.array([slope.sum()], np.float32)
        d_pool = slope[:, None] * self.output
        d_weight = (both * d_pool).sum(axis=-1)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_att = np.einsum("tn,tnh->h", d_score, both)
        d_both = weight[..., None] * d_pool + d_score[..., None] * self.attention
        d_gates, d_cand = np.zeros_like(self.gates), np.zeros_like(self.candidate)
        d_x = np.zeros_like(x)
        d_h = np.zeros_like(kept[0][0])
        wide = 3 * HIDDEN
        for t in reversed(range(steps)):
            h, z, r, c, on = kept[t]
            d_h = d_h + np.stack((d_both[t, :, :HIDDEN], d_both[steps - 1 - t, :, HIDDEN:]))
            d_c = d_h * z * (1 - c * c)
            d_z = d_h * (c - h) * z * (1 - z) * on
            back = d_c @ self.candidate.transpose(0, 2, 1)
            d_r = back * h * r * (1 - r)
            d_zr = np.concatenate((d_z, d_r), axis=-1)
            d_cand += (r * h).transpose(0, 2, 1) @ d_c
            d_gates += h.transpose(0, 2, 1) @ d_zr
            d_now = np.concatenate((d_zr, d_c), axis=-1)
            d_x[t, :, :wide] += d_now[0]
            d_x[steps - 1 - t, :, wide:] += d_now[1]
            d_h = d_h * (1 - z) + back * r + d_zr @ self.gates.transpose(0, 2, 1)
        return d_x, [d_gates, d_cand, d_att, d_out, d_bias]

    def score(self, texts: list[list[int]], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Worst logit of each text over all its windows, and where that window starts. Texts are
        rows of `vectors` (one per word, after the input product)."""
        ids = np.concatenate([np.asarray(x, np.int64) for x in texts] + [np.zeros(WINDOW, np.int64)])
        begin = np.cumsum([0] + [len(x) for x in texts])
        starts = [windows_of(len(x)) for x in texts]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in starts])
        inside = np.concatenate(starts)
        at, left = begin[owner] + inside, (begin[1:] - begin[:-1])[owner] - inside
        logits = np.empty(len(at), np.float32)
        steps = np.arange(WINDOW)[:, None]
        for i in range(0, len(at), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            mask = steps < left[part]
            logits[part] = self.forward(vectors[ids[at[part] + steps]], mask)
        first = np.searchsorted(owner, np.arange(len(texts)))
        best = np.maximum.reduceat(logits, first)
        top = np.flatnonzero(logits >= best[owner])
        where = np.zeros(len(texts), np.int64)
        where[owner[top][::-1]] = inside[top][::-1]
        return best, where


def _log_odds(with_it: np.ndarray, without: np.ndarray, hits: int, misses: int) -> np.ndarray:
    """Log ratio of the rates in toxic and clean texts, less two standard errors: chance gives 0."""
    ratio = np.log((with_it + 0.5) / (hits + 1) / ((without + 0.5) / (misses + 1)))
    doubt = 2 * np.sqrt(1 / (with_it + 0.5) + 1 / (without + 0.5))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0)).astype(np.float32)


def train(texts: list[str], labels: list[int], seed: int = 7) -> Network:
    """Fit the network to labelled texts. Each step scores all windows of a text and learns from
    the worst one. The vectors' first component holds how much more often a word or character
    sequence occurs in toxic texts; while training, a text sees figures from the other folds only."""
    rng = np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    docs = [split_words(x) for x in texts]
    sets = [set(x) for x in docs]
    seen = Counter(w for x in sets for w in x)
    names = sorted(w for w, n in seen.items() if n >= WORD_DOCS)
    all_words = sorted(seen)
    index = {w: i for i, w in enumerate(all_words)}
    known = {w: i + 1 for i, w in enumerate(names)}
    own_slots = []
    for i in range(0, len(all_words), WORDS_AT_ONCE):
        slots, begin = char_slots(all_words[i: i + WORDS_AT_ONCE])
        own_slots += np.split(slots.astype(np.int32), begin[1:-1])
    toxic, clean = int(y.sum()), int(len(y) - y.sum())
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    word_table, char_table = small(len(names) + 1, WORD_DIMS) * 0.1, small(CHAR_SLOTS, CHAR_DIMS) * 0.1
    word_table[0] = 0
    fold = np.arange(len(docs)) % FOLDS
    word_hits, char_hits = np.zeros((FOLDS, 2, len(names) + 1)), np.zeros((FOLDS, 2, CHAR_SLOTS))
    for k, one, label in zip(fold, sets, labels):
        word_hits[k, label, [known[w] for w in one if w in known]] += 1
        own = [own_slots[index[w]] for w in one]
        if own:
            char_hits[k, label, np.unique(np.concatenate(own))] += 1
    net = Network(
        known, word_table, char_table, small(WORD_DIMS + CHAR_DIMS, 6 * HIDDEN), np.zeros(6 * HIDDEN, np.float32),
        small(2, HIDDEN, 2 * HIDDEN), small(2, HIDDEN, HIDDEN), small(2 * HIDDEN), small(2 * HIDDEN),
        np.zeros(1, np.float32),
    )
    if not toxic or not clean:
        net.output[:] = 0
        net.bias[0] = 4 if toxic else -4
        return net
    vectors, rows, known_rows = [], [[]] * len(docs), 0
    for k in range(FOLDS + 1):  # the last has all folds and stays
        own = fold == k
        hits, misses = int(y[~own].sum()), int((1 - y[~own]).sum())
        rest = np.arange(FOLDS) != k
        word_table[1:, 0] = _log_odds(*word_hits[rest].sum(axis=0)[::-1, 1:], hits, misses)
        char_table[:, 0] = _log_odds(*char_hits[rest].sum(axis=0)[::-1], hits, misses)
        if own.any():
            used = sorted({w for d in np.flatnonzero(own) for w in docs[d]})
            place = {w: i for i, w in enumerate(used, known_rows)}
            for d in np.flatnonzero(own).tolist():
                rows[d] = [place[w] for w in docs[d]]
            vectors.append(net.embed(used))
            known_rows += len(used)
    vectors = np.concatenate([*vectors, np.zeros((1, WORD_DIMS + CHAR_DIMS), np.float32)])
    params, moments = net.trained(), [(np.zeros_like(p), np.zeros_like(p)) for p in net.trained()]
    weight = np.where(y > 0, min(clean / toxic, 2), 1).astype(np.float32)
    step, span = 0, np.arange(WINDOW)[:, None]
    for epoch in range(EPOCHS):
        if epoch in SEARCHES:
            _, where = net.score(rows, vectors @ net.inputs + net.gate_bias)
        rate = 0.02 * (1 - epoch / EPOCHS) + 0.001
        order = rng.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            part = order[i: i + BATCH]
            window = np.zeros((WINDOW, len(part)), np.int64)
            mask = np.zeros((WINDOW, len(part)), bool)
            for k, d in enumerate(part):
                own = rows[d][where[d]: where[d] + WINDOW]
                window[: len(own), k], mask[: len(own), k] = own, True
            raw = vectors[window]
            x = raw @ net.inputs + net.gate_bias
            found = net.forward(x, mask, keep=True)
            slope = (_sigmoid(found[0]) - y[part]) * weight[part] / len(part)
            d_x, rest = net.backward(x, mask, slope, found)
            flat = d_x.reshape(-1, d_x.shape[-1])
            grads = [raw.reshape(-1, raw.shape[-1]).T @ flat, flat.sum(axis=0), *rest]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7) + 1e-3 * p)
    worst, _ = net.score(rows, vectors @ net.inputs + net.gate_bias)
    order = np.argsort(-worst)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + toxic)
    cut = int(np.argmax(f1))
    low = worst[order[min(cut + 1, len(y) - 1)]]
    net.bias -= (worst[order[cut]] + low) / 2  # a score of 0.5 separates the training texts best
    return net


def train_on(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> Network:
    """Fit on at most `limit` labelled documents, drawn by a hash of doc_id among those of at most
    TRAIN_CHARS characters. Rows with a null label or text are left out."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.where(f"text is not null and length(text) <= {TRAIN_CHARS}").select("doc_id", "text")
    chosen = short.select("doc_id").distinct().join(known, "doc_id")
    rows = bounded_sample(short, chosen, limit).select("doc_id", "text", F.col("toxic").cast("int")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))  # training doesn't depend on how the rows arrive
    return train([r.text for r in rows], [int(r.toxic > 0) for r in rows])


def _scored(docs: DataFrame, net: Network):
    """For a partition's batches: slices of them with their texts' scores."""
    load = shipped(docs.sparkSession, net)  # bounded by the training sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        net, state = load(), {"ids": {}, "vectors": [np.zeros((0, 6 * HIDDEN), np.float32)]}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                logits = _score_words(net, state, [split_words(x.as_py()) for x in part.column("text")])
                yield part, 1 / (1 + np.exp(-logits.astype(np.float64)))
    return run


def toxicity_scores(docs: DataFrame, net: Network) -> DataFrame:
    """Rows (doc_id, score): the score of every whole text, from 0 to 1, over all its overlapping
    windows. A null or blank text is scored as one empty window. Rows come out as often as they
    came in; other columns are not read; an empty table gives an empty result."""
    scored = _scored(docs, net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def remove_toxic(docs: DataFrame, net: Network, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns unchanged, whose score is below the threshold."""
    scored = _scored(docs, net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(batches):
            yield part.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)


def _score_words(model: Network, state: dict, docs_words: list[list[str]]) -> np.ndarray:
    """Scores with the vectors of words met before; the store starts anew when it is full."""
    ids = state["ids"]
    if len(ids) > CACHE_WORDS:
        ids.clear()
        state["vectors"] = [np.zeros((0, 6 * HIDDEN), np.float32)]
    rows = [list(map(ids.get, x)) for x in docs_words]
    new = list(dict.fromkeys(w for x, r in zip(docs_words, rows) if None in r for w, i in zip(x, r) if i is None))
    if new:
        ids.update(zip(new, range(len(ids), len(ids) + len(new))))
        fresh = model.embed(new) @ model.inputs + model.gate_bias
        state["vectors"].append(fresh.astype(np.float16))
        rows = [[ids[w] if i is None else i for w, i in zip(x, r)] if None in r else r for x, r in zip(docs_words, rows)]
    if len(state["vectors"]) > 1:
        state["vectors"] = [np.concatenate(state["vectors"])]
    table = state["vectors"][0]
    if not len(table):
        table = np.zeros((1, 6 * HIDDEN), np.float32)
    return model.score(rows, table)[0]
