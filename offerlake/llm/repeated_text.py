"""Remove long passages that also start earlier in the corpus, with a run-length index.

A passage is a string of LENGTH bytes. Every passage has an anchor: the 32-byte sequence in it with
the smallest hash. Equal passages have equal anchors, so

1. anchors that occur once are dropped: nothing around them repeats;
2. the text around the others is cut into segments, each holding the passages that share one anchor,
   and segments with the same anchor meet in one task;
3. there a run-compressed Burrows-Wheeler transform indexes the segments. They are streamed through
   it backwards; at each passage the index tells which passages match over the full length, and all
   but the earliest of them are marked;
4. the marked bytes of each document are cut out.

Equal segments are found by a digest, and all but the earliest are marked as a whole. Anchors that are too frequent for one task
are resolved passage by passage with a partial aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import stored, stored_in_buckets

#: Bytes of a passage and of an anchor, and anchors compared for each passage.
LENGTH, ANCHOR = 100, 32
CHOICES = LENGTH - ANCHOR + 1
#: Bytes that every passage has on one side of its anchor at least.
BESIDE = (LENGTH - ANCHOR) // 2
#: Bytes of text hashed at once (positions take 21 bits), and documents in that text at most.
CHUNK, CHUNK_DOCS = 1 << 20, 4096
#: Documents cut into segments at once.
SLICE = 512
POSITION_BITS = np.uint64(21)
#: Text bytes behind one bucket of anchors, and segment bytes in one index.
BUCKET_BYTES, INDEX_BYTES = 16_000_000, 2_000_000
#: Text positions, marks included, that are sorted in one pass: three such numbers take 63 bits.
ORDER_ROWS = 1 << 21
#: Occurrences of an anchor in a chunk that are reported one by one, and segments of an anchor that
#: one task takes.
FEW, MANY = 4, 20_000


def anchors(text: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents that follow each other in `text` and start at `begin` (its length at the end):
    hashes of all anchor-sized sequences, the starts of all passages, and each one's anchor."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    rng = np.random.default_rng(17)
    code = rng.integers(1, 1 << 63, 256, dtype=np.uint64)[text]
    span = 1
    while span < ANCHOR:
        code = code[:-span] * (rng.integers(1, 1 << 62, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) + code[span:]
        span *= 2
    code ^= code >> np.uint64(31)
    code *= np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(29)
    low = (code >> POSITION_BITS << POSITION_BITS) | np.arange(len(code), dtype=np.uint64)
    span = 1
    while span * 2 <= CHOICES:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[CHOICES - span: CHOICES - span + n])
    inside = np.ones(n, bool)  # passages don't run over the end of their document
    for edge in begin[1:-1]:
        inside[max(0, edge - LENGTH + 1): edge] = False
    starts = np.flatnonzero(inside)
    return code, starts, (low[starts] & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of a batch in groups: row numbers, joined text, and where each document starts.
    Longer documents are cut into overlapping pieces, which come as groups of their own."""
    rows, texts, size = [], [], 0
    for row in range(batch.num_rows):
        data = batch.column("text")[row].as_buffer() if batch.column("text")[row].is_valid else b""
        data = np.frombuffer(data, np.uint8)
        if rows and (size + len(data) > CHUNK or len(rows) >= CHUNK_DOCS):
            yield np.array(rows), np.concatenate(texts), np.cumsum([0, *map(len, texts)])
            rows, texts, size = [], [], 0
        if len(data) >= LENGTH:
            rows, texts, size = rows + [row], texts + [data], size + len(data)
    if rows:
        yield np.array(rows), np.concatenate(texts), np.cumsum([0, *map(len, texts)])


def _pieces(rows: np.ndarray, text: np.ndarray, begin: np.ndarray):
    """The same, with one very long document cut into pieces that share LENGTH - 1 bytes. Adds the
    piece's offset in its document."""
    if len(text) < 1 << int(POSITION_BITS):
        yield rows, text, begin, 0
        return
    step = CHUNK
    for at in range(0, len(text) - LENGTH + 1, step):
        part = text[at: at + step + LENGTH - 1]
        yield rows, part, np.array([0, len(part)]), at


def _find_anchors(buckets: int):
    names = ["bucket", "doc_id", "code", "pos"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for group in _chunks(batch):
                for rows, text, begin, offset in _pieces(*group):
                    code, _, chosen = anchors(text, begin)
                    at = np.unique(chosen)
                    owner = np.searchsorted(begin, at, "right") - 1
                    value, doc, pos = code[at], ids[rows[owner]], at - begin[owner] + offset
                    order = np.argsort(value, kind="stable")
                    value, doc, pos = value[order], doc[order], pos[order]
                    first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
                    count = np.diff(np.append(first, len(value)))
                    known = np.repeat(count > FEW, count)
                    # Frequent here, so certainly repeated: only one of them asks on behalf of others.
                    if known.any():
                        yield _by_doc(doc[known], pos[known], buckets)
                    send = ~known
                    send[first] = True
                    where = (value[send] % np.uint64(buckets)).astype(np.int32)
                    order = np.argsort(where, kind="stable")
                    cut = np.searchsorted(where[order], np.arange(buckets + 1))
                    columns = [x[send][order] for x in (doc, (value >> np.uint64(32)).astype("<u4"), pos.astype("<i4"))]
                    full = np.flatnonzero(np.diff(cut))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(full.astype(np.int32))]
                        + [pa.array([x[cut[k]: cut[k + 1]].tobytes() for k in full], pa.binary()) for x in columns], names
                    )
    return run


def _by_doc(doc: np.ndarray, pos: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Anchors known to repeat, one row per document, without codes; spread over the buckets."""
    order = np.lexsort((pos, doc))
    doc, pos = doc[order], pos[order].astype("<i4")
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    ends = np.append(first[1:], len(doc))
    return pa.RecordBatch.from_arrays(
        [
            pa.array((doc[first] % buckets).astype(np.int32)), pa.array([doc[a: a + 1].tobytes() for a in first], pa.binary()),
            pa.array([b""] * len(first), pa.binary()), pa.array([pos[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
        ],
        ["bucket", "doc_id", "code", "pos"],
    )


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket, the places of the anchors whose code occurs at least twice."""
    known = table.filter(pc.equal(pc.binary_length(table.column("code")), 0))
    table = table.filter(pc.greater(pc.binary_length(table.column("code")), 0))
    doc, code, pos = _joined_columns(table)
    order = np.argsort(code, kind="stable")
    same = code[order][1:] == code[order][:-1]
    hit = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    owner, _, place = _joined_columns(known)
    owner = np.repeat(owner, pc.binary_length(known.column("pos")).to_numpy() // 4)
    return pa.table([np.concatenate((doc[hit], owner)), np.concatenate((pos[hit], place))], ["doc_id", "pos"])


def _joined_columns(table: pa.Table) -> list[np.ndarray]:
    kinds = (("doc_id", "<i8"), ("code", "<u4"), ("pos", "<i4"))
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds]


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From documents and their repeated anchors: a row per segment with a digest of its text, which
    is null for segments equal to an earlier one of the same chunk, and the anchor's place in it."""
    names = ["doc_id", "anchor", "digest", "start", "passages", "inside"]
    for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
        ids = batch.column("doc_id").to_numpy()
        marks = [np.unique(x.values.to_numpy()) for x in batch.column("marks")]
        out = []
        for group in _chunks(batch):
            for rows, text, begin, offset in _pieces(*group):
                code, starts, chosen = anchors(text, begin)
                if not len(starts):
                    continue
                lit = np.zeros(len(text), bool)
                for k, row in enumerate(rows):
                    own = marks[row] - offset
                    lit[begin[k] + own[(own >= 0) & (own < begin[k + 1] - begin[k])]] = True
                first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)))
                count = np.diff(np.append(first, len(starts)))
                use = lit[chosen[first]]
                first, count = first[use], count[use]
                where, anchor = starts[first], code[chosen[first]].view(np.int64)
                inside = chosen[first] - where
                owner = np.searchsorted(begin, where, "right") - 1
                doc, start = ids[rows[owner]], where - begin[owner] + offset
                data, seen = text.tobytes(), {}
                for i in np.lexsort((start, doc)).tolist():
                    piece = data[where[i]: where[i] + count[i] + LENGTH - 1]
                    place = int(doc[i]), int(start[i])
                    new = seen.setdefault(piece, place) is place
                    if not new and seen[piece] == place:
                        continue  # the row itself is repeated
                    digest = xxhash.xxh3_64_intdigest(piece) - (1 << 63) if new else None
                    out.append((*place[:1], int(anchor[i]), digest, place[1], int(count[i]), int(inside[i])))
        columns = list(zip(*out)) or [[]] * len(names)
        kinds = [pa.int64()] * 3 + [pa.int32()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


@dataclass
class RunLengthIndex:
    """A Burrows-Wheeler transform of many texts, kept as runs.

    Rows are the suffixes of all texts in order, each text ended by a mark of its own. For a run of
    equal preceding symbols only its first row, the row that its first suffix grown by that symbol
    has, and the text position of its last suffix are kept; `heads` are the rows where a new class of
    suffixes with equal first LENGTH bytes begins."""

    first: np.ndarray
    grown: np.ndarray
    last_position: np.ndarray
    heads: np.ndarray
    rows: int

    @staticmethod
    def build(texts: list[bytes]) -> RunLengthIndex:
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(size + 1)
        symbols = np.zeros(int(ends[-1]), np.int64)
        body = np.ones(len(symbols), bool)
        body[ends - 1] = False
        symbols[body] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
        left = np.repeat(ends, size + 1) - np.arange(len(symbols)) - 1  # symbols before the mark
        rank = np.zeros(len(symbols), np.int64)
        for i in range(4):  # four symbols fit one rank of _order
            rank = (rank << 9) | np.where(left > i, np.append(symbols[i:], np.zeros(i, np.int64)), 0)
        rank, span = _ranks(rank, np.zeros_like(rank)), 4
        same = rank, rank  # two ranks that are equal for suffixes with equal first LENGTH bytes
        while span < size.max() + 1:
            if span < LENGTH <= 2 * span:
                same = rank, _ahead(rank, left, LENGTH - span)
            rank, span = _ranks(rank, _ahead(rank, left, span)), span * 2
        order = _order(rank, np.zeros_like(rank))  # equal texts follow the order of their marks
        new = np.zeros(len(order), bool)
        new[0] = True
        for part in same:
            new[1:] |= np.diff(part[order]) != 0
        before = np.append(symbols[-1:], symbols[:-1])[order]
        # The symbol before a text's first one is the mark of that text's own end.
        before[np.isin(order, ends - size - 1)] = 0
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        length, symbol = np.diff(np.append(first, len(order))), before[first]
        by_symbol = np.lexsort((first, symbol))
        grown = np.empty(len(first), np.int64)
        grown[by_symbol] = np.cumsum(length[by_symbol]) - length[by_symbol]
        return RunLengthIndex(first, grown, order[first + length - 1], np.flatnonzero(new), len(order))

    def stream(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the indexed texts: read backwards side by side, one symbol a step.
        Returns text, start and class of every passage; passages match over LENGTH bytes if and only
        if their classes are equal."""
        run_of, class_of = (
            np.repeat(np.arange(len(x), dtype=np.int32), np.diff(np.append(x, self.rows))) for x in (self.first, self.heads)
        )
        order = np.argsort(-sizes, kind="stable")
        row, left = order.astype(np.int64), sizes[order]
        found = []
        for step in range(1, int(sizes.max(initial=0)) + 1):
            row = row[: int(np.searchsorted(-left, -step, "right"))]
            run = run_of[row]
            row = self.grown[run] + row - self.first[run]
            if step >= LENGTH:
                text = order[: len(row)]
                found.append((text, sizes[text] - step, class_of[row]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Positions in the order of two ranks; ties keep their order. Up to ORDER_ROWS positions both
    ranks and the position are sorted as one number. `first` may take twice the bits if `second` is 0."""
    n = len(first)
    if n >= ORDER_ROWS:
        return np.argsort(first * (n + 2) + second, kind="stable")
    bits = ORDER_ROWS.bit_length() - 1
    shift = bits if second.any() else 0
    return np.sort((((first << shift) | second) << bits) | np.arange(n)) & (ORDER_ROWS - 1)


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    order = _order(first, second)
    a, b = first[order], second[order]
    out = np.empty(len(first), np.int64)
    out[order] = np.cumsum(np.append(0, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    return out


def _ahead(rank: np.ndarray, left: np.ndarray, step: int) -> np.ndarray:
    """The rank `step` symbols further on, from 1; behind a text's end comes nothing (0)."""
    ahead = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
    return np.where(left >= step, ahead + 1, 0)


def repeats_among(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and offset of every passage that also starts earlier, where a text lies at
    (doc, start) and earlier means a smaller document, or a smaller place in it."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text, offset, group = RunLengthIndex.build(texts).stream(sizes)
    order = np.lexsort((start[text] + offset, doc[text], group))
    late = np.append(False, group[order][1:] == group[order][:-1])
    return text[order][late], offset[order][late]


def _with_company(rows: list[int], texts: list[bytes], anchor: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Those of the segments that can share a passage with another. A passage holds its anchor and at
    least BESIDE more bytes on one side of it, so another segment must continue alike on that side."""
    sides: dict[tuple, int] = {}
    keys = []
    for i in rows:
        text, at = texts[i], int(inside[i])
        before, after = text[max(0, at - BESIDE): at], text[at + ANCHOR: at + ANCHOR + BESIDE]
        own = [(anchor[i], k, x) for k, x in enumerate((before, after)) if len(x) == BESIDE]
        for key in own:
            sides[key] = sides.get(key, 0) + 1
        keys.append(own)
    return np.array([i for i, own in zip(rows, keys) if any(sides[key] > 1 for key in own)], np.int64)


def _mark_repeats(table: pa.Table) -> pa.Table:
    """Of one bucket's segments, the runs of passages that also start earlier."""
    doc, start, count = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "passages"))
    anchor, texts = table.column("anchor").to_numpy(), table.column("text").to_pylist()
    order = np.lexsort((start, doc))
    seen: dict[bytes, int] = {}
    kinds: dict[int, int] = {}
    out = []
    for i in order.tolist():
        if texts[i] in seen:
            first = seen[texts[i]]
            if (doc[i], start[i]) != (doc[first], start[first]):
                out.append((doc[i], start[i], count[i]))
        else:
            seen[texts[i]] = i
            kinds[anchor[i]] = kinds.get(anchor[i], 0) + 1
    rest = [i for i in seen.values() if kinds[anchor[i]] > 1]
    rest = _with_company(rest, texts, anchor, table.column("inside").to_numpy())
    rest = rest[np.argsort(anchor[rest], kind="stable")]
    at, room = 0, np.cumsum([len(texts[i]) for i in rest])
    while at < len(rest):  # anchors are indexed together up to a size
        end = int(np.searchsorted(room, (room[at - 1] if at else 0) + INDEX_BYTES, "right"))
        end = max(end, at + 1)
        while end < len(rest) and anchor[rest[end]] == anchor[rest[end - 1]]:
            end += 1
        own = rest[at:end]
        text, offset = repeats_among([texts[i] for i in own], doc[own], start[own])
        by = np.lexsort((offset, text))
        text, offset = text[by], offset[by]
        cut = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1))) if len(text) else []
        for a, b in zip(cut, np.append(cut[1:], len(text)).astype(int) if len(text) else []):
            out.append((doc[own[text[a]]], start[own[text[a]]] + offset[a], b - a))
        at = end
    columns = list(zip(*out)) or [[]] * 3
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "passages"])


def _frequent_repeats(segments: DataFrame) -> DataFrame:
    """The same for anchors with very many segments: each passage is compared by two hashes, and
    only those that also start earlier come out."""
    passages = segments.select("doc_id", "start", "text", F.explode(F.sequence(F.lit(0), F.col("passages") - 1)).alias("i"))
    cut = F.substring("text", F.col("i") + 1, F.lit(LENGTH))
    passages = passages.select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.xxhash64(cut).alias("h"), F.md5(cut).substr(1, 8).alias("g"))
    earliest = passages.groupBy("h", "g").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    late = passages.join(earliest, ["h", "g"]).where(F.struct("doc_id", "start") > F.col("first"))
    return late.select("doc_id", F.col("start").cast("int"), F.lit(1).alias("passages"))


def find_repeats(docs: DataFrame, many: int = MANY) -> DataFrame:
    """Runs of passages that also start earlier (doc_id, start, passages). `docs` is read several
    times and joined by doc_id, so it should be stored in buckets of doc_id: then no text is
    shuffled but that of open segments. Rows without a doc_id are compared with nothing."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, -(-total // BUCKET_BYTES))
    spots = texts.mapInArrow(_find_anchors(buckets), "bucket int, doc_id binary, code binary, pos binary")
    repeated = spots.groupBy("bucket").applyInArrow(_repeated_anchors, "doc_id long, pos int")
    marks = repeated.groupBy("doc_id").agg(F.collect_list("pos").alias("marks"))
    schema = "doc_id long, anchor long, digest long, start int, passages int, inside int"
    segments = stored(texts.join(marks, "doc_id").mapInArrow(_cut_segments, schema), "repeats-segments")
    known = segments.where("digest is null").select("doc_id", "start", "passages")
    segments = segments.where("digest is not null")
    # Equal segments: the earliest stays open, the others are repeats as a whole.
    place = F.struct("doc_id", "start", "passages", "inside")
    first = stored(segments.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n")), "repeats-first")
    several = first.where("n > 1").select("anchor", "digest", "first")
    equal = segments.join(several, ["anchor", "digest"]).where(place > F.col("first")).select("doc_id", "start", "passages")
    # Only anchors in different segments can hold further repeats: those are read and indexed.
    shared = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    open_ = stored(first.select("anchor", "first.*").join(shared, "anchor"), "repeats-open")
    shares = max(1, -(-open_.count() * (LENGTH + ANCHOR) // INDEX_BYTES))
    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "n", "start", "passages", "inside")).alias("cuts"))
    met = texts.join(wanted, "doc_id").select("doc_id", "text", F.inline("cuts"))
    met = met.withColumn("text", F.substring("text", F.col("start") + 1, F.col("passages") + LENGTH - 1))
    marked = (
        met.where(F.col("n") <= many).withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)))
        .groupBy("share").applyInArrow(_mark_repeats, "doc_id long, start int, passages int")
    )
    runs = known.union(equal).union(marked)
    if open_.where(F.col("n") > many).limit(1).count():
        runs = runs.union(_frequent_repeats(met.where(F.col("n") > many)))
    return runs


def _covered(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Byte ranges covered by the passages, joined where they touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["passages"] + LENGTH - 1) for r in (() if runs is None else runs)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _rest(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed (bytes in passages that also start earlier), n_spans (runs
    of removed bytes) and kept_sha256 (hash of the other bytes). A null text is empty. Rows without a
    doc_id come out whole. Rows that
    repeat a document are no earlier copies of it and get the same result. Other columns are not
    read. An empty table gives an empty result."""
    held = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    held = stored_in_buckets(held, "doc_id", "repeats-texts")
    by_doc = find_repeats(held).groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            out = []
            for row in batch.to_pylist():
                data, spans = row["text"] or b"", _covered(row["runs"])
                kept = hashlib.sha256(_rest(data, spans)).hexdigest()
                out.append((row["doc_id"], len(data), sum(b - a for a, b in spans), len(spans), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return held.join(by_doc, "doc_id", "left").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that also start earlier. Characters that lose some of
    their bytes go whole; n_chars, where there is such a column, follows the new text."""
    docs = stored_in_buckets(docs, "doc_id", "repeats-documents")
    by_doc = find_repeats(docs).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("start", "passages")).alias("_runs"))

    @F.pandas_udf("string")
    def rest(text: pd.Series, found: pd.Series) -> pd.Series:
        cut = [_rest(t.encode(), _covered(r)).decode("utf-8", "ignore") for t, r in zip(text, found)]
        return pd.Series(cut, dtype=object)

    joined = docs.join(by_doc, F.col("doc_id") == F.col("_of"), "left")
    hit = F.col("_runs").isNotNull()
    columns = {"text": F.when(hit, rest(F.when(hit, F.col("text")).otherwise(""), F.coalesce("_runs", F.array()))).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"])
    return joined.withColumn("text", columns.pop("text")).withColumns(columns).select(*docs.columns)
