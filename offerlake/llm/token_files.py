"""Token-id files: canonical length-limited Huffman codes, decoded by table in independent blocks.

A corpus is written as a Parquet folder with one row per document, in ascending doc_id order over
the parts: the ids' bits, and how many bits each block of ids takes, so that any block can be found. The code lengths
come from the ids' counts over the whole corpus; they are all a reader needs besides the rows,
because canonical codes follow from their lengths.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.llm.support import worker_state
from offerlake.storage import new_job_dir

#: Longest code in bits, which also bounds the decoding table and the number of different ids.
MAX_BITS = 16
#: Ids in a block: each block's bit offset is known and it decodes on its own.
BLOCK_IDS = 128
#: Ids in one part of the output, about.
PART_IDS = 8_000_000
#: Ids decoded at once.
DECODE_IDS = 250_000
#: Documents taken from an Arrow batch at once.
SLICE = 64
#: Characters of text that are encoded at once, about.
BATCH_CHARS = 4_000_000
#: Pieces of text whose ids a worker process keeps, and the longest such piece.
CACHE_PIECES = 400_000
CACHE_CHARS = 48
#: New pieces that the tokenizer gets as one text.
JOINED = 512
#: A single space between two characters that are not white space: no token crosses its left side.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: White space other than the plain space and the line feed, and pairs that need care.
OTHER_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
PAIRS = ("  ", " \n", "\n ", "\n\n")


def is_even(text: str) -> bool:
    """Whether all white space is single spaces and line feeds between other characters."""
    return (
        text[:1] not in ("", " ", "\n") and text[-1] not in " \n"
        and not any(x in text for x in PAIRS) and not any(x in text for x in OTHER_SPACE)
    )


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, looking up pieces that were met before.

    The tokenizer cuts a text before each single space or line feed that separates two words, so the
    ids of a text are those of its pieces in order. A piece is named without its leading space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more ids than 16 bits can hold")
        # Ids that start with a space or line feed, as the byte-level alphabet writes them.
        self.begins = np.zeros(1 << 16, bool)
        self.begins[[i for x, i in self.tokenizer.get_vocab().items() if x[:1] in ("\u0120", "\u010a")]] = True
        # Marks that are cut off the end of a word. No added token may end among them, and an
        # apostrophe can belong to the letters beside it.
        added = {x.content[-1:] for x in self.tokenizer.get_added_tokens_decoder().values()}
        self.marks = "".join(set(string.punctuation) - added - {"'"})
        self.known: dict[str, bytes] = {}
        self.known_marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u2") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str], spaced: set[str]) -> dict[str, bytes]:
        """The ids of new pieces. Those without inner white space are encoded as joined texts, where
        each begins at the only id that starts with a space or line feed."""
        alone = [x for x in pieces if x in spaced] if spaced else []
        found = dict(zip(alone, [x.tobytes() for x in self._ids([" " + x for x in alone])]))
        names = [x for x in pieces if x not in spaced] if spaced else pieces
        groups = [names[i: i + JOINED] for i in range(0, len(names), JOINED)]
        joined = self._ids([(" " + " ".join(x)).replace(" \n", "\n") for x in groups])
        for group, ids in zip(groups, joined):
            data, at = ids.tobytes(), (2 * np.flatnonzero(self.begins[ids])).tolist()
            own = [data[a:b] for a, b in zip(at, at[1:] + [len(data)])]
            found.update(zip(group, own, strict=True))
        return found

    def _look_up(self, pieces: list[str], spaced: set[str]) -> list[bytes]:
        """The ids of different pieces. Marks after a letter are tokens of their own, so a new word
        with marks at its end is put together from both."""
        known, marks = self.known, self.known_marks
        ids = list(map(known.get, pieces))
        gaps = [i for i, x in enumerate(ids) if x is None]
        new, marked = {}, []
        for i in gaps:
            piece = pieces[i]
            word = piece.rstrip(self.marks)
            if word != piece and piece not in spaced and word[-1:].isalpha() and word[-1] < "\u0250":
                marked.append((piece, word, piece[len(word):]))
                if word in known:
                    continue
                piece = word
            new[piece] = None
        found = self._encode_pieces(list(new), spaced)
        ends = list({end for *_, end in marked if end not in marks})
        marks.update(zip(ends, [x.tobytes() for x in self._ids(ends)]))
        for piece, word, end in marked:
            found[piece] = (found.get(word) or known[word]) + marks[end]
        for i in gaps:
            ids[i] = found[pieces[i]]
        if max(map(len, found), default=0) > CACHE_CHARS:
            found = {x: own for x, own in found.items() if len(x) <= CACHE_CHARS}
        known.update(found)
        if len(known) > CACHE_PIECES:  # frequent pieces are mostly among those met first
            self.known = dict(islice(known.items(), CACHE_PIECES // 2))
        if len(marks) > CACHE_PIECES // 10:
            marks.clear()
        return ids

    def encode_short(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        first, pieces, ends, spaced = [], [], [0], set()
        for text in texts:
            if is_even(text):
                # A line feed between two words is a token of its own and starts a piece here.
                start, *rest = text.replace("\n", " \n").split(" ")
            else:
                start, *rest = BETWEEN.split(text)
                spaced.update([x for x in rest if " " in x or "\n" in x])
            first.append(start)
            pieces += rest
            ends.append(len(pieces))
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        ids = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), spaced)
        found = pa.array(ids, pa.large_binary()).take(coded.indices)
        at = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[ends].tolist()
        data = b"" if not pieces else memoryview(found.buffers()[2])
        return [x.tobytes() + data[a:b] for x, a, b in zip(self._ids(first), at, at[1:])]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for ids in self.encode_short(texts):
            yield np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def _piece_encoder(path: str) -> PieceEncoder:
    return worker_state(f"piece-encoder:{path}", lambda: PieceEncoder(path))


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Rows (doc_id, ids): the ids of every whole text and the end id, as 16-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _piece_encoder(tokenizer), np.array([end_id], "<u2").tobytes()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            groups = np.cumsum(sizes) // BATCH_CHARS
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
            for first, last in zip(edges, edges[1:]):
                part = batch.slice(first, last - first)
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids = [x + end for x in encoder.encode_short(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus: at most 65,536 numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids = b"".join(batch.column("ids")[at: at + 512].to_pylist())
                total += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16)
        ids = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most `limit` bits for the ids that occur (0 for the others), by
    merging coins level by level: each level pairs up the packages of the one below."""
    ids = np.nonzero(counts)[0]
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) > 1 << limit:
        raise ValueError(f"{len(ids)} different ids need codes of more than {limit} bits")
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    order = ids[np.argsort(counts[ids], kind="stable")]
    coins = counts[order].astype(np.float64)
    row, leaves = coins, [np.ones(len(coins), bool)]
    for _ in range(limit - 1):
        packs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((coins, packs))
        at = np.argsort(both, kind="stable")
        row = both[at]
        leaves.append(at < len(coins))
    take = 2 * len(coins) - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical codes: shorter codes first, ids ascending within a length."""

    lengths: np.ndarray

    def _sorted(self) -> np.ndarray:
        ids = np.nonzero(self.lengths)[0]
        return ids[np.argsort(self.lengths[ids], kind="stable")]

    def aligned(self) -> np.ndarray:
        """The code of each id, moved to the top of a 32-bit number."""
        ids = self._sorted()
        steps = np.uint64(1) << (32 - self.lengths[ids].astype(np.uint64))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = np.cumsum(steps) - steps
        return codes

    def table(self) -> np.ndarray:
        """For each value of the next MAX_BITS bits: the id that starts there times 256, plus the
        length of its code."""
        ids = self._sorted()
        spans = np.int64(1) << (MAX_BITS - self.lengths[ids].astype(np.int64))
        full = np.zeros(1 << MAX_BITS, np.uint32)
        full[: spans.sum()] = np.repeat(ids.astype(np.uint32) << 8 | self.lengths[ids], spans)
        return full


def pack(ids: np.ndarray, counts: np.ndarray, code: HuffmanCode) -> tuple[list[bytes], list[np.ndarray]]:
    """Encode documents that follow each other in `ids` (`counts` ids each). Returns each one's
    bits and the bits in each of its blocks but the last."""
    size = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    last = np.cumsum(counts)
    first = last - counts
    begin = starts[first]
    units = (ends[last - 1] - begin + 15 >> 4) + 1  # a document starts at a 16-bit unit
    base = np.cumsum(units) - units
    starts += np.repeat((base << 4) - begin, counts)
    unit = starts >> 4
    value = np.cumsum(code.aligned()[ids] >> (starts & 15).astype(np.uint64))
    final = np.flatnonzero(np.append(unit[1:] != unit[:-1], True))
    sums = np.diff(value[final], prepend=np.uint64(0))  # bits of different codes don't overlap
    out = np.zeros(int(units.sum()) + 1, np.uint16)
    out[unit[final]] = sums >> np.uint64(16)
    out[unit[final] + 1] += (sums & np.uint64(0xFFFF)).astype(np.uint16)
    data = out.astype(">u2").tobytes()
    bits = [data[2 * a: 2 * (a + n)] for a, n in zip(base.tolist(), units.tolist())]
    marks = [np.diff(starts[a:b:BLOCK_IDS]).astype("<u2") for a, b in zip(first.tolist(), last.tolist())]
    return bits, marks


def unpack(bits: bytes, starts: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Decode blocks side by side: from each start offset as many ids as its count says. Returns
    the ids of all blocks in order."""
    data = np.frombuffer(bits, ">u2").astype(np.uint32)
    pairs = (data[:-1] << 16) | data[1:]
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order], counts[order]
    steps = int(left[0]) if len(left) else 0
    grid = np.zeros((steps, len(left)), np.uint16)
    active = np.searchsorted(-left, -np.arange(steps), "left")
    for step, n in enumerate(active.tolist()):
        at = at[:n]
        window = (pairs[at >> 4] >> (16 - (at & 15)).astype(np.uint32)) & np.uint32(0xFFFF)
        entry = table[window]
        grid[step, :n] = entry >> np.uint32(8)
        at = at + (entry & np.uint32(0xFF))
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    lanes = np.ascontiguousarray(grid.T)[back]
    return lanes[np.arange(steps) < counts[:, None]]


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus: the folder and the code lengths that read it."""

    path: str
    lengths: np.ndarray


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> TokenFiles:
    """Tokenize every whole text (null: empty), end each document with `end_id`, and write the
    corpus under the shared folder in ascending doc_id order. An empty table gives empty files;
    repeated rows are written as often as they occur; other columns are not read."""
    spark = docs.sparkSession
    raw = new_job_dir(spark, "token-ids")
    tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(raw)
    counts = id_counts(tokens)
    code = HuffmanCode(code_lengths(counts))
    parts = max(1, -(-int(counts.sum()) // PART_IDS))
    edges = np.array(tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for from_row in range(0, batch.num_rows, SLICE):
                part = batch.slice(from_row, SLICE)
                ids = [np.frombuffer(x.as_buffer(), "<u2") for x in part.column("ids")]
                counts = np.array([len(x) for x in ids], np.int64)
                bits, marks = pack(np.concatenate(ids), counts, code)
                where = np.searchsorted(edges, part.column("doc_id").to_numpy().astype(np.float64), "right")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(where.astype(np.int32)), part.column("doc_id"),
                        pa.array(counts), pa.array(bits, pa.binary()),
                        pa.array([x.tobytes() for x in marks], pa.binary()),
                    ],
                    ["part", "doc_id", "n_ids", "bits", "blocks"],
                )

    path = new_job_dir(spark, "token-files")
    rows = tokens.mapInArrow(run, "part int, doc_id long, n_ids long, bits binary, blocks binary")
    rows.repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id").write.parquet(path)
    return TokenFiles(path, code.lengths)


def _read(spark: SparkSession, files: TokenFiles) -> DataFrame:
    return spark.read.schema("part int, doc_id long, n_ids long, bits binary, blocks binary").parquet(files.path)


def _decoded(batch: pa.RecordBatch, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ids of each document of a batch; documents decode together up to a size."""
    sizes = batch.column("n_ids").to_pylist()
    row = 0
    while row < len(sizes):
        end, total = row + 1, sizes[row]
        while end < len(sizes) and total + sizes[end] <= DECODE_IDS:
            total += sizes[end]
            end += 1
        bits, starts, counts, base = [], [], [], 0
        for k in range(row, end):
            own = batch.column("bits")[k].as_py()
            bits.append(own)
            jumps = np.frombuffer(batch.column("blocks")[k].as_py(), "<u2")
            starts += [np.array([base], np.int64), base + np.cumsum(jumps, dtype=np.int64)]
            full, rest = divmod(sizes[k], BLOCK_IDS)
            counts += [BLOCK_IDS] * full + [rest] * (rest > 0 or not full)
            base += 8 * len(own)
        ids = unpack(b"".join(bits) + bytes(4), np.concatenate(starts), np.array(counts, np.int64), table)
        at = 0
        for k in range(row, end):
            yield k, ids[at: at + sizes[k]]
            at += sizes[k]
        row = end


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Rows (doc_id, ids) decoded from the files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HuffmanCode(files.lengths).table()
        for batch in batches:
            ids = [x.astype(np.int32) for _, x in _decoded(batch, table)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"]
            )

    return _read(spark, files).mapInArrow(run, "doc_id long, ids array<int>")


def token_file_index(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """What the files hold, read back from them: per document its place in the id stream (start),
    its number of ids with the end id, and the CRC-32 of those ids as little-endian unsigned 32-bit
    integers. Rows: doc_id, start, n_tokens, ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HuffmanCode(files.lengths).table()
        for batch in batches:
            found = [(len(x), zlib.crc32(x.astype("<u4").tobytes())) for _, x in _decoded(batch, table)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("part"), batch.column("doc_id"),
                    pa.array([n for n, _ in found], pa.int64()), pa.array([c for _, c in found], pa.int64()),
                ],
                ["part", "doc_id", "n_tokens", "ids_crc32"],
            )

    rows = _read(spark, files).mapInArrow(run, "part int, doc_id long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = _read(spark, files).groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per part
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(before, "part").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
