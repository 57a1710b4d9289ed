"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

The tokenizer file names a merge list. Whether two neighbouring symbols end up in one token can
depend on the text to their right, but only within a distance that the merge list fixes. That
distance, the lookahead, is computed once; a word of any length is then encoded through a buffer of
a few lookaheads, and a token leaves as soon as nothing to its right can change it.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import worker_state

#: White space as the tokenizer sees it: Python's also holds four control characters.
WHITE = re.compile(r"[^\S\x1c-\x1f]+")
#: Code points that the pattern library takes for letters or digits and the tokenizer doesn't, such as
#: characters of later Unicode versions, and one that is neither to both.
UNASSIGNED, BLANK = re.compile(
    "["
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U000dffff"
    "]"
), "\u0378"
CONTROLS = re.compile(r"[\x1c-\x1f]")
#: Pieces kept per worker process, and the longest piece that is kept.
CACHE_PIECES = 400_000
CACHE_CHARS = 48
#: Symbols up to which a word is merged by plain scans.
SHORT_WORD = 24
#: Characters taken from a text at once.
STRETCH = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: printable Latin-1
    characters stand for themselves, the rest follow from U+0100 on in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + others.index(b)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """How far to the left of a text's end the tokens can still change when text is appended.

    A merge (u, v) over the end takes u away from what came before. That can only matter to a
    later merge whose right part begins with u, which takes away its own left part, and so on.
    The bound is the greatest sum of left parts along such a chain of ever later merges.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        far = len(left) + reach.get(left, 0)
        longest = max(longest, far)
        text = right.removesuffix(suffix) if suffix else right
        for n in range(1, len(text) + 1):
            head = text[:n]
            if reach.get(head, 0) < far:
                reach[head] = far
    return longest


class WordBpe:
    """Encoder and decoder for a tokenizer file with lower-cased words and word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
        self.lookahead = sufficient_lookahead(pairs, self.suffix)
        self.ranks = {
            (self.vocab[a] << 32) | self.vocab[b]: (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        letters = byte_letters()
        self.inner = [self.vocab[x] for x in letters]
        self.last = [self.vocab[x + self.suffix] for x in letters]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(regex.escape(x) for x in self.special) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        names = {i: x for x, i in self.vocab.items()} | {i: x for x, i in self.special.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.pieces: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a symbol sequence: always the earliest in the list, leftmost first."""
        if len(ids) > SHORT_WORD:
            return self._merge_long(ids)
        ranks = self.ranks
        found = [ranks.get((a << 32) | b) for a, b in zip(ids, ids[1:])]
        while True:
            best = None
            for i, x in enumerate(found):
                if x is not None and (best is None or x < best):
                    best, at = x, i
            if best is None:
                return ids
            new = best[1]
            ids[at: at + 2] = [new]
            del found[at]
            if at < len(found):
                found[at] = ranks.get((new << 32) | ids[at + 1])
            if at:
                found[at - 1] = ranks.get((ids[at - 1] << 32) | new)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of candidate merges, for long sequences."""
        ranks, n = self.ranks, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            key = (ids[i] << 32) | ids[i + 1]
            if key in ranks:
                queue.append((ranks[key][0], i, key))
        heapify(queue)
        while queue:
            _, i, key = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or (ids[i] << 32) | ids[j] != key:
                continue
            ids[i], ids[j] = ranks[key][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    key = (ids[a] << 32) | ids[b]
                    if key in ranks:
                        heappush(queue, (ranks[key][0], a, key))
        return [x for x in ids if x >= 0]

    def word_ids(self, word: str) -> Iterator[int]:
        """Tokens of one word, emitted once stable. The buffer holds a few lookaheads of symbols."""
        data = word.encode("utf-8")
        room = 4 * self.lookahead + 64
        at, sizes = 0, None
        while len(data) - at > room:
            tokens = self.merge([self.inner[b] for b in data[at: at + room]])
            sizes = sizes or self._sizes()
            end = room - self.lookahead
            done = 0
            for token in tokens:
                if done + sizes[token] > end:
                    break
                done += sizes[token]
                yield token
            at += done
        rest = [self.inner[b] for b in data[at:]]
        rest[-1] = self.last[data[-1]]
        yield from self.merge(rest)

    def _sizes(self) -> list[int]:
        return [len(x.decode().removesuffix(self.suffix)) for x in self.names]

    def piece_ids(self, piece: str) -> array:
        """Tokens of a stretch without white space: special tokens as they are, the rest
        normalized, lower-cased character by character and cut into words."""
        ids = array("I")
        for part in self.marks.split(piece) if self.marks else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for found in self.words.finditer(text if text.isascii() else UNASSIGNED.sub(BLANK, text)):
                    ids.extend(self.word_ids(text[found.start(): found.end()]))
        return ids

    def _piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            known = self.piece_ids(piece).tobytes()
            if len(piece) <= CACHE_CHARS:
                if len(self.pieces) >= CACHE_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = known
        return known

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text as little-endian unsigned 32-bit integers, one stretch of text at a time."""
        at = 0
        while at < len(text):
            end = at + STRETCH
            if end < len(text):
                cut = WHITE.search(text, end)
                end = cut.start() if cut else len(text)
            part = text[at:end]
            pieces = WHITE.split(part) if CONTROLS.search(part) else part.split()
            get = self.pieces.get
            yield b"".join([get(x) or self._piece(x) for x in pieces if x])
            at = end

    def decoder(self) -> Decoder:
        return Decoder(self.names)


class Decoder:
    """Turns ids back into the text of their tokens, joined by spaces, as they arrive.

    The state is whether a token has come before; the output is UTF-8.
    """

    def __init__(self, names: list[bytes]):
        self.names, self.begun = names, False

    def feed(self, ids: Iterable[int]) -> bytes:
        text = b" ".join(map(self.names.__getitem__, ids))
        if self.begun and text:
            text = b" " + text
        self.begun = self.begun or bool(text)
        return text


class TextRestorer:
    """Turns ids back into readable text as they arrive: the byte letters become bytes, word ends
    become spaces, and bytes of a character that is not complete yet wait for the next ids."""

    def __init__(self, bpe: WordBpe):
        import codecs

        value = {x: b for b, x in enumerate(byte_letters())}
        self.table = []
        special = set(bpe.special.values())
        for i, name in enumerate(bpe.names):
            text = name.decode()
            end = bool(bpe.suffix) and text.endswith(bpe.suffix)
            body = text.removesuffix(bpe.suffix) if end else text
            self.table.append(name if i in special else bytes(value[x] for x in body) + b" " * end)
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.state.decode(b"".join(map(self.table.__getitem__, ids)), final)


def load(path: str) -> WordBpe:
    """The tokenizer at this path, loaded once per worker process."""
    return worker_state(f"word-bpe:{path}", lambda: WordBpe(path))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of every whole text; a null text has none. Repeated
    rows stay, other columns are not read, an empty table gives an empty result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            ids = [array("I", b"".join(bpe.encode(x.as_py() or ""))) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every whole text and return (doc_id, n_tokens, ids_sha256,
    decoded_sha256), so that a corpus encoding can be compared without moving its ids. Both hashes
    follow the stream. A null text counts as empty; rows come out as often as they came in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for x in batch.column("text"):
                n, a, b, decoder = 0, hashlib.sha256(), hashlib.sha256(), bpe.decoder()
                for part in bpe.encode(x.as_py() or ""):
                    a.update(part)
                    b.update(decoder.feed(memoryview(part).cast("I")))
                    n += len(part) // 4
                counts.append(n)
                encoded.append(a.hexdigest())
                decoded.append(b.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
