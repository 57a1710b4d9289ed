"""Token encodings against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm import token_files, word_bpe

ODD = [
    "", "  ", "a\x1cb c\x1d d", "It's <|endoftext|> x<|startoftext|>y", "ΑΣ ΣΑΣ İstanbul", "a" * 5000, "thethethe" * 900 + " x",
    "日本語のテキスト" * 300, "  two  spaces \n\n lines \t", "!!!'s ...'ll", "x\n", "\nx y", "é é ́a", "😀😀 👩‍👩‍👧 ½ ²",
]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def test_transducer_equals_library(word_file):
    bpe, library = word_bpe.load(word_file), Tokenizer.from_file(word_file)
    rng = random.Random(2)
    long_words = ["".join(rng.choices("abcdehinort'", k=9000)) for _ in range(5)]
    for text in ODD + long_words:
        ids = np.frombuffer(b"".join(bpe.encode(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        decoder = bpe.decoder()
        parts = [decoder.feed(ids[i: i + 3]) for i in range(0, len(ids), 3)]
        assert b"".join(parts).decode() == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t\x1f\x85　ab'sé,.Σ9<|>") | st.characters(codec="utf-8"), max_size=80))
def test_both_encoders_on_generated_text(text):
    import os

    for name, encode in (
        ("word_bpe_49k.json", lambda p: b"".join(word_bpe.load(p).encode(text))),
        ("byte_bpe_50k.json", lambda p: next(token_files._piece_encoder(p).encode([text]))),
    ):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = token_files.worker_state(f"test:{name}", lambda: Tokenizer.from_file(path))
        assert np.frombuffer(encode(path), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_each_new_word_is_encoded_once(byte_file):
    """The tokenizer gets a new word once, whatever marks follow it, and many words at a time."""
    encoder, library, given = token_files.PieceEncoder(byte_file), Tokenizer.from_file(byte_file), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    words = [f"{a}{b}{c}öra" for a in "bdfgklmnpr" for b in "aeiouy" for c in "bdfgklmnpr"]  # made up for the test
    texts = ["x " + " ".join(x + mark for x in words) for mark in ("", ",", ".", "?!", "\ny")] + ["x  y, z. \n\n a, b"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(given) < 30 and sum(x.count("baböra") for x in given) == 1


def test_letters_of_later_unicode_versions(word_file):
    """Words are cut as the tokenizer cuts them, also beside characters it doesn't know yet."""
    bpe, library = word_bpe.load(word_file), Tokenizer.from_file(word_file)
    for text in (":\U00018dcb", "a\u088fb", "x\U00011de3.", "\ua7cfé"):
        ids = np.frombuffer(b"".join(bpe.encode(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_readable_text_comes_back(word_file):
    bpe = word_bpe.load(word_file)
    ids = np.frombuffer(b"".join(bpe.encode("Grüße aus Köln 日本")), "<u4").tolist()
    restorer = word_bpe.TextRestorer(bpe)
    assert "".join([restorer.feed([x]) for x in ids] + [restorer.feed([], True)]) == "grüße aus köln 日本 "


def test_encoding_digests(docs, made_docs, no_docs, word_file):
    library = Tokenizer.from_file(word_file)
    rows = {r.doc_id: r for r in word_bpe.encoding_digests(docs, word_file).collect()}
    for doc_id, text, *_ in made_docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_bpe.encoding_digests(no_docs, word_file).count() == 0
    assert {r.doc_id: len(r.ids) for r in word_bpe.encode_documents(docs, word_file).collect()} == {k: r.n_tokens for k, r in rows.items()}


@pytest.mark.parametrize("weights", [[5], [1, 1], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144], list(range(1, 40))])
def test_code_lengths_are_optimal(weights):
    """Without a binding limit the total equals that of plain Huffman merging."""
    import heapq

    lengths = token_files.code_lengths(np.array([0, *weights]))
    queue, total = sorted(weights), 0
    while len(queue) > 1:
        both = heapq.heappop(queue) + heapq.heappop(queue)
        total += both
        heapq.heappush(queue, both)
    assert (lengths[1:] * np.array(weights)).sum() == (total or weights[0]) and lengths[0] == 0


def test_limited_codes_round_trip():
    """Made-up counts that grow so fast that plain codes would be longer than the limit."""
    counts = (1.7 ** np.arange(40)).astype(np.int64)
    code = token_files.HuffmanCode(token_files.code_lengths(counts))
    assert code.lengths.max() == token_files.MAX_BITS and (2.0 ** -code.lengths.astype(float)).sum() <= 1
    rng = np.random.default_rng(4)
    docs = [rng.integers(0, 40, n) for n in (1, 128, 129, 5000, 3)]
    bits, blocks = token_files.pack(np.concatenate(docs), np.array(list(map(len, docs))), code)
    for ids, own, jumps in zip(docs, bits, blocks):
        starts = np.concatenate(([0], np.cumsum(jumps, dtype=np.int64)))
        counts = np.diff(np.append(np.arange(0, len(ids), token_files.BLOCK_IDS), len(ids)))
        assert (token_files.unpack(own + bytes(4), starts, counts, code.table()) == ids).all()


def test_token_files(spark, docs, made_docs, no_docs, byte_file, monkeypatch):
    monkeypatch.setattr(token_files, "PART_IDS", 3000)
    library = Tokenizer.from_file(byte_file)
    files = token_files.write_token_files(docs, byte_file)
    rows = sorted(token_files.token_file_index(spark, files).collect(), key=lambda r: (r.doc_id, r.start))
    at = 0
    for row, (doc_id, text, *_) in zip(rows, sorted(made_docs, key=lambda r: r[0]), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert sum(len(r.ids) for r in token_files.read_token_files(spark, files).collect()) == at
    none = token_files.write_token_files(no_docs, byte_file)
    assert token_files.token_file_index(spark, none).count() == 0
