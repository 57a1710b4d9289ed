"""Removal of repeated passages against a plain scan of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from offerlake.llm import repeated_text


def plain_digests(rows) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = data[i: i + 100]
            if piece in seen:
                gone[i: i + 100] = b"\x01" * 100
            seen.add(piece)
        kept = bytes(b for b, x in zip(data, gone) if not x)
        spans = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(frame) -> dict[int, tuple]:
    return {r[0]: tuple(r[1:]) for r in repeated_text.repeat_digests(frame).collect()}


@pytest.mark.parametrize("many", [repeated_text.MANY, 2])
def test_removed_bytes_equal_plain_scan(docs, made_docs, many, monkeypatch):
    monkeypatch.setattr(repeated_text.find_repeats, "__defaults__", (many,))
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", 4000)
    rows = made_docs[:-1]
    assert found(docs.dropDuplicates(["doc_id"]).repartition(3)) == plain_digests(rows)


def test_on_the_shared_documents(spark, sf_small):
    frame = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = frame.select("doc_id", "text").collect()
    assert found(frame.repartition(4, F.col("doc_id"))) == plain_digests(rows)


def test_long_documents_are_read_in_pieces(spark, monkeypatch):
    """Made-up text with far repeats, and pieces much shorter than the text."""
    monkeypatch.setattr(repeated_text, "CHUNK", 3000)
    monkeypatch.setattr(repeated_text, "POSITION_BITS", repeated_text.np.uint64(13))
    rng = random.Random(6)
    text = "".join(rng.choices("abcd ", k=30_000))
    rows = [(1, text[:9000] + text[4000:9000] + text[9000:]), (2, text[20_000:29_000]), (5, "a" * 20_000)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain_digests(rows)


def test_empty_table(no_docs):
    assert found(no_docs) == {}


def test_rows_without_an_id_come_out_whole(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=400))
    rows = found(spark.createDataFrame([(None, text), (4, text), (9, text)], "doc_id long, text string"))
    assert {k: v[1] for k, v in rows.items()} == {None: 0, 4: 0, 9: 400}
