"""Documents built for the corpus tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, shard int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def made_docs():
    """Rows made up for the tests: copies, near-copies, shared passages, odd and empty texts, a null
    source, a repeated row, and columns whose names the jobs use themselves."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(5, 120)) for _ in range(60)]
    base, passage = words(rng, 200), words(rng, 60)
    texts += [base] * 5 + [base + " tail" + str(i) for i in range(4)] + [base.replace(" ba", " xx", 1)]
    texts += [f"{words(rng, 20)} {passage} {words(rng, 20)}" for _ in range(6)]
    texts += [None, "", "", "   \n", "...", "é" * 150 + " x " + "é" * 150, "日本語 テキスト " * 30, "a" * 400, "ab" * 300]
    texts += [words(rng, 4000)]
    rows = [
        (7 * i % 1009, x, ("en", "de", "fr", None)[i % 4], (None, "s1", "s2", "é", "s1")[i % 5], None, "k", i)
        for i, x in enumerate(texts)
    ]
    return rows + [rows[3]]


@pytest.fixture(scope="session")
def docs(spark, made_docs):
    return spark.createDataFrame(made_docs, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    import os

    return os.environ["TOKENIZER_DIR"]
