"""Prepare a corpus for training: filter, remove copies, mix and encode `documents`.

Each stage takes (spark, docs, folder), works on everything the stage before it kept, and returns
a table that is written and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import mixing, queries, repeated_text, simhash, toxicity, word_bpe
from offerlake.llm.support import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.remove_toxic(docs, queries.toxicity_network(docs, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-copies one document stays."""
    return simhash.keep_one_of_each(docs, shingle_words=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Long passages stay only where they start first."""
    return repeated_text.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are taken as often as their source's weight asks for, and dealt to shards."""
    return mixing.plan_mixture(docs).rows(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, ready for training."""
    encoded = word_bpe.encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
