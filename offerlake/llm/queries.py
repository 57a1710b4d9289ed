"""The corpus jobs as queries: each takes a session and a folder of tables, applies one operator to
its whole table, and returns one row per document or vector that sums up the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import language, mixing, near_vectors, quality, repeated_text
from offerlake.llm import shards, simhash, source_audit, token_files, top_k, toxicity, word_bpe
from offerlake.llm.support import read_documents

#: Every fifth document by this hash is held out: models never learn from it.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def toxicity_network(docs: DataFrame, folder: str) -> toxicity.Network:
    """The network trained on the labelled documents that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.train_on(docs, labels.where(f"not ({HELD_OUT})"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a network trained on the labelled ones."""
    docs = read_documents(spark, folder)
    scores = toxicity.toxicity_scores(docs, toxicity_network(docs, folder))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label, with their groups."""
    return near_vectors.near_vectors(_embeddings(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources takes from each document."""
    return mixing.plan_mixture(read_documents(spark, folder)).taken()


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that also start earlier."""
    return repeated_text.repeat_digests(read_documents(spark, folder))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that name theirs."""
    docs = read_documents(spark, folder)
    found = language.identify_languages(docs, language.train_on(docs.where(f"not ({HELD_OUT})")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to."""
    found = simhash.near_copies(read_documents(spark, folder), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def encode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word tokenizer and decoded again, as digests."""
    return word_bpe.encoding_digests(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with equal row counts that keep equal texts together."""
    placed = shards.assign_shards(read_documents(spark, folder), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector."""
    return top_k.top_k(_embeddings(spark, folder), F.col("vec_id") % 20 == 0, 20)


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document written to files, and what the files hold when read back."""
    files = token_files.write_token_files(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_file_index(spark, files)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's terms are from those of the other sources and of its language."""
    return source_audit.audit_sources(read_documents(spark, folder))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from preferences between the labelled ones."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(f"not ({HELD_OUT})")
    scores = quality.quality_scores(docs, quality.train_on(docs, labels))
    predicted = (F.col("score") >= quality.CUT).cast("int").alias("predicted")
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", predicted)
