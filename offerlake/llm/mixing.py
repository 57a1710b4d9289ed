"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents fall into blocks by a hash. A plan over the blocks (never over documents)
fixes how often each block is drawn, so that the words taken from a source meet its target. A tree
then splits the draws among the output shards: at every node the number of draws of each source
that go left is one draw from a multivariate hypergeometric distribution, so every shard gets its
exact size and, in expectation, the same mix. A shard takes the next draws of each source's permuted
blocks, so no draw is used twice, and shuffles its documents locally.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import stored

#: Blocks of a source: the plan has at most this many rows for each source.
BLOCKS = 1024
#: Java's regular expression for a word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


NO_SOURCES = pd.DataFrame({"key": pd.Series(dtype=object)})


@dataclass(frozen=True)
class MixSettings:
    weights: tuple[float, ...] = (5.0, 2.0, 1.0)  # repeated over the sources in code-point order
    share: float = 1.5  # words to take, as a multiple of all words
    repeats: int = 2  # how often a source, and so a document, may be taken at most
    shards: int = 16
    seed: int = 11


def targets(sizes: np.ndarray, settings: MixSettings) -> np.ndarray:
    """Words to take from each source: the total in proportion to the weights, no source above its
    limit, what is over shared again by weight among the others."""
    weights = np.resize(np.array(settings.weights, float), len(sizes))
    limits = sizes * float(settings.repeats)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(settings.share * sizes.sum(), limits.sum())
    while free.any():
        part = left * weights / weights[free].sum()
        over = free & (part > limits)
        if not over.any():
            out[free] = part[free]
            break
        out[over] = limits[over]
        left -= limits[over].sum()
        free &= ~over
    return out


def split_draws(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many draws of each source go to each shard (shards x sources)."""
    if shards == 1:
        return draws[None, :]
    left = shards // 2
    size = int(draws.sum()) * left // shards
    first = rng.multivariate_hypergeometric(draws, size, method="marginals") if draws.sum() else draws
    return np.vstack((split_draws(first, left, rng), split_draws(draws - first, shards - left, rng)))


def _plan_source(settings: MixSettings):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Draws of one source's blocks: whole passes first, then blocks of one more pass in random
        order, as long as they fit what is left of the target."""
        rows = rows.sort_values("block")
        rng = np.random.default_rng([settings.seed, zlib.crc32(rows["key"].iloc[0].encode())])
        order = rng.permutation(len(rows))
        block, words = rows["block"].to_numpy()[order], rows["words"].to_numpy()[order]
        target, total = float(rows["target"].iloc[0]), int(words.sum())
        passes = min(int(target // total), settings.repeats) if total else 1
        left = target - passes * total
        once_more = np.zeros(len(rows), bool)
        if passes < settings.repeats:
            for i, n in enumerate(words.tolist()):
                if n <= left:
                    once_more[i], left = True, left - n
            if not once_more.all():
                spare = np.flatnonzero(~once_more & (words > 0))
                if len(spare) and words[spare].min() < 2 * left:
                    once_more[spare[words[spare].argmin()]] = True
        drawn = np.concatenate([block] * passes + [block[once_more]])
        return pd.DataFrame({"key": rows["key"].iloc[0], "block": drawn, "draw": np.arange(len(drawn))})
    return run


def _plan_targets(settings: MixSettings):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([NO_SOURCES, *batches])
        at = sorted(range(len(rows)), key=lambda i: (rows["key"].iloc[i][0] == "-", rows["key"].iloc[i].encode()))
        rows = rows.iloc[at]
        if len(rows):
            yield rows.assign(target=targets(rows["source_size"].to_numpy(), settings))
    return run


def _plan_shards(settings: MixSettings):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([NO_SOURCES, *batches]).sort_values("key")
        split = split_draws(rows.get("draws", rows["key"]).to_numpy(np.int64), settings.shards, np.random.default_rng(settings.seed))
        ends = np.cumsum(split, axis=0)
        for shard in range(settings.shards if len(rows) else 0):
            yield pd.DataFrame({
                "key": rows["key"], "shard": np.int32(shard), "first": ends[shard] - split[shard], "end": ends[shard],
            })
    return run


@dataclass(frozen=True)
class Mixture:
    """docs: the documents with key and block; sources: key, source_size, target; draws: key,
    block, draw and the shard that takes it."""

    docs: DataFrame
    sources: DataFrame
    draws: DataFrame

    def taken(self) -> DataFrame:
        """Per document row: doc_id, size, source_size, target of its source, the words taken from
        it, repeats counted, and how many of them each shard got (only shards that drew it)."""
        by_shard = self.draws.groupBy("key", "block", "shard").agg(F.count("*").alias("times"))
        times = by_shard.groupBy("key", "block").agg(
            F.sum("times").alias("times"), F.array_sort(F.collect_list(F.struct("shard", "times"))).alias("dealt")
        )
        words = F.transform("dealt", lambda d: F.struct(d["shard"].alias("shard"), (d["times"] * F.col("size")).alias("words")))
        return (
            self.docs.select("doc_id", "key", "block", "size").join(self.sources, "key")
            .join(times, ["key", "block"], "left")
            .select(
                "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"),
                F.coalesce(words, F.array().cast("array<struct<shard:int,words:bigint>>")).alias("taken_by_shard"),
            )
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """The mixture itself: the rows of `docs`, as often as they are drawn."""
        return self.sharded_rows(docs).select("row.*")

    def sharded_rows(self, docs: DataFrame) -> DataFrame:
        """The mixture with its shards: (shard, row), where row holds the columns of `docs`, shuffled
        within each shard."""
        whole = docs.select("doc_id", "source", F.struct("*").alias("row"))
        drawn = self.draws.groupBy("key", "block").agg(F.collect_list(F.struct("shard", "draw")).alias("draws"))
        mixed = (
            placed_blocks(whole).join(drawn, ["key", "block"]).select("doc_id", "row", F.inline("draws"))
            .withColumn("order", F.xxhash64("doc_id", "draw"))
        )
        dealt = mixed.repartition("shard", F.pmod("order", F.lit(64))).sortWithinPartitions("shard", "order")
        return dealt.select("shard", "row")


def placed_blocks(docs: DataFrame) -> DataFrame:
    """Add the source as a key that is never null ('-' for null), and the document's block."""
    key = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-"))
    return docs.withColumn("key", key).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int"))


def plan_mixture(docs: DataFrame, settings: MixSettings = MixSettings()) -> Mixture:
    """Plan the mixture of a documents table (doc_id, text, source).

    A document's size is its number of words; a null text has none. A null source is a source of
    its own, after all others. Repeated rows are documents of their own. Sources without words get
    the target 0. An empty table gives empty results. The same input gives the same mixture.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = placed_blocks(docs.select(F.col("doc_id").cast("long"), F.col("source"), "text"))
    sized = stored(sized.select("doc_id", "key", "block", size.alias("size")), "mixing-sizes")
    blocks = stored(sized.groupBy("key", "block").agg(F.sum("size").alias("words")), "mixing-blocks")
    totals = blocks.groupBy("key").agg(F.sum("words").alias("source_size"))
    # One row per source: small enough for one task at any number of documents.
    sources = totals.coalesce(1).mapInPandas(_plan_targets(settings), "key string, source_size long, target double")
    sources = stored(sources, "mixing-targets")
    draws = stored(
        blocks.join(sources, "key").groupBy("key").applyInPandas(_plan_source(settings), "key string, block int, draw long"),
        "mixing-draws",
    )
    spans = draws.groupBy("key").agg(F.count("*").alias("draws")).coalesce(1).mapInPandas(
        _plan_shards(settings), "key string, shard int, first long, end long"
    )
    dealt = draws.join(spans, "key").where("draw >= first and draw < end").select("key", "block", "draw", "shard")
    return Mixture(sized, sources, stored(dealt, "mixing-dealt"))
