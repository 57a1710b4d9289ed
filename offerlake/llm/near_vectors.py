"""Near-duplicate vectors by spherical-cap filters with structured random product codes.

A filter is a random direction; a vector passes it if their inner product exceeds a threshold. Near
vectors pass many of the same filters, far ones hardly any. The directions are a product code: each
joins one codeword for the first half of the components with one for the second half, so 512
codewords give 65,536 filters, and a vector's filters are listed from its codeword scores alone.
Vectors that share a filter meet there and their cosine is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.components import connected_components
from offerlake.llm.simhash import spanning_links
from offerlake.llm.support import stored
from offerlake.llm.top_k import usable

#: Vectors of one filter compared in one piece; larger ones are compared tile by tile.
TILE = 1024
#: Pairs whose shared filters are looked up at once.
PAIRS = 20_000


@dataclass(frozen=True)
class CapFilters:
    """codewords: per half of the components; caps: filters that each vector passes. A vector's
    threshold is the height at which that many of the 65,536 directions exceed it, so vectors that
    lie between the codewords pass as many filters as others."""

    codewords: int = 256
    caps: int = 24
    seed: int = 5

    def codes(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Codewords of both halves, turned by a random rotation so that both halves matter."""
        rng = np.random.default_rng([self.seed, dims])
        turn = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        words = rng.normal(size=(2, self.codewords, dims))
        half = (dims + 1) // 2
        return turn[:, :half] @ words[0, :, :half].T, turn[:, half:] @ words[1, :, half:].T

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """The filters each vector passes, ascending. A direction's score is the sum of its two
        codeword scores, so only a half's best codewords can be part of them."""
        count = min(self.caps, self.codewords)
        best, scores = [], []
        for code in self.codes(unit.shape[1]):
            score = unit @ code
            top = np.argsort(-score, axis=1, kind="stable")[:, :count]
            best.append(top)
            scores.append(np.take_along_axis(score, top, axis=1))
        total = (scores[0][:, :, None] + scores[1][:, None, :]).reshape(len(unit), -1)
        top = np.argpartition(-total, count - 1, axis=1)[:, :count]
        first, second = np.divmod(top, count)
        pair = np.take_along_axis(best[0], first, axis=1) * self.codewords + np.take_along_axis(best[1], second, axis=1)
        return np.sort(pair, axis=1)


def _list_filters(filters: CapFilters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes = np.array([len(x) for x in part.column("x")])
                found: list = [None] * len(sizes)
                for dims in np.unique(sizes):
                    rows = np.flatnonzero(sizes == dims)
                    x = np.array([part.column("x")[i].as_py() for i in rows], np.float64)
                    for i, passed in zip(rows, filters.passed(_unit(x)).astype(np.int32)):
                        found[i] = passed
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.list_(pa.int32()))], [*part.schema.names, "filters"]
                )
    return run


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very small and large vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def first_shared(lists: np.ndarray, i: np.ndarray, j: np.ndarray, current: int) -> np.ndarray:
    """Whether `current` is the smallest filter that rows i and j share. Lists are padded with -1."""
    out = np.empty(len(i), bool)
    early = np.where(lists < current, lists, -1)
    for at in range(0, len(i), PAIRS):
        a, b = early[i[at: at + PAIRS]], early[j[at: at + PAIRS]]
        out[at: at + PAIRS] = ~((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2))
    return out


def _verify(cosine: float):
    names = ["a", "b", "n"]

    def compare(batch: pa.RecordBatch, low: int, high: int, out: list) -> None:
        part = batch.slice(low, high - low)
        x = np.array(part.column("x").to_pylist(), np.float64)
        unit = _unit(x)
        near = np.triu(unit @ unit.T >= cosine, 1)
        first, second, tile = (part.column(c).to_numpy() for c in ("low", "high", "tile"))
        if first[0] != second[0]:
            near &= tile[:, None] != tile[None, :]
        i, j = np.nonzero(near)
        if not len(i):
            return
        filters = part.column("filters").to_pylist()
        lists = np.full((len(filters), max(map(len, filters))), -1)
        for k, own in enumerate(filters):
            lists[k, : len(own)] = own
        new = first_shared(lists, i, j, part.column("filter")[0].as_py())
        i, j = i[new], j[new]
        if not len(i):
            return
        ids, members = part.column("vec_id").to_numpy(), part.column("members").to_numpy()
        links = np.bincount(i, members[j], len(ids)) + np.bincount(j, members[i], len(ids))
        rows = np.flatnonzero(links)
        out.append((ids[rows], np.full(len(rows), -1), links[rows].astype(np.int64)))
        a, b = ids[i], ids[j]
        if len(a) > len(ids):
            a, b = spanning_links(a, b)
        out.append((a, b, np.zeros(len(a), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if rest is not None:
                table = pa.Table.from_batches([rest, batch]).combine_chunks()
                batch = table.to_batches()[0]
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "dims", "filter", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            edges = np.concatenate(([0], cuts))
            out: list = []
            for k in np.flatnonzero(np.diff(edges) > 1):
                compare(batch, int(edges[k]), int(edges[k + 1]), out)
            rest = batch.slice(int(edges[-1]))  # its group may go on in the next batch
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)
        if rest is not None and rest.num_rows > 1:
            out = []
            compare(rest, 0, rest.num_rows, out)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)
    return run


def near_vectors(
    embeddings: DataFrame, cosine: float = 0.93, filters: CapFilters = CapFilters(), tile: int = TILE
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`, and group them.

    Takes vec_id, embedding, label; returns for every row vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (whether that is its own). A row
    whose label is null, or whose vector is null, empty, zero or has a null or non-finite component,
    links with nothing. Equal vectors are compared once. Repeated rows link with each other. An
    empty table gives an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("x"))
    fit = rows.where(F.col("label").isNotNull() & usable("x") & F.exists("x", lambda v: v != 0))
    classes = fit.groupBy("label", "x").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("members"))
    kind = dict(embeddings.dtypes)["embedding"]
    listed = stored(
        classes.select("vec_id", "label", "members", "x").mapInArrow(
            _list_filters(filters), f"vec_id long, label long, members long, x {kind}, filters array<int>"
        ),
        "near-vectors-filters",
    )
    entries = listed.select("*", F.size("x").alias("dims"), F.explode("filters").alias("filter"))
    large = (
        entries.groupBy("label", "dims", "filter").count().where(F.col("count") > tile)
        .select("label", "dims", "filter", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    )
    tiled = (
        entries.join(large, ["label", "dims", "filter"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    )
    key = ["label", "dims", "filter", "low", "high"]
    met = tiled.select(*key, "tile", "vec_id", "members", "x", "filters").repartition(*key).sortWithinPartitions(*key)
    found = stored(met.mapInArrow(_verify(cosine), "a long, b long, n long"), "near-vectors-links")
    counts = found.where("b = -1").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n = 0").select("a", "b"))
    named = (
        listed.select("vec_id", "label", "x", "members")
        .join(counts.withColumnRenamed("a", "vec_id"), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label", "x", (F.coalesce("n", F.lit(0)) + F.col("members") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return rows.join(named, ["label", "x"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
