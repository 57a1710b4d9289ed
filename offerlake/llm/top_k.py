"""Exact top-k search by inner product with vector-approximation files.

Every vector is stored a second time as cells: one byte a component, in blocks that know the edges of
their cells. The scan reads only these. A cell bounds its component from both sides, so each query gets
a lowest and a highest possible score for every vector, and a vector stays a candidate only while its
highest score reaches the k-th best of the lowest ones. Exact vectors are fetched for candidates alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.support import stored

SCALE = 64
#: Cells per component, vectors in a block, and queries in a block.
CELLS, BLOCK, QUERIES = 256, 4096, 512
#: Share of a score's largest possible size that rounding may cost a bound.
ROUNDING = 2.0**-48
LONG = np.iinfo(np.int64)


def usable(column: str = "embedding") -> F.Column:
    """Whether a vector has components, none of them null or not finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & (F.size(column) > 0) & ~bad


def blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """Pack vectors of one length into rows (dims, block, ids, values) of `count` blocks."""
    # The block is drawn from vec_id alone, so a frequent vector spreads.
    cut = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    packed = cut.groupBy("dims", name).agg(F.collect_list(F.struct("vec_id", "x")).alias("rows"))
    return packed.select("dims", name, F.col("rows.vec_id").alias("ids"), F.flatten("rows.x").alias("x"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the vectors of each block by their cells and the cells' edges."""
    for batch in batches:
        for i in range(batch.num_rows):
            x = batch.column("x")[i].values.to_numpy().reshape(-1, batch.column("dims")[i].as_py())
            low = x.min(axis=0)
            width = np.maximum((x.max(axis=0) - low) / CELLS, np.finfo(np.float64).tiny)
            cells = np.clip((x - low) // width, 0, CELLS - 1).astype(np.uint8)
            row = batch.slice(i, 1)
            yield pa.RecordBatch.from_arrays(
                [row.column("dims"), row.column("block"), row.column("ids"), pa.array([cells.tobytes()]), pa.array([low]), pa.array([width])],
                ["dims", "block", "ids", "cells", "low", "width"],
            )


def bounds(query: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each query (rows) with each vector (columns), cut like the
    scores themselves to the range of a long. Sums too large for a double bound nothing."""
    with np.errstate(over="ignore", invalid="ignore"):
        least = query @ (low + cells * width).T
        slack = ROUNDING * (np.abs(query) @ (np.abs(low) + CELLS * width))
        lowest = least + (np.minimum(query, 0) @ width - slack)[:, None]
        highest = least + (np.maximum(query, 0) @ width + slack)[:, None]
    end = 2.0**63
    return np.clip(np.nan_to_num(lowest, nan=-end), -end, end), np.clip(np.nan_to_num(highest, nan=end), -end, end)


def _candidates(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda c: batch.column(c)[i].values.to_numpy()
                dims, ids, query_ids = batch.column("dims")[i].as_py(), get("ids"), get("query_ids")
                cells = np.frombuffer(batch.column("cells")[i].as_py(), np.uint8).reshape(-1, dims)
                least, most = bounds(get("query").reshape(-1, dims), cells, get("low"), get("width"))
                own = query_ids[:, None] == ids
                least[own], most[own] = -np.inf, -np.inf
                kth = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(least), -np.inf)
                q, v = np.nonzero((most >= kth[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[v]), pa.array(least[q, v]), pa.array(most[q, v])],
                    ["query_id", "vec_id", "least", "most"],
                )
    return run


def exact_score(a: np.ndarray, b: np.ndarray) -> int:
    """Inner product of whole numbers held as doubles; beyond the range of a long, its nearest end."""
    largest = np.abs(a).max() * np.abs(b).max() * len(a) if max(np.abs(a).max(), np.abs(b).max()) < 2.0**62 else np.inf
    if largest < 2.0**62:
        return int(a.astype(np.int64) @ b.astype(np.int64))
    return min(max(sum(int(x) * int(y) for x, y in zip(a.tolist(), b.tolist())), LONG.min), LONG.max)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("query"), batch.column("x"))
        scores = [exact_score(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("query_id"), batch.column("vec_id"), pa.array(scores, pa.int64())], ["query_id", "vec_id", "score"]
        )


def top_k(embeddings: DataFrame, queries: F.Column, k: int = 20) -> DataFrame:
    """For each row that `queries` selects, the k other rows with the highest scores.

    Each component x becomes floor(64 * x); the score is the inner product of these integers.
    Returns query_id, rank (from 1), vec_id, score; equal scores rank by vec_id. Vectors that are
    null, empty or hold null or non-finite components take no part, and only vectors of equal length
    meet. A query with fewer than k others gets them all. Equal rows count once, and rows of one vec_id
    are no partners of each other; different vectors of one vec_id each count.
    """
    whole = F.transform("embedding", lambda v: F.rint(v.cast("double") * SCALE - F.pmod(v.cast("double") * SCALE, F.lit(1.0))))
    vectors = stored(
        embeddings.where(usable()).select(
            F.col("vec_id").cast("long"), F.size("embedding").alias("dims"), whole.alias("x"), queries.alias("asks")
        ).distinct(),
        "top-k-vectors",
    )
    rows, asks = vectors.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_asked = -(-rows // BLOCK) or 1, -(-asks // QUERIES) or 1
    asked = vectors.where("asks").select("vec_id", "dims", "x")
    files = stored(
        blocks(vectors, n_blocks, "block").mapInArrow(
            _cells, "dims int, block int, ids array<long>, cells binary, low array<double>, width array<double>"
        ),
        "top-k-cells",
    )
    # Each block of the stated queries meets each block of cells once; every pair has a key of its own.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = blocks(asked, n_asked, "asked").select("dims", "asked", F.col("ids").alias("query_ids"), F.col("x").alias("query"))
    met = packed.withColumn("block", every(n_blocks)).join(files.withColumn("asked", every(n_asked)), ["dims", "block", "asked"])
    near = stored(met.mapInArrow(_candidates(k), "query_id long, vec_id long, least double, most double"), "top-k-candidates")
    falling = Window.partitionBy("query_id").orderBy(F.desc("least"))
    kth = near.withColumn("_row", F.row_number().over(falling)).where(F.col("_row") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("least")).otherwise(float("-inf")).alias("kth")
    )
    left = near.join(kth, "query_id").where("most >= kth").select("query_id", "vec_id").distinct()
    pairs = left.join(vectors.select("vec_id", "dims", "x"), "vec_id").join(
        asked.select(F.col("vec_id").alias("query_id"), "dims", F.col("x").alias("query")), ["query_id", "dims"]
    )
    found = pairs.select("query_id", "vec_id", "query", "x").mapInArrow(_scores, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
