"""Near-copies by SimHash: 64-bit fingerprints of word shingles, compared exactly in tiles.

A fingerprint bit is set if it is set in over half of the shingles' hashes. Two fingerprints link
if they differ in few bits. Every pair that can link is compared: fingerprints are sorted into
cells by the population counts of three parts of their bits. Two fingerprints whose counts differ
by more than the radius in total differ in more bits than that, so only pairs of tiles from
nearby cells meet; those are compared with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.components import connected_components
from offerlake.llm.support import stored

#: Bit ranges of a fingerprint whose population counts place it in a cell.
PARTS = ((0, 22), (22, 43), (43, 64))
#: Fingerprints in one tile at most, on average.
TILE = 1024
HASH_SEED = 42
#: Shingles whose bits are unpacked at once.
SHINGLE_CHUNK = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit number. Words are runs of bytes other than ASCII
    white space, with A-Z lowered. Fewer words than a shingle form one shingle; none give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[span - 1:].tolist())]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLE_CHUNK):
        part = np.array(hashes[at: at + SHINGLE_CHUNK], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Rows (doc_id, fp) for every document row; a null text counts as having no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fp"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _cell(shifts: list[int] | None = None):
    """Cell code of column fp: five bits for each part's population count, raised by 4 so that a
    neighbour's code is reached by addition."""
    code = F.lit(0)
    for i, (low, high) in enumerate(PARTS):
        mask = ((1 << (high - low)) - 1) << low
        mask = mask - (1 << 64) if mask >= 1 << 63 else mask
        count = F.bit_count(F.col("fp").bitwiseAND(F.lit(mask))).cast("int")
        code = code + (count + 4) * F.lit(1 << (6 * i))
    return code


def neighbour_steps(radius: int) -> list[int]:
    """Code differences to half of the cells within the radius, the own cell (0) included."""
    steps = [x for x in product(range(-radius, radius + 1), repeat=len(PARTS)) if sum(map(abs, x)) <= radius]
    return [sum(d << (6 * i) for i, d in enumerate(x)) for x in steps if x >= (0,) * len(PARTS)]


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each value links to the smallest it reaches."""
    values, at = np.unique(np.concatenate((left, right)), return_inverse=True)
    i, j = at[: len(left)], at[len(left):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.nonzero(label != np.arange(len(values)))[0]
    return values[moved], values[label[moved]]


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            a_all, b_all = batch.column("a"), batch.column("b")
            a_flat, b_flat = (x.values.to_numpy(zero_copy_only=False) for x in (a_all, b_all))
            a_at, b_at = a_all.offsets.to_numpy(), b_all.offsets.to_numpy()
            own = batch.column("own").to_pylist()
            for k in range(batch.num_rows):
                a, b = a_flat[a_at[k]: a_at[k + 1]], b_flat[b_at[k]: b_at[k + 1]]
                near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
                if own[k]:
                    near = np.triu(near, 1)
                i, j = np.nonzero(near)
                if len(i):
                    x, y = a[i], b[j]
                    if len(i) > len(a) + len(b):
                        x, y = spanning_links(x, y)
                    found_a.append(x)
                    found_b.append(y)
            if found_a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"]
                )
    return run


def near_fingerprints(prints: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links (a, b) between different fingerprints of column fp that differ in at most `radius`
    bits: all of them, or within a dense tile enough to connect the same fingerprints."""
    if not 0 <= radius <= 4:
        raise ValueError("cells are spaced for a radius of at most 4 bits")
    cells = prints.withColumn("cell", _cell())
    tiles_of = cells.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(tile)).cast("int").alias("tiles"))
    tiles = (
        cells.join(tiles_of, "cell")
        .withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
        .groupBy("cell", "tile").agg(F.collect_list("fp").alias("b"))
    )
    tiles = stored(tiles, "simhash-tiles")
    steps = F.array(*[F.lit(x) for x in neighbour_steps(radius)])
    left = tiles.select(
        F.col("cell").alias("from"), F.col("tile").alias("i"), F.col("b").alias("a"), F.explode(steps).alias("step")
    ).withColumn("cell", F.col("from") + F.col("step"))
    met = left.join(tiles, "cell").where("step <> 0 or i <= tile")
    pairs = met.select("a", "b", ((F.col("step") == 0) & (F.col("i") == F.col("tile"))).alias("own"))
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fp, component_id) for every document row; component_id is the smallest doc_id
    in the group, the document's own if it has no near-copy. Texts without words share the
    fingerprint 0 and link like any others. Repeated rows come out as often as they came in; an
    empty table gives an empty result. Other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    first = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(near_fingerprints(first.select("fp"), radius))
    member = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    lowest = member.where("component is not null").groupBy("component").agg(F.min("first").alias("low"))
    named = member.join(lowest, "component", "left").select("fp", F.coalesce("low", "first").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without their near-copies: of each group the smallest doc_id stays."""
    copies = near_copies(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(copies, "simhash-copies"), "doc_id", "left_anti").select(*docs.columns)
