"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, named by its depth and the smallest conversation that
starts with it. Figures of whole subtrees come from an Euler tour: every node has an arc that enters it
and one that leaves it, and each arc names the next. Ranking that list gives every arc the sum of all
weights from it to the end of the tour, so a subtree's sum is the difference between its two arcs.

The tour is ranked in two steps. Nodes lie sorted by name, where most arcs lead to a neighbour, so each
task first follows the tour inside its own block. The few places where the tour enters another block
are then ranked by doubling: every round lets each place skip as far as its successor already does.

No step gathers a group in one task: conversations, siblings and members of a node may hold any share
of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import stored, with_positions

#: Java's regular expression for a word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Nodes whose part of the tour one step follows in memory, and ids that are joined at once.
NODES_AT_ONCE, IDS_AT_ONCE = 200_000, 10_000
#: An arc: its node's name, and whether it leaves the node.
ARC = "struct<conv: bigint, depth: bigint, leaves: boolean>"
NODE = ["depth", "m1", "m2"]


def _along(mixes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the rows of each group in sorted batches whose first column names the group, and mix
    the last `mixes` columns along it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        group, count, mixed = None, 0, [np.int64(0)] * mixes
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            place = np.arange(len(keys))
            opens = np.append(keys[0] != group, keys[1:] != keys[:-1])
            start = np.maximum.accumulate(np.where(opens, place, -1))
            pos = np.where(start < 0, count + place, place - start)
            columns = list(batch.columns)
            for i in range(mixes):
                sums = np.append(np.int64(0), np.bitwise_xor.accumulate(batch.column(batch.num_columns - mixes + i).to_numpy()))
                own = sums[1:] ^ np.where(start < 0, mixed[i], sums[np.maximum(start, 0)])
                mixed[i] = own[-1]
                columns.append(pa.array(own))
            group, count = keys[-1], int(pos[-1]) + 1
            columns += [pa.array(pos), pa.array(np.full(len(keys), part, np.int32))]
            names = [*batch.schema.names, *(f"m{i + 1}" for i in range(mixes)), "pos", "part"]
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def in_order(df: DataFrame, order: list[str], mixes: tuple[str, ...] = ()) -> DataFrame:
    """Each row's place `pos` in its group, from 0, and the exclusive-or m1, m2, ... of the group's
    `mixes` up to it. The first column (long, not null) names the group.

    The table is cut into ranges of (group, order), so a large group spreads over several tasks. What
    lies before a range in its first group is added afterwards, from one row for each range.
    """
    spark, key = df.sparkSession, df.columns[0]
    df = df.select(*(c for c in df.columns if c not in mixes), *mixes)
    found = [f"m{i + 1}" for i in range(len(mixes))]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *(f"{m} long" for m in found), "pos long, part int"])
    ranges = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    rows = stored(ranges.mapInArrow(_along(len(mixes)), schema), "ordered-rows")
    last = F.max_by(F.struct(F.col(key).alias("key"), "pos", *found), F.struct(key, "pos"))
    before, carried = None, []
    for part, first, end in sorted(rows.groupBy("part").agg(F.min(key), last).collect()):
        figures = [end.pos + 1, *end[2:]]
        if before and before[0] == first:
            carried.append((part, first, *before[1]))
            if end.key == first:
                figures = [figures[0] + before[1][0], *(a ^ b for a, b in zip(figures[1:], before[1][1:]))]
        before = end.key, figures
    names = ["part", key, "_pos", *(f"_{m}" for m in found)]
    more = spark.createDataFrame(carried, ", ".join(f"`{n}` {'int' if n == 'part' else 'long'}" for n in names))
    joined = rows.join(F.broadcast(more), ["part", key], "left")
    return joined.select(
        *(c for c in df.columns if c not in mixes), *mixes,
        *(F.col(m).bitwiseXOR(F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in found),
        (F.col("pos") + F.coalesce("_pos", F.lit(0))).alias("pos"),
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of consecutive rows of one node."""
    for batch in batches:
        for at in range(0, batch.num_rows, IDS_AT_ONCE):
            rows = zip(*(c.to_pylist() for c in batch.slice(at, IDS_AT_ONCE).columns))
            parts = [(*node, [r[3] for r in own]) for node, own in groupby(rows, key=lambda r: r[:3])]
            depth, m1, m2, ids = zip(*parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(depth), pa.array(m1), pa.array(m2), pa.array([x[0] for x in ids]), pa.array([",".join(map(str, x)) for x in ids])],
                [*NODE, "first", "ids"],
            )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, read piece by piece."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], [*NODE, "ends_sha256"])

    node, state, done = None, None, []
    for batch in batches:
        for *at, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == at:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = at, hashlib.sha256(ids.encode())
        if done:
            yield table(done)
            done = []
    if node:
        yield table([(*node, state.hexdigest())])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from rows (node, conv_id): a hash of the ids in ascending order."""
    order = [*NODE, "conv_id"]
    ids = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = ids.mapInArrow(_joined_ids, "depth long, m1 long, m2 long, first long, ids string")
    pieces = parts.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return pieces.mapInArrow(_hashed_ids, "depth long, m1 long, m2 long, ends_sha256 string")


def _follow(conv: np.ndarray, depth: np.ndarray, goal: list[np.ndarray], weights: np.ndarray):
    """Sums of the weights from each arc to the last one that the tour reaches inside the block, and
    that last arc. Arcs 2i and 2i + 1 enter and leave node i; `goal` names each arc's next."""
    to_conv, to_depth, to_leaves = goal
    row = np.searchsorted(conv, to_conv)
    row = np.minimum(row, len(conv) - 1)
    row = row + to_depth - depth[row]  # the nodes of one conversation lie at consecutive depths
    inside = (row >= 0) & (row < len(conv)) & (to_depth >= 0)
    row = np.where(inside, row, 0)
    inside &= (conv[row] == to_conv) & (depth[row] == to_depth)
    end = np.where(inside, 2 * row + to_leaves, np.arange(len(row)))
    sums = np.where(inside[:, None], weights, 0)
    while True:
        further = end[end]
        if np.array_equal(further, end):
            return sums + weights[end], end
        sums, end = sums + sums[end], further


def _rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the tour within blocks of sorted nodes; one row for each arc."""
    def ranked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(held)
        get = lambda name: block[name].to_numpy().astype(np.int64)
        pair = lambda a, b: np.column_stack((get(a), get(b))).ravel()
        conv, depth = get("conv_id"), get("depth")
        goal = [pair("in_conv", "out_conv"), pair("in_depth", "out_depth"), pair("in_leaves", "out_leaves")]
        weights = np.zeros((2 * len(conv), 2), np.int64)
        weights[::2] = np.column_stack((get("leaf"), get("saved")))
        sums, end = _follow(conv, depth, goal, weights)
        names = ["conv", "depth", "leaves"]
        arcs = pa.StructArray.from_arrays([pa.array(np.repeat(conv, 2)), pa.array(np.repeat(depth, 2)), pa.array(np.arange(len(end)) % 2 == 1)], names)
        ends_tour = goal[1][end] < 0
        then = pa.StructArray.from_arrays(
            [pa.array(goal[0][end]), pa.array(goal[1][end]), pa.array(goal[2][end] == 1)], names, mask=pa.array(ends_tour)
        )
        return pa.RecordBatch.from_arrays([arcs, then, pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["arc", "then", "leaf", "saved"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= NODES_AT_ONCE:
            yield ranked(held)
            held, rows = [], 0
    if rows:
        yield ranked(held)


def rank_tour(steps: DataFrame) -> DataFrame:
    """(arc, leaf, saved): the sums of both weights from every arc to the end of the tour.

    `steps` has a row for each node: conv_id, depth, the next arc after entering it (in_conv, in_depth,
    in_leaves) and after leaving it (out_...; depth -1 ends the tour), and the weights leaf and saved.
    """
    order = ["conv_id", "depth"]
    blocks = steps.repartitionByRange(*order).sortWithinPartitions(*order)
    arcs = stored(blocks.mapInArrow(_rank_blocks, f"arc {ARC}, then {ARC}, leaf long, saved long"), "tour-blocks")
    entered = arcs.where("then is not null").select(F.col("then").alias("arc")).distinct()
    places = stored(arcs.join(entered, "arc"), "tour-places")
    while places.where("then is not null").limit(1).count():
        skip = places.select(F.col("arc").alias("then"), F.col("then").alias("_then"), F.col("leaf").alias("_leaf"), F.col("saved").alias("_saved"))
        places = stored(_add(places.join(skip, "then", "left"), F.col("_then")), "tour-places")
    rest = places.select(F.col("arc").alias("then"), F.col("leaf").alias("_leaf"), F.col("saved").alias("_saved"))
    return _add(arcs.join(rest, "then", "left"), F.lit(None).cast(ARC)).drop("then")


def _add(joined: DataFrame, then: Column) -> DataFrame:
    more = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaf", "saved")]
    return joined.select("arc", then.alias("then"), *more)


def _nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node at which it ends."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"),
    )
    placed = in_order(said, ["turn", "said"]).select(
        "conv_id", "pos", "words", F.xxhash64("pos", "said").alias("x1"), F.xxhash64("said", "pos").alias("x2")
    ).withColumnRenamed("pos", "turn")
    prefixes = stored(in_order(placed, ["turn"], ("x1", "x2")).withColumn("depth", F.col("turn") + 1), "prefixes")
    above = [F.col(m).bitwiseXOR(F.col(x)) for m, x in (("m1", "x1"), ("m2", "x2"))]
    inner = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        F.first(above[0]).alias("p1"), F.first(above[1]).alias("p2"),
    )
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("m1"), zero.alias("m2"), "conv_id", "n_convs", zero.alias("words"),
        F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"),
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("_node"))
    ends = conversations.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(F.col(f"_node.{c}"), zero).alias(c) for c in NODE)
    )
    return stored(inner.unionByName(root), "trie-nodes"), ends


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (words that storing each shared
    turn of the subtree once saves) and ends_sha256 (a hash of the ids of members that end there).

    `turns` holds conv_id, turn, role and text; other columns are not read. A conversation's turns go by
    `turn`, null first; turns of equal number go by a hash of what was said. Null roles and texts count
    as empty; repeated rows count each; rows without conv_id are left out. `conversations` (conv_id)
    names all conversations where some have no turns: they end at the root. No conversations, no rows.
    """
    ids = turns if conversations is None else conversations
    ids = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    nodes, ends = _nodes(turns, ids)
    root = nodes.where("depth = 0").select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    names = nodes.select((F.col("depth") + 1).alias("depth"), F.col("m1").alias("p1"), F.col("m2").alias("p2"), F.col("conv_id").alias("parent"))
    below_root = nodes.where("depth = 1").join(F.broadcast(root), "depth")  # one row
    deeper = nodes.where("depth > 1").join(names.where("depth > 1"), ["depth", "p1", "p2"])
    children = stored(below_root.select("conv_id", "depth", "parent").unionByName(deeper.select("conv_id", "depth", "parent")), "trie-children")
    siblings = stored(with_positions(children, ["parent", "depth"], F.col("conv_id"), children.count(), "place"), "trie-siblings")
    below = siblings.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.max(F.when(F.col("place") == 0, F.col("conv_id"))).alias("child")
    )
    after = siblings.select("parent", "depth", (F.col("place") - 1).alias("place"), F.col("conv_id").alias("sibling"))
    beside = siblings.join(after, ["parent", "depth", "place"], "left").select("conv_id", "depth", "parent", "sibling")
    linked = stored(nodes.join(below, ["conv_id", "depth"], "left").join(beside, ["conv_id", "depth"], "left"), "trie-links")
    inner, next_one, depth = F.col("child").isNotNull(), F.col("sibling").isNotNull(), F.col("depth")
    steps = linked.select(
        "conv_id", "depth",
        F.coalesce("child", "conv_id").alias("in_conv"), F.when(inner, depth + 1).otherwise(depth).alias("in_depth"), (~inner).cast("int").alias("in_leaves"),
        F.coalesce("sibling", "parent", F.lit(0)).alias("out_conv"), F.when(next_one, depth).otherwise(depth - 1).alias("out_depth"), (~next_one).cast("int").alias("out_leaves"),
        (~inner).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    sign = F.when(F.col("arc.leaves"), -1).otherwise(1)
    sums = rank_tour(steps).groupBy(F.col("arc.conv").alias("conv_id"), F.col("arc.depth").alias("depth")).agg(
        F.sum(sign * F.col("leaf")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )
    nobody = F.lit(hashlib.sha256().hexdigest())
    return linked.join(sums, ["conv_id", "depth"]).join(_end_digests(ends), NODE, "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
