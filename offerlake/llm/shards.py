"""Balanced shards that keep equal texts together, by label propagation under quotas.

Documents with equal texts are linked. Every document starts in a shard drawn from its id, and in each
round the documents of a group move to the shard where most of them are. A shard admits only groups that
fit its quota, the largest first; a refused group asks the shard with its next most documents. Rounds end when
no shard admits anything more.

What remains is repaired from the number of groups of each size: groups go where there is room, and when one
fits nowhere although the shards together have the room, groups change places until one shard has it. Only a
group that still fits nowhere is cut, and each cut fills a shard, so fewer groups are cut than there are
shards. Groups larger than a shard are cut before the first round. Single documents fill the rest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.support import stored, with_positions

SHARDS = 16


def quotas(rows: int, shards: int) -> list[int]:
    """Documents in each shard: counts that differ by at most one."""
    return [rows // shards + (k < rows % shards) for k in range(shards)]


def _spread(groups: int, size: int, room: list[int]) -> list[int]:
    """How many of the groups each shard takes whole, in proportion to what fits there."""
    fits = [r // size for r in room]
    most = sum(fits)
    if groups >= most:
        return fits
    given = [n * groups // most for n in fits]
    emptiest = sorted(range(len(room)), key=lambda k: given[k] * size - room[k])
    for k in emptiest[: groups - sum(given)]:
        given[k] += 1
    return given


def _gather_room(size: int, room: list[int], held: list[Counter]) -> bool:
    """Exchange groups between shards until one has room for `size` rows; False if none gets it."""
    return any(_empty(to, size, room, held) for to in sorted(range(len(room)), key=lambda k: -room[k]))


def _empty(to: int, size: int, room: list[int], held: list[Counter]) -> bool:
    """Exchange groups of one shard for smaller ones, or for none, until it has room for `size` rows."""
    while room[to] < size:
        gain, best = 0, None
        for k, free in enumerate(room):
            if k == to or not free:
                continue
            own = [0, *sorted(s for s, n in held[k].items() if n)]
            for out in (s for s, n in held[to].items() if n):
                back = own[bisect_left(own, out - free)] if own[-1] >= out - free else out
                if out - back > gain:
                    gain, best = out - back, (k, out, back)
        if best is None:
            return False
        k, out, back = best
        times = min(held[to][out], room[k] // gain, -(-(size - room[to]) // gain))
        if back:
            times = min(times, held[k][back])
        for shard, less, more in ((to, out, back), (k, back, out)):
            held[shard][less] -= times
            held[shard][more] += times
            room[shard] += (less - more) * times
            held[shard].pop(0, None)  # "for none" is no group
    return True


class Plan:
    """Room left in each shard, the whole groups it holds by size, and the parts of cut groups."""

    def __init__(self, quota: list[int]) -> None:
        self.quota, self.room = quota, list(quota)
        self.held, self.cuts = [Counter() for _ in quota], defaultdict(list)

    def admit(self, shard: int, size: int, groups: int) -> int:
        """Take in as many of the groups as fit, and say how many."""
        taken = min(groups, self.room[shard] // size)
        self.held[shard][size] += taken
        self.room[shard] -= taken * size
        return taken

    def place(self, groups: dict[int, int]) -> None:
        """Find room for all groups, given as their number for each size."""
        for size in sorted(groups, reverse=True):
            given = _spread(groups[size], size, self.room)
            for k, n in enumerate(given):
                self.admit(k, size, n)
            for _ in range(groups[size] - sum(given)):
                if size <= max(self.quota) and _gather_room(size, self.room, self.held):
                    self.admit(self.room.index(max(self.room)), size, 1)
                else:
                    self._cut(size)

    def _cut(self, rest: int) -> None:
        size, room = rest, self.room
        while rest:
            k = min(range(len(room)), key=lambda k: (room[k] < rest, abs(room[k] - rest)))
            part = min(rest, room[k])
            self.cuts[size].append((part, k))
            room[k] -= part
            rest -= part


def _propagate(spread: DataFrame, plan: Plan, rows: int) -> DataFrame:
    """Move groups to the shards that hold most of their documents, as far as quotas allow. `spread` has
    link, members, shard and n, the group's documents in that shard. Returns link, members, shard."""
    spark, columns = spread.sparkSession, ["link", "members", "shard"]
    liking = Window.partitionBy("link").orderBy(F.desc("n"), "shard")
    waiting = stored(spread.withColumn("choice", F.row_number().over(liking)), "shard-labels")
    moved = [waiting.select(columns).limit(0)]
    for choice in range(1, len(plan.quota) + 1):
        asks = waiting.where(F.col("choice") == choice).select(columns)
        # One row per group size and shard: n sizes need n * n / 2 documents, so these are few.
        wanted = asks.groupBy("members", "shard").count().orderBy(F.desc("members"), "shard").collect()
        admitted = [(r["members"], r["shard"], plan.admit(r["shard"], r["members"], r["count"])) for r in wanted]
        if not any(n for *_, n in admitted):
            break
        places = spark.createDataFrame(admitted, "members long, shard int, admitted long")
        turns = with_positions(asks, ["members", "shard"], F.col("link"), rows, "turn")
        settled = turns.join(F.broadcast(places), ["members", "shard"]).where("turn < admitted")
        moved.append(stored(settled.select(columns), "shard-moves"))
        if sum(n for *_, n in admitted) == sum(r["count"] for r in wanted):
            break
        waiting = stored(waiting.join(moved[-1].select("link"), "link", "left_anti"), "shard-labels")
    return reduce(DataFrame.unionByName, moved)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document row in one of `shards` shards whose row counts differ by at most one,
    keeping equal texts together; fewer than `shards` groups of equal texts are cut.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (the row's
    place in its shard, from 0 without gaps). A null text has no bytes and is grouped with empty
    texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    read = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("link"),
    )
    read = stored(read, "shard-rows")
    rows = read.count()
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    spread = read.groupBy("link", start).agg(F.count(F.lit(1)).alias("n"))
    spread = stored(spread.withColumn("members", F.sum("n").over(Window.partitionBy("link"))), "shard-spread")
    groups = spread.groupBy("link").agg(F.first("members").alias("members"))
    left = Counter({r["members"]: r["count"] for r in groups.groupBy("members").count().collect()})

    plan = Plan(quotas(rows, shards))
    largest = max(plan.quota)
    plan.place({size: n for size, n in left.items() if size > largest})
    settled = _propagate(spread.where(F.col("members").between(2, largest)), plan, rows)
    before = [Counter(held) for held in plan.held]
    for held in before:
        left.subtract(held)
    plan.place({size: n for size, n in left.items() if n and size <= largest})

    # A settled group stays unless the repair exchanged it; all others are dealt to the remaining places.
    stays = [(size, k, min(n, plan.held[k][size])) for k, held in enumerate(before) for size, n in held.items()]
    stay = spark.createDataFrame(stays, "members long, shard int, stay long")
    settled = with_positions(settled, ["members", "shard"], F.col("link"), rows, "turn")
    settled = settled.join(F.broadcast(stay), ["members", "shard"]).where("turn < stay").select("link", "shard")
    settled = stored(settled, "shard-settled")
    dealt = defaultdict(list)
    for k, held in enumerate(plan.held):
        for size, n in held.items():
            if n > before[k][size]:
                dealt[size].append(((n - before[k][size]) * size, k))
    for size, parts in plan.cuts.items():
        dealt[size] += parts
    runs = [(size, list(accumulate(n for n, _ in parts)), [k for _, k in parts]) for size, parts in dealt.items()]
    runs = spark.createDataFrame(runs, "members long, ends array<long>, homes array<int>")

    others = groups.join(settled, "link", "left_anti")
    others = stored(with_positions(others, ["members"], F.col("link"), rows, "turn"), "shard-groups")
    run_of = lambda row: F.size(F.filter("ends", lambda end: end <= row)) + 1
    homed = others.join(F.broadcast(runs), "members").withColumn("start", F.col("turn") * F.col("members"))
    homed = homed.withColumn("run", run_of(F.col("start")))
    whole = F.element_at("ends", F.col("run")) >= F.col("start") + F.col("members")
    homes = homed.where(whole).select("link", F.element_at("homes", F.col("run")).alias("shard"))
    kept = read.join(homes.unionByName(settled), "link")
    cut = read.join(F.broadcast(homed.where(~whole).select("link", "start", "ends", "homes")), "link")
    cut = with_positions(cut, ["link"], F.struct("doc_id", "size"), rows, "place")
    cut = cut.withColumn("shard", F.element_at("homes", run_of(F.col("start") + F.col("place"))))
    columns = ["doc_id", "size", "text_crc32", "shard", "link"]
    placed = stored(kept.select(columns).unionByName(cut.select(columns)), "shard-placed")
    return with_positions(placed, ["shard"], F.struct("doc_id", "link", "size"), rows, "slot").drop("link")
