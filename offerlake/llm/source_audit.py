"""How far the sources of a language differ in the terms they use.

Each source's share of a term is compared with that of every other source and with that of the whole
language. Ranking a source's terms works on count cells: terms that occur equally often in the source
and in its language have the same distance, so the distance is computed once for each pair of counts.
Cells of equal distance merge, are ranked by how many terms lie before them, and only those that reach
the report are expanded into terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.support import stored

#: A language keeps the terms that at least this many of its documents hold.
TERM_DOCS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Shares are whole numbers of this part; each term counts as often again as SMOOTHING says.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Terms that one task counts before it hands them on, and shares that one task compares.
COUNTED_AT_ONCE, COMPARED_AT_ONCE = 400_000, 4_000_000
#: Terms are runs of letters and of everything beyond ASCII; only A-Z are lowered.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and documents that hold it, in parts of bounded size."""
    uses: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*key, term, n, docs[key][term]) for key, terms in uses.items() for term, n in terms.items()]
        uses.clear()
        docs.clear()
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, types)],
            ["lang", "source", "term", "uses", "docs"],
        )

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
            terms = text.as_py().translate(FOLD).split()
            key = (lang.as_py(), source.as_py())
            uses.setdefault(key, Counter()).update(terms)
            docs.setdefault(key, Counter()).update(set(terms))
            if len(terms) and sum(map(len, uses.values())) > COUNTED_AT_ONCE:
                yield counted()
    yield counted()


def term_counts(docs: DataFrame, term_docs: int = TERM_DOCS) -> DataFrame:
    """Rows (lang, source, term, uses, lang_uses) for every term that its language keeps and every
    source that uses it. Null columns count as empty text."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    parts = docs.select(*text, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, uses long, docs long"
    )
    own = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs")
    )
    all_sources = Window.partitionBy("lang", "term")
    held = own.select(
        "lang", "source", F.col("term").cast("string").alias("term"), "uses",
        F.sum("uses").over(all_sources).alias("lang_uses"),
        F.sum("docs").over(all_sources).alias("lang_docs"),
    )
    return held.where(F.col("lang_docs") >= term_docs).drop("lang_docs")


def _share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (uses + SMOOTHING) / (all_uses + SMOOTHING * terms)), exact at any size."""
    whole = "decimal(38,0)"
    part = F.lit(SCALE).cast(whole) * (uses + SMOOTHING).cast("decimal(20,0)")
    ratio = F.call_function("div", part.cast(whole), (all_uses + SMOOTHING * terms).cast(whole))
    return F.when(terms > 0, ratio + 1).otherwise(F.lit(0)).cast("long")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum over a block of terms of the distances of each pair of sources. Rows without a term hold
    the share that a source gives to terms it never uses."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    term, share = table.column("term"), table.column("share").to_numpy()
    lang = table.column("lang")[0].as_py()
    base = term.is_null().to_numpy()
    names = table.column("source").filter(pa.array(base)).to_pylist()
    place = {name: i for i, name in enumerate(names)}
    used = table.filter(pa.array(~base))
    row = np.fromiter(map(place.__getitem__, used.column("source").to_pylist()), np.int64, used.num_rows)
    words = used.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(share[base][:, None], len(words.dictionary), axis=1)
    shares[row, words.indices.to_numpy()] = share[~base]
    for i in range(len(names) - 1):
        away = np.abs(shares[i + 1:] - shares[i]).sum(axis=1)
        n = len(away)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * n), pa.array([names[i]] * n), pa.array(names[i + 1:]), pa.array(away, pa.int64())],
            ["lang", "source", "item", "value"],
        )


def _source_distances(shares: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """(lang, source, item, value): each source's distance from every other source of its language."""
    used = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    unused = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("least").alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    parts = used.union(unused).groupBy("lang", "block").applyInArrow(
        _distances, "lang string, source string, item string, value long"
    )
    one_way = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    found = one_way.select("lang", "value", both.alias("_pair")).select("lang", "_pair.*", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _term_ranks(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the terms that a source uses more than its language does."""
    key = ["lang", "source"]
    cells = counts.groupBy(*key, "uses", "lang_uses").agg(F.count("*").alias("terms")).join(groups, key)
    own = _share(F.col("uses"), F.col("all_uses"), F.col("kept_terms"))
    whole = _share(F.col("lang_uses"), F.col("lang_all_uses"), F.col("kept_terms"))
    cells = cells.select(*key, "uses", "lang_uses", "terms", (own - whole).alias("value")).where("value > 0")
    falling = Window.partitionBy(*key).orderBy(F.desc("value"))
    merged = cells.groupBy(*key, "value").agg(F.sum("terms").alias("terms"))
    merged = merged.withColumn("_row", F.row_number().over(falling)).where(F.col("_row") <= top)
    before = F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    ranked = merged.select(*key, "value", F.coalesce(before, F.lit(0)).alias("before")).where(F.col("before") < top)
    reached = cells.drop("terms").join(ranked, [*key, "value"])
    alike = Window.partitionBy(*key, "value").orderBy("term")
    expanded = counts.join(reached, [*key, "uses", "lang_uses"])
    expanded = expanded.withColumn("_row", F.row_number().over(alike)).where(F.col("_row") <= top)
    return expanded.select(
        *key, F.lit("term").alias("part"), F.col("term").alias("item"), "value",
        (F.col("before") + F.col("_row")).cast("int").alias("rank"),
    ).where(F.col("rank") <= top)


def audit_sources(docs: DataFrame, term_docs: int = TERM_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part `pair` ranks the other sources of the language by the sum of the distances of all kept terms;
    part `term` the `top` terms that the source uses more than its language does. Equal values rank by
    the item's UTF-8 order. Null languages, sources and texts count as empty text; a source without a
    kept term is compared like any other; repeated rows count each; a language without kept terms gives
    distances of 0; an empty table gives no rows. Only the columns text, lang and source are read.
    """
    counts = stored(term_counts(docs, term_docs), "source-terms")
    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    of_source = counts.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    of_lang = counts.groupBy("lang").agg(
        F.sum("uses").alias("lang_all_uses"), F.count_distinct("term").alias("kept_terms")
    )
    known = names.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
    groups = stored(known.withColumn("least", _share(F.lit(0), F.col("all_uses"), F.col("kept_terms"))), "source-totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("uses"), F.col("all_uses"), F.col("kept_terms"))
    )
    largest = groups.groupBy("lang").agg(F.sum("kept_terms").alias("n")).agg(F.max("n")).first()[0] or 0
    return _source_distances(shares, groups, 1 + largest // COMPARED_AT_ONCE).unionByName(_term_ranks(counts, groups, top))
