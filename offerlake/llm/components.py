"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then its smaller neighbours
to the smallest of them. The table shrinks towards one star per component, in a number of rounds
that grows with the logarithm of the longest chain. All steps are joins and partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.support import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (columns a, b: long), where component is
    the smallest node reachable. Nodes without links are left out; an empty table gives none."""
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest).distinct()
        )
        edges = stored(small, "components")
        last, mark = mark, _mark(edges)
        if mark == last:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
