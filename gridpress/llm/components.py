"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpress.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, component).

    ``edges`` has long columns ``a`` and ``b``; direction and repeats do
    not matter, nodes without an edge do not appear. Each pass hangs every
    node's neighbours on the smallest of them (larger neighbours first,
    then smaller ones) until all hang on their component's smallest node.
    Minima are taken before rows meet, so a node with very many neighbours
    is no hot key, and passes grow with the logarithm of the graph.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(lowest, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = stored(lower.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).union(roots)
