"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of
    steps, for every node of ``links`` (columns ``a`` and ``b``, nulls ignored).
    A node without a link to another one has no row.

    Each round points every node's larger neighbours at its smallest one, then
    each node's smaller neighbours likewise, until all links lead straight to a
    root. The number of rounds grows with the logarithm of the longest chain. Only
    minima are gathered per node, so a node with very many links stays cheap."""
    ends = lambda df: df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = ends(links.filter("a != b").select(F.col("a").alias("u"), F.col("b").alias("v"))).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(smallest.select("u", F.col("m").alias("v"))).distinct())
