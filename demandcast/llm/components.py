"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import cut_lineage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _attach(edges: DataFrame, keep: Column) -> DataFrame:
    """Link each kept neighbour ``b`` of ``a`` to the least node around ``a``."""
    joined = edges.filter(keep).join(_least_neighbour(edges), "a")
    return joined.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every edge points from its greater to its lesser node."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    stars = _attach(both, F.col("b") > F.col("a")).distinct()
    least = _least_neighbour(stars)
    parents = _attach(stars, F.lit(True)).union(least.select("a", F.col("least").alias("b")))
    return parents.filter("a <> b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected with.

    ``edges`` has two columns of one ordered type; loops, repeated edges and
    either direction are fine, edges with a null are left out.  Nodes without
    an edge to another one are not returned.  Each round stores its edges in the
    checkpoint folder, so a lost executor costs one round; the number of
    rounds grows with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = cut_lineage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, edges = found, cut_lineage(_round(edges))
