"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                    F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")).alias("s")).collect()[0]
    return tuple(row)


def _hook(edges: DataFrame, pairs: DataFrame, onto_larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node next to it (or at itself)."""
    least = cut_lineage(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")))
    linked = (pairs.where("b > a") if onto_larger else pairs).join(least, "a")
    out = linked.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not onto_larger:
        out = out.union(least.select("a", F.col("root").alias("b")))
    return cut_lineage(out.where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves.

    ``root`` is the smallest node of the component.  Alternates the large-star and small-star
    steps until nothing changes: each pulls nodes to the smallest neighbour, so the number of
    rounds grows with the logarithm of the component size.  Every step is stored in the
    shared folder, and a hub's edges are joined from stored tables, which adaptive execution
    splits.
    """
    edges = cut_lineage(edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hook(edges, both, onto_larger=True)
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = _hook(edges, edges, onto_larger=False)
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
