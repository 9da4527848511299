"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it reaches.

    Alternates two star contractions until nothing changes: every node's larger
    neighbours, then its smaller ones, are hung on the smallest neighbour. The
    number of rounds grows with the logarithm of the longest chain. Links stay
    distributed; each round is written to the shared folder. Returns
    (node, component); self-links and repeated links do no harm.
    """

    def contract(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            sides = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        else:
            sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = sides.join(lowest, "a")
        if larger:
            return hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (
            hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        )

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stage(links.select("a", "b").filter("a != b").distinct(), "links")
    seen = state(edges.df)
    while seen[0]:
        nxt = stage(contract(contract(edges.df, larger=True), larger=False), "links")
        edges.drop()
        edges, before, seen = nxt, seen, state(nxt.df)
        if seen == before:
            break
    roots = edges.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.df.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
