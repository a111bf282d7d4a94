"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Returns ``node`` and ``component``.  Two steps alternate until nothing
    changes: every node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones.  Paths shrink to stars in a number of turns that
    grows with the logarithm of their length, and no node's neighbours are ever
    gathered in one row.  Loops and repeated edges are fine; edges with a null
    end are ignored.
    """
    links = stored(
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()) != before:
        before = state
        links = stored(_to_smaller(_to_larger(links)).distinct(), "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct())


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved)
