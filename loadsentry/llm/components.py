"""Connected components of a graph of any size, held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the smallest node ``root`` reachable from it, for every node that has an edge.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours
    likewise. Trees flatten to stars in a number of steps that grows with the
    logarithm of their size. Each step is written to the checkpoint folder;
    the driver only sees two sums.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    seen = None
    while True:
        links = hook_smaller(hook_larger(links)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def hook_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours. ``u`` > ``v`` in every row."""
    smallest = links.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    joined = links.join(smallest, F.col("v") == F.col("n"), "left")
    return joined.select("u", F.coalesce("m", "v").alias("v")).distinct()


def hook_smaller(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    smallest = links.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    joined = links.join(smallest, F.col("u") == F.col("n"))
    moved = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct()
