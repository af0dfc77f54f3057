"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with `low`, the smallest of a and everything that a is linked to.

    The smallest neighbours are stored first: the join then shuffles both sides for itself, and adaptive
    execution can split a node that holds most of the edges.
    """
    low = stored(edges.groupBy("a").agg(F.min("b").alias("low"))).withColumnRenamed("a", "node")
    return edges.join(low, edges["a"] == low["node"]).select("a", "b", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge, as (node, component).

    `edges` has columns a and b, numbers or texts, in either order, repeats and loops allowed; edges with a null end link
    nothing.  Two steps alternate: each node hands its larger neighbours to its smallest one, then its smaller ones.
    The graph becomes a set of stars after a number of rounds that grows with the logarithm of its size.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _with_smallest(stored(larger))
        edges = stored(smaller.select("a", F.col("low").alias("b")).union(smaller.select("b", "low")).where("a <> b").distinct())
