"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import store


def _star(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and the node.

    ``towards_larger`` moves the neighbours above the node, otherwise those below
    it and the node itself.  The first step meets nodes with very many edges; there
    the minima are stored, so that Spark sees two plain sides and can split the join.
    """
    if towards_larger:
        both = edges.select("a", "b").union(edges.select("b", "a"))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if towards_larger:
        lowest = store(lowest, "components-low")
        moved = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the undirected ``edges`` (columns ``a`` and ``b``).

    Alternates large-star and small-star steps until every node hangs on the
    smallest node of its component, which takes about log(longest path) rounds.
    Returns ``node`` and ``component`` (that smallest node; the node itself
    included).  Loops and edges with a null end are ignored, so a node that has
    no other edge isn't returned.
    """
    current = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "components")
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        current = store(_star(_star(current, True), False), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
