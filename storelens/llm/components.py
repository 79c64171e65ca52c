"""Connected components of a graph that no single machine holds.

Two alternating steps hang every node below smaller ones until each component
is a star around its smallest node.  Each step is a minimum per node and a join,
so a node with very many links needs no task of its own; after each round the
links are stored, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node in ``links``
    (columns a and b, in any order and repeated at will)."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        # Every larger neighbour of a node moves to the smallest one around it.
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(smallest, "a").selectExpr("b as a", "least as b").distinct()
        # Every smaller neighbour of a node, and the node, move to the smallest of them.
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(smallest, "a")
        edges = moved.selectExpr("b as a", "least as b").where("a <> b").unionByName(moved.selectExpr("a", "least as b"))
        edges = stored(edges.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.selectExpr("a as node", "b as component").unionByName(roots)
