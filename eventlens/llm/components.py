"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b``; the component is its smallest node.

    Alternates two rewirings until nothing changes: every node's larger
    neighbours move to its smallest one, then its smaller neighbours do.  The
    number of edges never grows, and long chains halve with each pass.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    links = written(links, "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = _towards_smallest(both, "to > node")
        links = written(_towards_smallest(links, "to < node"), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = links.groupBy("node").agg(F.min("to").alias("component"))
    return ends.unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _towards_smallest(links: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours that fulfil ``moved``, and the node itself, to the node's smallest neighbour."""
    smallest = links.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
    neighbours = links.join(smallest, "node").filter(moved).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return neighbours.unionByName(smallest.select("node", F.col("least").alias("to"))).filter("node != to").distinct()
