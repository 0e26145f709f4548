"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.storage import stored
from arrivals_warehouse.operators import never_broadcast


def to_least(edges: DataFrame) -> DataFrame:
    """The least b of each a."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of an undirected graph can reach.

    edges have the columns a and b, both long. Returns node and component, without nodes
    that are the least of their component. Every step hangs the neighbours of a node on the
    least of them, first the larger neighbours, then the smaller ones, until all components are
    stars; their number grows with the logarithm of the longest path. A node with very many
    edges is no burden to one task: its least neighbour is an aggregate, and Spark can split the join.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(never_broadcast(to_least(both)), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.join(never_broadcast(to_least(larger)), "a")
        hung = least.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).distinct()
        edges = stored(hung, "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
