"""Connected components of a graph of links, by star contraction: every round links nodes to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize


def _contract(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to its least neighbour (or itself): larger ones if `upward`, else smaller."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if upward else edges
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    pairs = both.join(least, "high")
    if upward:
        new = pairs.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        return new.distinct()
    kept = pairs.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return kept.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """The least node that each linked node can reach: node, component_id. Nodes without links are not returned.

    Rounds end when the links form stars around the least nodes; their number grows with the logarithm of the
    longest chain. Each round is checkpointed, so a lost executor costs one round at most.
    """
    edges = materialize(links.filter(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("high", "low").cast("decimal(20,0)")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_contract(_contract(edges, True), False))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
        edges.select("low", "low").distinct())
