"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.tables import settled


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger ones, or the smaller ones and the node."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(centre, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            centre.select("a", F.col("m").alias("b"))
        )
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every node in ``edges`` (a, b).

    Large-star and small-star steps alternate until every edge leads to its
    component's smallest node; that takes few rounds, growing with the
    logarithm of the longest chain. Edges in either direction, repeated edges
    and edges from a node to itself are allowed; nodes without an edge to
    another node are left out.
    """
    edges = settled(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = settled(_star(_star(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
