"""Confirm links between candidates that share buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.components import components
from telesight.llm.tables import settled


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, id) of buckets that hold more than one id, with a, the bucket's smallest id."""
    centres = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last").drop("last")
    return settled(members.select("bucket", "id").join(centres, "bucket"), "buckets")


def linked_components(
    shared: DataFrame, traits: DataFrame, likely: str, confirm: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Components of all confirmed links between members of the same bucket.

    ``shared`` comes from ``shared_buckets``. ``traits`` has one row per id
    with what the condition ``likely`` needs: it is true for every pair that
    may be alike, the second one's columns ending in _2. ``confirm`` takes
    pairs (a, b) and returns those that are alike. First every member is
    compared with its bucket's smallest id. Members which that leaves in
    different components are then compared with each other, so no link that
    could change a component is missed, while a large group of copies costs
    one comparison per member. Only these members' traits are read. Returns
    the components (id, component) and the links found.
    """
    first = shared.where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = settled(confirm(first), "links")
    found = components(links)

    apart = shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = settled(apart.where("id != a").join(mixed.select("bucket"), "bucket").drop("a").join(traits, "id"), "members")
    other = apart.select("bucket", *(F.col(c).alias(f"{c}_2") for c in apart.columns if c != "bucket"))
    rest = (
        apart.join(other, "bucket")
        .where(f"id < id_2 AND component != component_2 AND {likely}")
        .select(F.col("id").alias("a"), F.col("id_2").alias("b"))
        .distinct()
    )
    more = settled(confirm(rest), "links")
    if more.isEmpty():
        return found, links
    # The components found so far stand for their links.
    known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return components(known.unionByName(more)), links.unionByName(more)
