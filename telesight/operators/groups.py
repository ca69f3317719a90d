"""Groups of ids that are linked, however long the chain of links between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.columns import as_names
from telesight.sources.scratch import settled


def _nearer(links: DataFrame) -> DataFrame:
    """Replace each id's links: all its neighbours, and itself, lead to the smallest id among them."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_smallest")).withColumn("_smallest", F.least("high", "_smallest"))
    led = both.join(smallest, "high")
    return (
        led.select(F.greatest("low", "_smallest").alias("high"), F.least("low", "_smallest").alias("low"))
        .unionByName(smallest.select("high", F.col("_smallest").alias("low")))
        .where("high != low")
        .distinct()
    )


def linked_groups(rows: DataFrame, key: str, shared: str | Sequence[str], into: str) -> DataFrame:
    """Group the values of ``key`` that share all columns of ``shared``, directly or over others.

    Returns ``key`` and ``into``, the smallest key of the group, for every key
    that is linked with another. Rows with a NULL in one of the columns link
    nothing. Rows that share the same values are linked with the smallest of
    their keys only, so a very common value costs one link per key. The links
    are written to the shared checkpoint folder after every step.
    """
    columns = as_names(shared)
    distinct = rows.select(key, *columns).dropna().distinct()
    lowest = distinct.groupBy(*columns).agg(F.min(key).alias("low"))
    links = distinct.join(lowest, columns).where(F.col(key) != F.col("low")).select(F.col(key).alias("high"), "low").distinct()
    links = settled(links, "links")
    # Done once every linked key has one link, to a key that has none to a smaller one.
    while True:
        heads = links.select(F.col("low").alias("high")).distinct()
        if links.groupBy("high").count().where("count > 1").isEmpty() and links.join(heads, "high", "left_semi").isEmpty():
            break
        links = settled(_nearer(links), "links")
    members = links.unionByName(links.select(F.col("low").alias("high"), "low").distinct())
    return members.select(F.col("high").alias(key), F.col("low").alias(into))
