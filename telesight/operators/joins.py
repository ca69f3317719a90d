"""Equi-joins between fact and dimension tables.

No join forces a broadcast: Spark broadcasts a side only when its measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks that at run time); otherwise it shuffles both sides and
splits skewed partitions. Inner joins drop NULL keys and multiply rows on
repeated keys; nothing is deduplicated implicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_shared_key(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Inner join on a column both sides share: the key once, then left, then right columns."""
    return left.join(right, on=key, how="inner")


def join_mapped_key(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str = "caller_id",
    dimension_key: str = "id",
    dimension_key_as: str = "staff_id",
    attributes: Sequence[str] = ("area",),
) -> DataFrame:
    """Inner join of facts to a narrowed dimension, keeping both keys.

    Output: every fact column, then the dimension key renamed
    ``dimension_key_as``, then ``attributes``.
    """
    side = dimension.select(F.col(dimension_key).alias(dimension_key_as), *attributes)
    return facts.join(side, facts[fact_key] == side[dimension_key_as], "inner")


def join_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str = "caller_id",
    dimension_key: str = "id",
    attributes: Sequence[str] = ("name",),
) -> DataFrame:
    """Inner lookup of dimension attributes after renaming its key to the fact key.

    Output: the key once, then the other fact columns, then ``attributes``.
    """
    side = dimension.select(F.col(dimension_key).alias(fact_key), *attributes)
    return facts.join(side, on=fact_key, how="inner")


def parent_keys(parent: DataFrame, parent_key: str, as_name: str) -> DataFrame:
    """The distinct non-NULL keys of a parent table, renamed ``as_name``.

    Deduplicating first keeps the join's build side as small as the key set
    and leaves it hash-partitioned on the key for the join that follows.
    """
    return parent.select(F.col(parent_key).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def join_anti(
    child: DataFrame,
    parent: DataFrame,
    child_key: str = "caller_id",
    parent_key: str = "id",
) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key, all child columns unchanged."""
    keys = parent_keys(parent, parent_key, "_parent_key")
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")
