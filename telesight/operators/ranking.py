"""Global top-k, top-N per group and group leaders.

Per-group ranking first ranks the distinct values of each group, of which at
most N matter, and then joins the ranks to the rows. So only values are sorted,
each once, and any number of rows that tie at the top of one group stay spread
over the tasks that read them. Ties are all kept and leave gaps in the ranks, so
a group may return more than N rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.columns import as_column, as_names


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (a ``TakeOrderedAndProject``)."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    measures: Sequence[str],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose competition rank within their group is at most ``n``, with the rank.

    Rows are ranked by the ``measures`` in turn, largest first and NULL last.
    """
    groups = as_names(group_by)
    keys = [*groups, *measures]
    order = Window.partitionBy(*groups).orderBy(*[F.col(m).desc_nulls_last() for m in measures])
    values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # At most n values of a group matter. A value's rank is one more than the rows with greater values.
    best = values.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= F.lit(n))
    ahead = F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = best.withColumn(rank_name, (ahead + 1).cast("int")).where(F.col(rank_name) <= F.lit(n))
    names = {key: f"_ranked_{i}" for i, key in enumerate(keys)}
    ranks = ranks.select(*[F.col(key).alias(name) for key, name in names.items()], rank_name)
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()])
    return df.join(ranks, same).select(*df.columns, rank_name)


def group_leaders(df: DataFrame, group_by: str | Sequence[str], measure: str) -> DataFrame:
    """Every row tied for the largest ``measure`` of its group; NULL counts lowest.

    With no group columns the whole table is one group. Unlike ``max_by``,
    ties all stay.
    """
    return top_n_per_group(df, group_by, [measure], 1, "_rank").drop("_rank")


def top_n_by_total(
    df: DataFrame,
    group_by: str | Sequence[str],
    items: str | Sequence[str],
    measure: str | Column,
    n: int,
    total_name: str = "total",
    rank_name: str = "rank",
) -> DataFrame:
    """Sum ``measure`` per group and item, then keep items ranked at most ``n`` in their group."""
    groups = as_names(group_by)
    totals = df.groupBy(*groups, *as_names(items)).agg(F.sum(as_column(measure)).alias(total_name))
    return top_n_per_group(totals, groups, [total_name], n, rank_name)

