"""Grouped sums, pooled rates and counts.

Every aggregate here is decomposable, so Spark computes partial results in
each scan task before the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.columns import as_column, as_names
from telesight.functions.ratios import safe_ratio


def group_sums(
    df: DataFrame, keys: str | Sequence[str], measures: Mapping[str, str | Column]
) -> DataFrame:
    """One row per distinct key (NULL is its own group) with ``sum`` of each measure.

    Each sum skips NULLs and is NULL when its group has no value; integer
    sums are 64-bit.
    """
    return df.groupBy(*as_names(keys)).agg(
        *[F.sum(as_column(m)).alias(name) for name, m in measures.items()]
    )


def ratio_of_sums(
    df: DataFrame,
    keys: str | Sequence[str],
    numerator: str | Column,
    denominator: str | Column,
    name: str = "ratio",
) -> DataFrame:
    """Pooled rate ``sum(numerator) / sum(denominator)`` per group, not a mean of row rates."""
    return df.groupBy(*as_names(keys)).agg(
        safe_ratio(F.sum(as_column(numerator)), F.sum(as_column(denominator))).alias(name)
    )


def count_rows(df: DataFrame, predicate: Column | None = None, name: str = "matching") -> DataFrame:
    """One row: all rows, and the rows where ``predicate`` is true (NULL is not true)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if predicate is not None:
        aggs.append(F.count_if(predicate).alias(name))
    return df.agg(*aggs)


def distinct_with_null(column: str | Column) -> Column:
    """Aggregate: distinct values of a column, NULL counting as one value."""
    c = as_column(column)
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def duplicates(column: str | Column) -> Column:
    """Aggregate: rows minus distinct values, NULL counting as one value."""
    return F.count(F.lit(1)) - distinct_with_null(column)
