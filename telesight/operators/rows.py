"""Row filters and column projections with explicit NULL rules.

A filter keeps a row only where its predicate is true, so NULL and NaN
comparisons drop the row. Spark pushes these predicates into the Parquet
scan where the column allows.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.columns import as_column

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
}


def compare(column: str | Column, op: str, bound: object) -> Column:
    """``column <op> bound`` for one of ``<``, ``<=``, ``>``, ``>=``, ``=``.

    NaN never compares true: Spark orders NaN above every number, so it is
    excluded explicitly to keep ``>`` and ``>=`` from matching it.
    """
    c = as_column(column)
    result = COMPARISONS[op](c, F.lit(bound))
    if op in (">", ">="):
        result = result & ~(F.typeof(c).isin("float", "double") & F.isnan(c.cast("double")))
    return result


def filter_threshold(df: DataFrame, column: str, op: str, bound: object) -> DataFrame:
    return df.where(compare(column, op, bound))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals the literal exactly; NULL is dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_regex_mismatch(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL text contains no match of ``pattern``."""
    return df.where(~F.col(column).rlike(pattern))


def project_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Keep columns in the given order; ``(old, new)`` pairs or a mapping rename them."""
    items = columns.items() if isinstance(columns, Mapping) else columns
    picked = [F.col(c) if isinstance(c, str) else F.col(c[0]).alias(c[1]) for c in items]
    return df.select(*picked)
