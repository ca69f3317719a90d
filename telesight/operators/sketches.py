"""Approximate aggregates for large volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.columns import as_names


def approx_distinct(
    df: DataFrame,
    group_by: str | Sequence[str],
    column: str,
    name: str = "approx_distinct",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, and sketches merge in the
    shuffle, so memory does not grow with the number of distinct values.
    A 1% relative standard deviation keeps estimates well within 5%.
    """
    return df.groupBy(*as_names(group_by)).agg(
        F.approx_count_distinct(column, rsd=relative_sd).cast("long").alias(name)
    )
