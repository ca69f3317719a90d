"""Values that change over time: unbroken validity stretches, and the value that held on a day.

Both operators look only at neighbouring dates of one key, so the work of a
key grows with its dates and never with the square of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.columns import as_names


def validity_stretches(dated: DataFrame, key: str | Sequence[str], on: str, value: str) -> DataFrame:
    """Fold dated values into one row per key and unbroken stretch of the same value.

    ``dated`` holds at most one row per key and date ``on``. A value holds
    until the key's next date; NULL is a value like any other, so a value that
    is left and taken up again gives two rows. Returns the key, the value,
    ``valid_from`` (the stretch's first date) and ``valid_to`` (the first date
    of the next stretch, NULL for the last one).
    """
    keys = as_names(key)
    in_order = Window.partitionBy(*keys).orderBy(on)
    before = F.lag(F.struct(value)).over(in_order)  # in a struct, so that NULL differs from no row
    starts = dated.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col(value).eqNullSafe(F.col(f"_before.{value}"))
    )
    return starts.select(*keys, value, F.col(on).alias("valid_from"), F.lead(on).over(in_order).alias("valid_to"))


def value_on_date(points: DataFrame, stretches: DataFrame, key: str, on: str, value: str) -> DataFrame:
    """Add the ``value`` that held for each point's key on its date.

    ``stretches`` is the output of ``validity_stretches``. A point without a
    key, or before the key's first stretch, gets NULL. Points and stretches
    are put in one order by date and each point takes the last value before
    it, so no point is compared with more than one stretch. All points of a
    key are ordered together: sum facts per key and date first.
    """
    columns = points.columns
    known = stretches.select(
        F.col(key), F.col("valid_from").alias("_on"), F.struct(F.col(value).alias("value")).alias("_known")
    )
    asked = points.select(F.col(key), F.col(on).alias("_on"), F.struct(*columns).alias("_point"))
    # A stretch counts from its first day, so it comes before that day's points.
    until_now = Window.partitionBy(key).orderBy(F.col("_on"), F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        asked.unionByName(known, allowMissingColumns=True)
        .withColumn("_last", F.last("_known", ignorenulls=True).over(until_now))
        .where(F.col("_point").isNotNull())
        .select("_point.*", F.col("_last.value").alias(value))
    )
