"""Helpers shared by the corpus operators: settled tables, row numbers and running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telesight.sources.scratch import new_scratch_dir

#: Rows that one window task numbers, on average.
ROWS_PER_BUCKET = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared checkpoint folder.

    Later jobs read the files, so a lost executor costs no recomputation. The
    files stay until the checkpoint folder is cleaned, because the returned
    table is read lazily.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_start(df: DataFrame, group: str, order: list[str], amount: Column, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the earlier rows of the same group.

    Each group is dealt over buckets by a hash of ``order``, so a group that
    holds most rows is summed by many tasks; the order within a group is by
    bucket, then by ``order``. Rows must differ in ``order`` for reruns to
    agree, and ``group`` must not be null.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumns({"_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)), "_amount": amount.cast("long")})
    before = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        dealt.groupBy(group, "_bucket")
        .agg(F.sum("_amount").alias("_total"))
        .select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        dealt.withColumn("_start", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
        .join(totals, [group, "_bucket"])
        .withColumn(into, F.col("_offset") + F.col("_start"))
        .drop("_bucket", "_amount", "_start", "_offset")
    )
