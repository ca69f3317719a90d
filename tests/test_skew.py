"""A caller holding a third of the sales is split across tasks in the row-level joins.

Small thresholds stand in for large data: with broadcasting off, adaptive
execution must see the hot caller's partition as skewed and split it.
"""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telesight.operators.joins import join_anti, join_lookup, join_mapped_key
from telesight.operators.ranking import top_n_per_group

SMALL_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SMALL_DATA_SETTINGS}
    for k, v in SMALL_DATA_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> tuple[str, list]:
    rows = df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue(), rows


def test_rows_tied_at_the_top_of_a_group_stay_spread(spark, skew_settings):
    n = 30000
    tied = spark.range(n, numPartitions=4).select("id", F.lit("IT").alias("area"), F.when(F.col("id") % 3 > 0, F.lit(9.5)).otherwise(F.col("id") / n).alias("amount"))
    top = top_n_per_group(tied, "area", ["amount"], 3)
    rows = top.select("id", "rank", F.spark_partition_id().alias("task")).collect()
    tasks = Counter(r.task for r in rows)
    assert {r.id for r in rows} == {i for i in range(n) if i % 3} and {r["rank"] for r in rows} == {1}
    assert len(tasks) > 1 and max(tasks.values()) < len(rows) * 2 // 3


@pytest.mark.parametrize("join", [join_mapped_key, join_lookup, join_anti])
def test_hot_caller_is_split(spark, skew_settings, join):
    n = 30000
    hot = F.col("id") % 3 == 0
    sales = spark.range(n).select(
        F.col("id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 1000 + 2).alias("caller_id"),
        F.lit("NL").alias("country"),
    )
    staff = spark.range(1, 900).select(F.col("id"), F.lit("IT").alias("area"), F.lit("n").alias("name"))
    plan, rows = final_plan(join(sales, staff))
    assert "SortMergeJoin(skew=true)" in plan
    if join is join_anti:
        assert len(rows) == sum(1 for i in range(n) if i % 3 and i % 1000 + 2 >= 900)
    else:
        assert len(rows) == sum(1 for i in range(n) if i % 3 == 0 or i % 1000 + 2 < 900)
