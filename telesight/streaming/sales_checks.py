"""The sales-table assertions, kept current while sales arrive as a stream.

One streaming query reads the sales. Each micro-batch publishes its distinct
ids (NULL once) and then one row of counts: rows, NULL ids, negative ages and
quantities, and sales without a known caller. Both are summed in the scan
tasks before any shuffle, so a caller or id that holds a large share of the
sales adds one row per task.

A batch counts once its row of counts is complete; its ids were by then.
``sales_check_findings`` adds up those batches alone, so the findings are
always those of one complete prefix of the input, also while a batch is being
written or after a stop in the middle of one. Distinct ids are counted over
all batches, so a duplicate arriving later than its twin is still recognised.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telesight.operators.joins import parent_keys
from telesight.quality import rules
from telesight.streaming.publish import completed_epoch_folders, publish_epoch

DATASET = "telesales"

ADDITIVE_COUNTS = ("rows", "null_ids", "negative_age", "negative_quantity", "orphans")


def _batch_counts(sales: DataFrame, staff_calls: DataFrame) -> DataFrame:
    """One row with the additive counts of one micro-batch."""
    keys = parent_keys(staff_calls, "id", "_staff_id")
    per_caller = sales.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("age") < 0).alias("negative_age"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
    )
    matched = per_caller.join(keys, per_caller["caller_id"] == keys["_staff_id"], "left").withColumn(
        "orphans", F.when(F.col("_staff_id").isNull(), F.col("rows"))
    )
    return matched.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ADDITIVE_COUNTS])


def start_sales_checks(
    sales: DataFrame,
    staff_calls: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start checking the streaming ``sales`` against the fixed ``staff_calls``; results go under ``output``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_epoch(batch.select("id").distinct(), f"{output}/ids", epoch_id)
        publish_epoch(_batch_counts(batch, staff_calls), f"{output}/counts", epoch_id)

    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _epoch(folder: str) -> str:
    return re.search(r"/epoch=(\d+)/", folder)[1]


def sales_check_findings(spark: SparkSession, output: str, expected_rows: int = 10000) -> DataFrame:
    """Findings seq 5, 6, 9, 13, 14 and 15 for telesales over the batches completed so far; none before the first."""
    complete = completed_epoch_folders(spark, f"{output}/counts")
    epochs = {_epoch(folder) for folder in complete}
    batches = [folder for folder in completed_epoch_folders(spark, f"{output}/ids") if _epoch(folder) in epochs]
    schema = ", ".join(f"{c} bigint" for c in ADDITIVE_COUNTS)
    read = spark.read.schema(schema).parquet(*complete) if complete else spark.createDataFrame([], schema)
    counts = read.agg(*[F.sum(c).alias(c) for c in ADDITIVE_COUNTS]).where("rows IS NOT NULL")
    distinct = spark.read.schema("id bigint").parquet(*batches).distinct().count() if batches else 0
    checks = [
        (rules.not_null(5, DATASET), F.col("null_ids")),
        (rules.unique(6, DATASET), F.col("rows") - F.lit(distinct)),
        (rules.row_count(9, DATASET, expected_rows), F.col("rows")),
        (rules.non_negative(13, DATASET, "age"), F.col("negative_age")),
        (rules.non_negative(14, DATASET, "quantity"), F.col("negative_quantity")),
        (rules.foreign_key(15, DATASET, "caller_id", "staff_calls"), F.col("orphans")),
    ]
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.seq).cast("int").alias("seq"),
                        F.lit(r.dataset).alias("dataset"),
                        F.lit(r.rule).alias("rule"),
                        F.lit(r.column_name).cast("string").alias("column_name"),
                        observed.cast("long").alias("observed"),
                        F.lit(r.expected).cast("long").alias("expected"),
                    )
                    for r, observed in checks
                ]
            )
        )
    )
    return rows.withColumn("passed", F.col("observed") == F.col("expected"))
