"""Leader reports maintained continuously as sales arrive.

The streaming state is the running sum of quantity per caller and the
report's grouping columns, so Spark's partial aggregation collapses each
micro-batch before its shuffle and a hot caller adds one row per task.
Every micro-batch then joins the complete state to the static staff table
and re-ranks it with the batch report code, because a leader can be
displaced (sales may be returns with negative quantity) and only the full
totals decide. Each result is published as a new epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telesight.operators.rows import filter_equals
from telesight.plans import reports
from telesight.sources.tables import TELESALES_SCHEMA
from telesight.streaming.ingest import ANY_AGE
from telesight.streaming.publish import publish_epoch, read_latest


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Sales rows as Parquet files arrive in ``folder``."""
    reader = spark.readStream.schema(TELESALES_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _running_sums(sales: DataFrame, keys: list[str]) -> DataFrame:
    return sales.groupBy("caller_id", *keys).agg(F.sum("quantity").alias("_quantity"))


def _start(state: DataFrame, publish, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_country_leaders(
    sales: DataFrame,
    staff_profile: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the best salesperson per country current under ``output``."""
    state = _running_sums(sales, ["country"])

    def publish(batch: DataFrame, epoch_id: int) -> None:
        totals = reports.country_totals_from_caller_sums(batch, staff_profile)
        publish_epoch(reports.leaders_of_country_totals(totals), output, epoch_id)

    return _start(state, publish, checkpoint, available_now, processing_time)


def start_top_products(
    sales: DataFrame,
    staff_calls: DataFrame,
    output: str,
    checkpoint: str,
    country: str = "Netherlands",
    n: int = 3,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the top ``n`` products per department sold to ``country`` current under ``output``."""
    state = _running_sums(filter_equals(sales, "country", country), ["product_sold"])

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_epoch(reports.top_products_from_caller_sums(batch, staff_calls, n), output, epoch_id)

    return _start(state, publish, checkpoint, available_now, processing_time)


COUNTRY_LEADERS_SCHEMA = "country string, name string, total_quantity bigint"
TOP_PRODUCTS_SCHEMA = "area string, product_sold string, total_quantity bigint, rank int"


def current_country_leaders(spark: SparkSession, output: str) -> DataFrame:
    """The latest published country leaders."""
    return read_latest(spark, output, COUNTRY_LEADERS_SCHEMA)


def current_top_products(spark: SparkSession, output: str) -> DataFrame:
    """The latest published product ranking."""
    return read_latest(spark, output, TOP_PRODUCTS_SCHEMA)
