"""Declared schemas of the telesales datasets and loading them from a folder.

Ids are 64-bit. Every column is nullable: the delivered data is not cleaned,
and the checks report on it rather than filtering it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAFF_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("calls_made", T.IntegerType()),
        T.StructField("calls_successful", T.IntegerType()),
    ]
)

STAFF_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
    ]
)

TELESALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_sold", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

CSV_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "staff_calls": STAFF_CALLS_SCHEMA,
    "staff_profile": STAFF_PROFILE_SCHEMA,
    "telesales": TELESALES_SCHEMA,
    "csv_drops": CSV_DROPS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; its columns come in declared order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    return df.select(*schema.fieldNames()) if schema is not None else df
