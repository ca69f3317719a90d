"""CSV scan and single-file CSV export.

The export writes through Spark into a fresh staging folder under the shared
checkpoint folder, then moves the one part file to ``<folder>/<name>.csv``.
On a file system with atomic rename this replaces the previous file in one
step, so a reader never sees the folder without its file, and a run stopped
at any point leaves no part, marker or half-written file in the report
folder.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.sources import files
from telesight.sources.scratch import new_scratch_dir, remove_own_scratch
from telesight.sources.versions import completed_versions, new_version

log = logging.getLogger(__name__)

# Options that keep every value exact: quotes are doubled rather than
# backslash-escaped, surrounding white space is kept, NULL is an empty field
# and an empty text a pair of quotes.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's reader takes a quoted empty text for NULL if NULL is declared as an
# empty text. An unquoted empty field is NULL whatever is declared, so a text
# that no file holds is.
EXACT_READ_OPTIONS = {**EXACT_CSV_OPTIONS, "nullValue": "\0NULL\0"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header and column types inferred from the data.

    Inference costs an extra pass over the input and turns a numeric column
    with one stray word into text; use ``read_csv`` with a schema for jobs.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, multi_line: bool = False) -> DataFrame:
    """CSV files with a header, read with a declared schema and no inference pass.

    An empty field is NULL and a pair of quotes an empty text. Set
    ``multi_line`` if quoted values may hold line breaks. Each file is then
    read by one task, so large inputs should arrive as many files.
    """
    return spark.read.schema(schema).options(**EXACT_READ_OPTIONS, multiLine=multi_line).csv(path)


def count_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """``rows``: the records of CSV files with a header; a line break inside quotes starts no new one."""
    records = spark.read.options(**EXACT_READ_OPTIONS, multiLine=True).csv(path)
    return records.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def report_file(output_dir: str) -> str:
    """Path of the single file a folder holds: ``<dir>/<last part of dir>.csv``."""
    trimmed = output_dir.rstrip("/")
    return f"{trimmed}/{posixpath.basename(trimmed)}.csv"


def write_single_csv(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[str | Column] = (),
    column_formats: Mapping[str, str] | None = None,
) -> str:
    """Export ``df`` as exactly one CSV file with a header and return its path.

    The rows are sorted by ``order_by`` in one task after the upstream work
    ran in parallel; a single file is written by one task by nature. An empty
    table gives a file holding only the header. The previous file is
    replaced, and nothing else is left in the folder.

    ``column_formats`` maps column names to ``format_string`` patterns, for
    example ``{"total_sales_amount": "%.2f"}`` to write money without the
    exponent notation doubles otherwise get; NULL stays an empty field and
    other columns are written as they are.
    """
    spark = df.sparkSession
    staging = new_scratch_dir(spark, "csv-export")
    if column_formats:
        df = df.withColumns(
            {c: F.when(F.col(c).isNotNull(), F.format_string(fmt, F.col(c))) for c, fmt in column_formats.items()}
        )
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    target = report_file(output_dir)
    try:
        single.write.options(**EXACT_CSV_OPTIONS).mode("errorifexists").csv(staging)
        parts = [path for path in files.children(spark, staging) if re.search(r"/part-[^/]*\.csv$", path)]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        files.replace_file(spark, parts[0], target)
    finally:
        remove_own_scratch(spark, staging)
    log.info("wrote %s", target)
    return target


def read_single_csv(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """Read back the file ``write_single_csv`` wrote, in file order."""
    return read_csv(spark, report_file(output_dir), schema, multi_line=True)


def write_csv_version(df: DataFrame, output_dir: str, order_by: Sequence[str | Column] = ()) -> str:
    """Export ``df`` as CSV part files written in parallel, under a new version folder.

    For reports too large for one file. Each call writes
    ``<dir>/version=<time>-<id>/part-*.csv`` (each part with a header) and
    removes nothing; the newest version holding Spark's ``_SUCCESS`` marker
    is current, so a reader never sees a half-written version. With
    ``order_by`` the rows are range-partitioned and sorted, so the parts in
    name order hold the rows in that order.
    """
    version = new_version(output_dir)
    out = df.orderBy(*order_by) if order_by else df
    out.write.options(**EXACT_CSV_OPTIONS).mode("errorifexists").csv(version)
    log.info("wrote %s", version)
    return version


def latest_csv_version(spark: SparkSession, output_dir: str) -> str | None:
    """The newest completed version folder written by ``write_csv_version``, if any."""
    versions = completed_versions(spark, output_dir)
    return versions[-1] if versions else None


def read_csv_version(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The current version written by ``write_csv_version``, with its declared schema."""
    version = latest_csv_version(spark, output_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_csv(spark, version, schema, multi_line=True)
