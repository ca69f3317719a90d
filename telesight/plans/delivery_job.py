"""From delivered files to the six reports, with every step kept as a table.

Below one root folder the job keeps

* ``raw/<dataset>``: every delivered line exactly as it arrived, headers,
  empty lines and repeated deliveries included. Each run adds the deliveries
  that are not there yet, so running it again on the same input adds nothing;
* ``rejected/<dataset>``: the lines of the latest deliveries that are
  malformed or have no id, to be sent back to the supplier;
* ``clean/<dataset>``: one typed row per id;
* ``reports/<report>``: the six reports, one CSV file each.

Rejected and clean tables are built from all raw lines and depend only on
each file's latest delivery, so neither the order of arrival nor a repeated
delivery changes them. Every write goes to a new version folder; readers use
the completed versions only, so a stopped run changes nothing they see and can
simply be run again.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.plans.report_job import JobResult, report_line_counts, run_checks_and_reports, run_together
from telesight.sources.deliveries import accepted, current_rows, newest_row_per_id, rejected
from telesight.sources.tables import CSV_DROPS_SCHEMA, SCHEMAS
from telesight.sources.versions import read_table_versions, write_table

DATASETS = ("staff_calls", "staff_profile", "telesales")

#: What is kept of a rejected line: where it came from, its text and whether it is malformed or only lacks an id.
REJECTED_SCHEMA = T.StructType(
    [CSV_DROPS_SCHEMA[name] for name in ("drop_id", "file_name", "line_no", "line")] + [T.StructField("malformed", T.BooleanType())]
)


def raw_lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Every line of ``dataset`` delivered so far."""
    return read_table_versions(spark, f"{root}/raw/{dataset}", CSV_DROPS_SCHEMA, every=True)


def rejected_lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The current rejected lines of ``dataset``."""
    return read_table_versions(spark, f"{root}/rejected/{dataset}", REJECTED_SCHEMA)


def clean_table(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The current clean rows of ``dataset``, one per id."""
    return read_table_versions(spark, f"{root}/clean/{dataset}", SCHEMAS[dataset])


def _keep_raw(drops: DataFrame, root: str, dataset: str) -> None:
    """Add the deliveries that the raw table does not hold yet, all their lines unchanged."""
    known = raw_lines(drops.sparkSession, root, dataset).select("drop_id").distinct()
    new = drops.where(F.col("dataset") == F.lit(dataset)).join(known, "drop_id", "left_anti")
    write_table(new.select(*CSV_DROPS_SCHEMA.fieldNames()), f"{root}/raw/{dataset}")


def _rebuild(spark: SparkSession, root: str, dataset: str) -> None:
    """Build the rejected and the clean table of ``dataset`` anew from its raw lines, which are parsed once."""
    rows = current_rows(raw_lines(spark, root, dataset), dataset, keep=["line"]).persist(StorageLevel.DISK_ONLY)
    try:
        write_table(rejected(rows).select(*REJECTED_SCHEMA.fieldNames()), f"{root}/rejected/{dataset}")
        write_table(newest_row_per_id(accepted(rows).drop("line")).select(*SCHEMAS[dataset].fieldNames()), f"{root}/clean/{dataset}")
    finally:
        rows.unpersist()


def run_delivery_job(drops: DataFrame, root: str) -> JobResult:
    """Take in the delivered lines ``drops``, then check the clean tables and write the six reports.

    ``drops`` holds whole deliveries; one whose ``drop_id`` is already in the
    raw table is not added again. Failed assertions are logged as warnings and
    stop nothing. ``root`` must be used by one run at a time.
    """
    spark, root = drops.sparkSession, root.rstrip("/")

    def take_in(dataset: str) -> None:
        _keep_raw(drops, root, dataset)
        _rebuild(spark, root, dataset)

    run_together({dataset: partial(take_in, dataset) for dataset in DATASETS})
    return run_checks_and_reports({name: clean_table(spark, root, name) for name in DATASETS}, f"{root}/reports")


def kept_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``layer``, ``table_name`` and ``rows`` of the nine tables and six reports below ``root``."""
    layers = {"raw": raw_lines, "rejected": rejected_lines, "clean": clean_table}
    counts = report_line_counts(spark, f"{root}/reports").select(F.lit("report").alias("layer"), F.col("report").alias("table_name"), "rows")
    for layer, read in layers.items():
        for name in DATASETS:
            row = read(spark, root, name).agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
            counts = counts.unionByName(row)
    return counts


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line, for example with ``spark-submit``."""
    parser = argparse.ArgumentParser(description="Take in delivered files, keep the clean tables current and write the six reports.")
    parser.add_argument("--drops", required=True, help="Parquet folder with the lines of newly delivered files")
    parser.add_argument("--root", required=True, help="folder that holds the job's tables and reports")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("telesight-delivery-job").getOrCreate()
    run_delivery_job(spark.read.schema(CSV_DROPS_SCHEMA).parquet(args.drops), args.root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
