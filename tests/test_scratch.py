"""Shared scratch space, and files on a default file system that is not the local disk."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from telesight.plans.report_job import report_line_counts, run_checks_and_reports
from telesight.sources import files
from telesight.sources.csv_files import latest_csv_version, read_csv_version, read_single_csv, write_csv_version, write_single_csv
from telesight.sources.scratch import checkpoint_root, new_scratch_dir, remove_own_scratch
from telesight.sources.tables import STAFF_CALLS_SCHEMA, STAFF_PROFILE_SCHEMA, TELESALES_SCHEMA


@pytest.fixture
def other_default(spark, tmp_path):
    """The folder that holds /data of a made-up default file system, which paths without a scheme then name."""
    name = f"own{uuid.uuid4().hex}"  # Hadoop keeps a file system once opened under its name
    settings = {"fs.defaultFS": f"viewfs://{name}/", f"fs.viewfs.mounttable.{name}.link./data": f"file://{tmp_path}/store"}
    (tmp_path / "store").mkdir()
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield tmp_path / "store"
    for name in settings:
        spark.conf.unset(name)


def test_scratch_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_scratch_dir(spark, "probe"), new_scratch_dir(spark, "probe")
    assert a != b and a.startswith(root) and b.startswith(root)
    spark.range(3).write.parquet(a)
    assert files.exists(spark, a) and any(p.endswith("/_SUCCESS") for p in files.children(spark, a))
    remove_own_scratch(spark, a)
    assert not files.exists(spark, a) and files.children(spark, a) == []
    remove_own_scratch(spark, b)


def test_exports_go_to_the_default_file_system(spark, other_default):
    table = spark.range(5).select(F.col("id"), F.lit("n").alias("name"))
    for rows in (5, 3):  # the second export replaces the first
        assert write_single_csv(table.limit(rows), "/data/report", ["id"]) == "/data/report/report.csv"
        assert read_single_csv(spark, "/data/report", table.schema).count() == rows
    assert [p.name for p in (other_default / "report").iterdir() if not p.name.startswith(".")] == ["report.csv"]
    write_csv_version(table, "/data/large")
    assert latest_csv_version(spark, "/data/large").startswith(f"{spark.conf.get('fs.defaultFS')}data/large/version=")
    assert read_csv_version(spark, "/data/large", table.schema).count() == 5
    assert not os.path.exists("/data/report")


def test_the_report_job_writes_to_the_default_file_system(spark, other_default):
    tables = {
        "staff_calls": spark.createDataFrame([(1, "IT", 10, 9)], STAFF_CALLS_SCHEMA),
        "staff_profile": spark.createDataFrame([(1, "Ann", "Made Up 1, 1234 AB", 5.0)], STAFF_PROFILE_SCHEMA),
        "telesales": spark.createDataFrame([(1, 1, "c", "r", 30, "Netherlands", "Laptop", 2)], TELESALES_SCHEMA),
    }
    run_checks_and_reports(tables, "/data/reports")
    counts = {r.report: r.rows for r in report_line_counts(spark, "/data/reports").collect()}
    assert counts["it_data"] == counts["best_salesperson"] == 1 and len(counts) == 6
    assert (other_default / "reports" / "it_data" / "it_data.csv").exists()
