"""CSV scan and single-file export: round trip, order, replacement, empty tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from telesight.sources.csv_files import (
    count_csv_rows,
    latest_csv_version,
    read_csv,
    read_csv_inferred,
    read_csv_version,
    read_single_csv,
    write_csv_version,
    write_single_csv,
)
from telesight.sources.tables import STAFF_PROFILE_SCHEMA

# Invented profiles with commas, quotes, padding, tabs and NULLs.
PROFILES = [
    (3, "  Ann  ", 'Laan "Oost", 1, 1234 AB', 1.5),
    (1, "Bo\tb", None, 12345678.9),
    (2, None, "Plein, 2, 2345 BC, Stad", None),
    (None, "Åse", "Weg 3", -0.25),
]


def test_round_trip_keeps_values_and_order(spark, tmp_path):
    df = spark.createDataFrame(PROFILES, STAFF_PROFILE_SCHEMA)
    target = str(tmp_path / "profiles")
    path = write_single_csv(df, target, [F.col("id").asc_nulls_first()])
    assert path == os.path.join(target, "profiles.csv")
    assert sorted(os.listdir(target)) == ["profiles.csv"]
    back = read_single_csv(spark, target, STAFF_PROFILE_SCHEMA).collect()
    assert [tuple(r) for r in back] == sorted(PROFILES, key=lambda r: (r[0] is not None, r[0] or 0))


def test_empty_texts_nulls_and_line_breaks_stay_apart(spark, tmp_path):
    rows = [(1, "", None, 1.0), (2, None, "", None), (3, "two\nlines", 'a "b"\r\nc', 0.5), (4, '""', "\n", 2.0), (None, "", "", None)]
    df = spark.createDataFrame(rows, STAFF_PROFILE_SCHEMA)
    target = str(tmp_path / "odd")
    path = write_single_csv(df, target)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in read_single_csv(spark, target, STAFF_PROFILE_SCHEMA).collect()), key=key) == rows
    assert count_csv_rows(spark, path).first().rows == len(rows)


def test_header_and_quoting(spark, tmp_path):
    df = spark.createDataFrame(PROFILES[:1], STAFF_PROFILE_SCHEMA)
    target = str(tmp_path / "one")
    write_single_csv(df, target)
    with open(os.path.join(target, "one.csv"), encoding="utf-8") as f:
        text = f.read().splitlines()
    assert text == ["id,name,address,sales_amount", '3,  Ann  ,"Laan ""Oost"", 1, 1234 AB",1.5']


def test_rewrite_replaces_the_file(spark, tmp_path):
    target = str(tmp_path / "report")
    write_single_csv(spark.createDataFrame(PROFILES, STAFF_PROFILE_SCHEMA), target)
    write_single_csv(spark.createDataFrame(PROFILES[:1], STAFF_PROFILE_SCHEMA), target)
    assert os.listdir(target) == ["report.csv"]
    assert read_single_csv(spark, target, STAFF_PROFILE_SCHEMA).count() == 1


def test_empty_table_gives_header_only(spark, tmp_path):
    target = str(tmp_path / "empty")
    write_single_csv(spark.createDataFrame([], STAFF_PROFILE_SCHEMA), target)
    with open(os.path.join(target, "empty.csv"), encoding="utf-8") as f:
        assert f.read().strip() == "id,name,address,sales_amount"


def test_many_partitions_become_one_sorted_file(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=16).select(
        (F.col("id") * 7919 % 5000).alias("id"), F.lit("n").alias("name"), F.lit(None).cast("string").alias("address"),
        F.lit(1.0).alias("sales_amount"),
    )
    target = str(tmp_path / "big")
    write_single_csv(df, target, [F.col("id").asc()])
    back = read_single_csv(spark, target, STAFF_PROFILE_SCHEMA)
    assert [r.id for r in back.collect()] == list(range(5000))


def test_inferred_scan_types(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("id,amount,label\n1,2.5,a\n2,,b\n", encoding="utf-8")
    df = read_csv_inferred(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "amount": "double", "label": "string"}
    declared = read_csv(spark, str(path), "id bigint, amount double, label string")
    assert [tuple(r) for r in declared.collect()] == [(1, 2.5, "a"), (2, None, "b")]


def test_column_formats_avoid_exponent_notation(spark, tmp_path):
    df = spark.createDataFrame([("IT", 12345678.9), ("HR", None)], "area string, total double")
    target = str(tmp_path / "formatted")
    write_single_csv(df, target, [F.col("area")], column_formats={"total": "%.2f"})
    with open(os.path.join(target, "formatted.csv"), encoding="utf-8") as f:
        assert f.read().splitlines() == ["area,total", "HR,", "IT,12345678.90"]
    plain = str(tmp_path / "plain")
    write_single_csv(df, plain, [F.col("area")])
    with open(os.path.join(plain, "plain.csv"), encoding="utf-8") as f:
        assert f.read().splitlines()[2] == "IT,1.23456789E7"


def test_failed_export_leaves_previous_file(spark, tmp_path):
    target = str(tmp_path / "report")
    write_single_csv(spark.createDataFrame(PROFILES, STAFF_PROFILE_SCHEMA), target)
    with open(os.path.join(target, "report.csv"), encoding="utf-8") as f:
        before = f.read()
    failing = spark.range(1000).select(
        F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("stopped while writing"))).alias("id")
    )
    try:
        write_single_csv(failing, target)
    except Exception:
        pass
    else:
        raise AssertionError("the failing export should have raised")
    assert os.listdir(target) == ["report.csv"]
    with open(os.path.join(target, "report.csv"), encoding="utf-8") as f:
        assert f.read() == before
    scratch = spark.sparkContext.getCheckpointDir().replace("file:", "")
    assert not [d for d in os.listdir(scratch) if d.startswith("csv-export-")]


def test_parallel_versions_keep_order_and_switch_when_complete(spark, tmp_path):
    # Small data would be merged into one part; keep the partitions apart to see several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_parallel_versions(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _check_parallel_versions(spark, tmp_path):
    df = spark.range(0, 3000, numPartitions=6).select(
        (F.col("id") * 7 % 3000).alias("id"), F.lit("n").alias("name"), F.lit(None).cast("string").alias("address"),
        F.lit(1.0).alias("sales_amount"),
    )
    target = str(tmp_path / "big")
    first = write_csv_version(df, target, [F.col("id").asc()])
    parts = sorted(f for f in os.listdir(first) if f.startswith("part-"))
    assert len(parts) > 1
    ids = []
    for part in parts:
        with open(os.path.join(first, part), encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0] == "id,name,address,sales_amount"
        ids += [int(line.split(",")[0]) for line in lines[1:]]
    assert ids == list(range(3000))
    second = write_csv_version(df.where(F.col("id") < 10), target)
    assert latest_csv_version(spark, target).endswith(os.path.basename(second))
    assert read_csv_version(spark, target, STAFF_PROFILE_SCHEMA).count() == 10
    # An unfinished later version, as a stopped run leaves it, is not current.
    (tmp_path / "big" / "version=99999999999999999999-unfinished").mkdir()
    assert latest_csv_version(spark, target).endswith(os.path.basename(second))
    assert os.path.isdir(first)
