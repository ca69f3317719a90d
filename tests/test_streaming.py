"""Streams fed in two deliveries, with a restart, end equal to the batch results."""

from __future__ import annotations

import time
import os
import random
from datetime import datetime

import pytest

from conftest import assert_same_rows
from telesight.plans import reports
from telesight.quality import suites
from telesight.sources.tables import CSV_DROPS_SCHEMA, STAFF_CALLS_SCHEMA, STAFF_PROFILE_SCHEMA, TELESALES_SCHEMA
from telesight.streaming.ingest import main as ingest_main
from telesight.streaming.ingest import read_landing, start_delivered_ingest
from telesight.streaming.leaders import (
    current_country_leaders,
    current_top_products,
    sales_stream,
    start_country_leaders,
    start_top_products,
)
from telesight.streaming.publish import completed_epoch_folders, publish_epoch, read_latest
from telesight.streaming.sales_checks import sales_check_findings, start_sales_checks


def invented_tables(spark):
    rnd = random.Random(7)
    calls = [(i, rnd.choice(["IT", "HR", "Games", None]), 10, 5) for i in range(1, 30)] + [(3, "IT", 10, 5), (None, "IT", 1, 1)]
    profiles = [(i, rnd.choice(["Sam", "Kim", "Ana", None]), "a", 1.0) for i in range(1, 30)] + [(4, "Ana", "b", 2.0)]
    countries = ["Netherlands", "Belgium", "NL", None]
    sales = []
    for i in range(400):
        sale_id = None if i % 97 == 0 else i % 350
        caller = None if i % 53 == 0 else rnd.randint(1, 35)
        qty = None if i % 31 == 0 else rnd.randint(-3, 20)
        sales.append((sale_id, caller, "c", "r", rnd.randint(-1, 60), rnd.choice(countries), f"P{rnd.randint(1, 6)}", qty))
    return (
        spark.createDataFrame(calls, STAFF_CALLS_SCHEMA),
        spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA),
        spark.createDataFrame(sales, TELESALES_SCHEMA),
    )


def deliver_in_pieces(sales, root, pieces=4):
    staged = os.path.join(root, "pieces")
    sales.repartition(pieces).write.parquet(staged)
    files = sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.startswith("part-"))
    watched = os.path.join(root, "incoming")
    os.makedirs(watched)
    return files, watched


def copy_into(files, watched, start):
    for i, src in enumerate(files, start=start):
        with open(src, "rb") as f, open(os.path.join(watched, f"delivery-{i:04d}.parquet"), "wb") as g:
            g.write(f.read())


def run_twice(files, watched, run):
    half = len(files) // 2
    copy_into(files[:half], watched, 0)
    run()
    copy_into(files[half:], watched, half)
    run()


@pytest.fixture
def tables(spark):
    return invented_tables(spark)


def test_country_leaders_stream_equals_batch(spark, tables, tmp_path):
    _, profile, sales = tables
    files, watched = deliver_in_pieces(sales, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(files, watched, lambda: start_country_leaders(sales_stream(spark, watched), profile, out, ckpt).awaitTermination())
    got = current_country_leaders(spark, out).collect()
    want = reports.country_leaders(sales, profile).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_top_products_stream_equals_batch(spark, tables, tmp_path):
    calls, _, sales = tables
    files, watched = deliver_in_pieces(sales, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(files, watched, lambda: start_top_products(sales_stream(spark, watched), calls, out, ckpt).awaitTermination())
    got = current_top_products(spark, out).collect()
    want = reports.top_products(sales, calls).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_quality_counts_stream_equals_batch(spark, tables, tmp_path):
    calls, profile, sales = tables
    files, watched = deliver_in_pieces(sales, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(files, watched, lambda: start_sales_checks(sales_stream(spark, watched), calls, out, ckpt).awaitTermination())
    got = {r.seq: tuple(r) for r in sales_check_findings(spark, out).collect()}
    batch = suites.suite_findings({"staff_calls": calls, "staff_profile": profile, "telesales": sales})
    want = {r.seq: tuple(r)[:7] for r in batch.table.collect() if r.seq in got}
    assert sorted(got) == [5, 6, 9, 13, 14, 15]
    assert got == want


def test_quality_counts_of_an_unfinished_batch_do_not_show(spark, tables, tmp_path):
    calls, _, sales = tables
    files, watched = deliver_in_pieces(sales, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert sales_check_findings(spark, out).collect() == []
    copy_into(files[:2], watched, 0)
    start_sales_checks(sales_stream(spark, watched), calls, out, ckpt).awaitTermination()
    before = sales_check_findings(spark, out).collect()
    # What a stop between the two steps of the next batch leaves: its ids, but no counts.
    publish_epoch(spark.range(10_000, 10_100), f"{out}/ids", 1)
    assert sales_check_findings(spark, out).collect() == before
    first = spark.read.parquet(*files[:2])
    observed = {r.seq: r.observed for r in before}
    assert observed[9] == first.count() and observed[6] == first.count() - first.select("id").distinct().count()


def test_ingest_command_line(spark, tmp_path):
    at = datetime(2026, 4, 2)
    # Invented delivery: a header, two good lines and one short line.
    lines = ["id,area,calls_made,calls_successful", "1,IT,10,5", "2,HR,4,4", "3,Games"]
    df = spark.createDataFrame(
        [(7, "staff_calls", "staff_calls_20260401_1.csv", at, i + 1, line) for i, line in enumerate(lines)],
        CSV_DROPS_SCHEMA,
    )
    watched = str(tmp_path / "incoming")
    df.coalesce(1).write.parquet(watched)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    assert ingest_main(["--drops", watched, "--landing", landing, "--checkpoint", ckpt, "--dataset", "staff_calls"]) == 0
    got = sorted(tuple(r) for r in read_landing(spark, landing).collect())
    assert got == [(7, 2, 1, "IT", 10, 5, False), (7, 3, 2, "HR", 4, 4, False), (7, 4, 3, "Games", None, None, True)]


def test_readers_skip_attempts_without_success_marker(spark, tmp_path):
    root = str(tmp_path / "published")
    publish_epoch(spark.createDataFrame([(1,)], "v int"), root, 0)
    publish_epoch(spark.createDataFrame([(2,)], "v int"), root, 1)
    # A half-written attempt of a later epoch, as a crash mid-write leaves it: no success marker.
    broken = tmp_path / "published" / "epoch=000000000002" / "attempt=unfinished"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert len(completed_epoch_folders(spark, root)) == 2
    assert [r.v for r in read_latest(spark, root, "v int").collect()] == [2]


def test_a_late_file_with_an_old_modification_time_is_read(spark, tmp_path):
    drops, paths = tmp_path / "drops", [str(tmp_path / x) for x in ("landing", "checkpoint")]
    drops.mkdir()
    for n, age in enumerate((0, 30 * 86400)):
        source = str(tmp_path / f"made-{n}")
        stamp = datetime(2026, 1, 1)
        rows = [(n, "telesales", "telesales_20260101_1.csv", stamp, i, line) for i, line in enumerate(["id,caller_id,company,recipient,age,country,product_sold,quantity", f"{n},1,a,b,30,c,d,2"], 1)]
        spark.createDataFrame(rows, CSV_DROPS_SCHEMA).coalesce(1).write.parquet(source)
        part = next(f for f in os.listdir(source) if f.endswith(".parquet"))
        target = drops / f"{n}.parquet"
        target.write_bytes((tmp_path / f"made-{n}" / part).read_bytes())
        os.utime(target, (time.time() - age,) * 2)
        start_delivered_ingest(spark, str(drops), *paths).awaitTermination()
    assert sorted(r.id for r in read_landing(spark, paths[0]).collect()) == [0, 1]
