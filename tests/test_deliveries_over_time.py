"""Department history, monthly sales and the delivery job, on made-up deliveries with hand-stated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from telesight.operators.history import validity_stretches, value_on_date
from telesight.plans import delivery_job, sales_history
from telesight.sources.tables import CSV_DROPS_SCHEMA, read_table

HEADERS = {
    "staff_calls": "id,area,calls_made,calls_successful",
    "staff_profile": "id,name,address,sales_amount",
    "telesales": "id,caller_id,company,recipient,age,country,product_sold,quantity",
}
START = datetime(2026, 1, 1)


def delivery(drop_id, dataset, day, lines, serial=1, at=None):
    """The rows of one delivered file; ``at`` is the day it arrives, counted from the first of January."""
    name, when = f"{dataset}_{day}_{serial}.csv", START + timedelta(days=at if at is not None else drop_id)
    return [(drop_id, dataset, name, when, i, line) for i, line in enumerate([HEADERS[dataset], *lines], 1)]


def frame(spark, *deliveries):
    return spark.createDataFrame([row for rows in deliveries for row in rows], CSV_DROPS_SCHEMA)


CALLS = (
    delivery(1, "staff_calls", "20260101", ["1,IT,5,1", "2,HR,5,1", "3,,5,1", "x,IT,1,1", ",IT,1,1", "4,IT,5"]),
    delivery(2, "staff_calls", "20260110", ["1,HR,5,1", "2,HR,5,1", "3,IT,5,1"]),
    delivery(3, "staff_calls", "20260120", ["1,IT,5,1", "3,,5,1"]),
    # Two files of one day: the row of the greater name, then of the later line, counts.
    delivery(4, "staff_calls", "20260201", ["2,Games,5,1", "2,IT,5,1"], serial=2),
    delivery(5, "staff_calls", "20260201", ["2,Finance,5,1"], serial=1),
)

HISTORY = {
    (1, "IT", date(2026, 1, 1), date(2026, 1, 10)),
    (1, "HR", date(2026, 1, 10), date(2026, 1, 20)),
    (1, "IT", date(2026, 1, 20), None),
    (2, "HR", date(2026, 1, 1), date(2026, 2, 1)),
    (2, "IT", date(2026, 2, 1), None),
    (3, None, date(2026, 1, 1), date(2026, 1, 10)),
    (3, "IT", date(2026, 1, 10), date(2026, 1, 20)),
    (3, None, date(2026, 1, 20), None),
}


def test_area_history_folds_unchanged_areas(spark):
    rows = sales_history.staff_area_history(frame(spark, *CALLS)).collect()
    assert len(rows) == len(HISTORY) and {tuple(r) for r in rows} == HISTORY


def test_area_history_ignores_order_and_repeats_of_deliveries(spark):
    again = [(9, *row[1:3], START + timedelta(days=90), *row[4:]) for row in CALLS[1]]
    rows = sales_history.staff_area_history(frame(spark, again, *reversed(CALLS))).collect()
    assert len(rows) == len(HISTORY) and {tuple(r) for r in rows} == HISTORY


def test_a_corrected_delivery_replaces_the_first(spark):
    corrected = delivery(9, "staff_calls", "20260110", ["1,IT,5,1"])
    rows = sales_history.staff_area_history(frame(spark, *CALLS, corrected)).collect()
    assert {tuple(r) for r in rows if r.id == 1} == {(1, "IT", date(2026, 1, 1), None)}


def test_history_of_an_empty_table(spark):
    empty = spark.createDataFrame([], CSV_DROPS_SCHEMA)
    assert sales_history.staff_area_history(empty).collect() == []
    assert sales_history.monthly_department_sales(empty).collect() == []


SALES = (
    delivery(11, "telesales", "20260105", ["1,1,c,r,30,NL,Laptop,10", "2,2,c,r,30,NL,Laptop,1", "3,8,c,r,30,NL,Laptop,4", "4,,c,r,30,NL,Laptop,5"]),
    # The day of a change counts for the new department.
    delivery(12, "telesales", "20260110", ["5,1,c,r,30,NL,Laptop,7", "6,3,c,r,30,NL,Laptop,", "2,2,c,r,30,NL,Laptop,2"]),
    delivery(13, "telesales", "20260203", ["7,1,c,r,30,NL,Laptop,4", "8,2,c,r,30,NL,Laptop,-1", "9,3,c,r,30,NL,Laptop,"]),
    delivery(14, "telesales", "20260401", ["10,1,c,r,30,NL,Laptop,6", "11,1,c,r,30,NL,bad,row,6"]),
)


def test_sales_count_for_the_department_of_their_day(spark):
    jan, feb, april = date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1)
    rows = {(r.month, r.area): (r.quantity, r.change) for r in sales_history.monthly_department_sales(frame(spark, *CALLS, *SALES)).collect()}
    assert rows == {
        (jan, "IT"): (10, None),  # the sale of employee 3 has no quantity, but 10 of employee 1
        (jan, "HR"): (7 + 2, None),  # sale 2 was sent again with another quantity
        (jan, None): (4 + 5, None),  # a caller without history, and none at all
        (feb, "IT"): (4 - 1, -7),
        (feb, None): (None, None),
        (april, "IT"): (6, None),  # nothing to compare with in March
    }


def test_companies_that_come_back(spark):
    # Made-up sales: c returns in April, d in no month, e only sends goods back; March has no buyers.
    sold = lambda drop_id, day, *sales: delivery(drop_id, "telesales", day, [f"{i},1,{company},r,30,NL,Desk,{n}" for i, company, n in sales])
    files = (
        sold(1, "20260105", (1, "c", 2), (2, "c", 1), (3, "d", 1), (4, "e", -1), (5, "", 9)),
        sold(2, "20260220", (6, "f", 1), (7, "d", 0)),
        sold(3, "20260401", (8, "c", 1), (9, "f", 3), (10, "g", 1)),
    )
    jan, feb, march, april = (date(2026, m, 1) for m in (1, 2, 3, 4))
    want = [(jan, jan, 2, 2), (jan, feb, 2, 0), (jan, march, 2, 0), (jan, april, 2, 1), (feb, feb, 1, 1), (feb, march, 1, 0), (feb, april, 1, 1), (april, april, 1, 1)]
    again = [(9, *row[1:3], START + timedelta(days=300), *row[4:]) for row in files[0]]
    for frames in (files, (again, *reversed(files))):
        assert sorted(tuple(r) for r in sales_history.customer_retention(frame(spark, *frames)).collect()) == want
    assert sales_history.customer_retention(frame(spark)).collect() == []


def test_month_figures_as_known_at_every_month_end(spark):
    # Made-up deliveries; ``at`` counts days from the first of January, so 31 is in February, 59 in March and 90 in April.
    sale = lambda i, n: f"{i},1,c,r,30,NL,Desk,{n}"
    files = (
        delivery(1, "telesales", "20260105", [sale(1, 10), sale(2, 5)], at=5),
        delivery(2, "telesales", "20260120", [sale(3, 1)], at=40),  # late
        delivery(3, "telesales", "20260105", [sale(1, 7), sale(2, 5)], at=95),  # corrected
        delivery(4, "telesales", "20260105", [sale(1, 7), sale(2, 5)], at=96),  # the same again
        delivery(5, "telesales", "20260210", [sale(2, 4), sale(4, "")], at=97),  # sale 2 is moved to February
    )
    end = {m: date(2026, m + 1, 1) - timedelta(days=1) for m in (1, 2, 3, 4)}
    jan, feb = date(2026, 1, 1), date(2026, 2, 1)
    want = {(end[1], jan, 15, None), (end[2], jan, 16, 1), (end[3], jan, 16, 0), (end[4], jan, 8, -8), (end[4], feb, 4, None)}
    rows = sales_history.sales_restatements(frame(spark, *files)).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert sales_history.sales_restatements(frame(spark)).collect() == []


def test_last_known_figures_are_those_of_the_monthly_sales(spark, data_root):
    for folder in ("odd", "sf0.001"):
        drops = read_table(spark, f"{data_root}/{folder}", "csv_drops")
        restated = sales_history.sales_restatements(drops).collect()
        last = max(r.known_by for r in restated)
        totals = {r.month: r.n for r in sales_history.monthly_department_sales(drops).groupBy("month").agg(F.sum("quantity").alias("n")).collect()}
        assert {r.month: r.quantity for r in restated if r.known_by == last} == totals


def test_every_point_of_a_busy_key_meets_one_stretch(spark):
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(300)]
    dated = spark.createDataFrame([(1, d, f"v{i // 7}") for i, d in enumerate(days[50:])], "key long, day date, value string")
    stretches = validity_stretches(dated, "key", "day", "value")
    assert stretches.count() == len({i // 7 for i in range(250)})
    points = spark.createDataFrame([(1, d, i) for i, d in enumerate(days)] + [(None, days[0], -1), (2, days[0], -2)], "key long, day date, n long")
    got = {r.n: r.value for r in value_on_date(points, stretches, "key", "day", "value").collect()}
    assert got == {i: f"v{(i - 50) // 7}" if i >= 50 else None for i in range(300)} | {-1: None, -2: None}


PROFILES = (delivery(21, "staff_profile", "20260101", ["1,Ann,Laan 1 1234 AB,9.5", "2,Bo,Laan 2 1234 AB,oops", ""]),)


def kept(spark, root):
    """Everything the job keeps but the raw lines."""
    tables = {}
    for name in delivery_job.DATASETS:
        tables["clean", name] = sorted(map(str, delivery_job.clean_table(spark, root, name).collect()))
        tables["rejected", name] = sorted((r.file_name, r.line_no, r.line, r.malformed) for r in delivery_job.rejected_lines(spark, root, name).collect())
    return tables


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("delivered"))
    delivery_job.run_delivery_job(frame(spark, *CALLS, *SALES, *PROFILES), root)
    return root


def test_delivery_job_keeps_clean_rejected_and_raw_rows(spark, first_run):
    counts = {(r.layer, r.table_name): r.rows for r in delivery_job.kept_row_counts(spark, first_run).collect()}
    assert len(counts) == 15
    assert [counts["raw", n] for n in delivery_job.DATASETS] == [19, 4, 16]
    assert {r.id: r.area for r in delivery_job.clean_table(spark, first_run, "staff_calls").collect()} == {1: "IT", 2: "IT", 3: None}
    assert {r.id: r.quantity for r in delivery_job.clean_table(spark, first_run, "telesales").collect()} == {
        1: 10, 2: 2, 3: 4, 4: 5, 5: 7, 6: None, 7: 4, 8: -1, 9: None, 10: 6
    }
    rejected = {(r.line, r.malformed) for n in delivery_job.DATASETS for r in delivery_job.rejected_lines(spark, first_run, n).collect()}
    assert rejected == {("x,IT,1,1", True), (",IT,1,1", False), ("4,IT,5", True), ("2,Bo,Laan 2 1234 AB,oops", True), ("11,1,c,r,30,NL,bad,row,6", True)}


def test_order_and_repeats_of_deliveries_change_only_raw(spark, first_run, tmp_path):
    before = kept(spark, first_run)
    late = str(tmp_path / "late")
    for batch in (SALES[2:], PROFILES + CALLS[3:], CALLS[:3] + SALES[:2]):  # the same files, taken in over three runs
        delivery_job.run_delivery_job(frame(spark, *batch), late)
    assert kept(spark, late) == before
    again = [(99, *row[1:3], START + timedelta(days=200), *row[4:]) for row in SALES[1]]
    for _ in range(2):  # a file delivered again; then the run is repeated, which adds nothing
        delivery_job.run_delivery_job(frame(spark, again), late)
        assert kept(spark, late) == before
        assert delivery_job.raw_lines(spark, late, "telesales").count() == 16 + 4
