"""The six reports on small made-up staff and sales tables, plus their edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telesight.plans import reports
from telesight.sources.tables import STAFF_CALLS_SCHEMA, STAFF_PROFILE_SCHEMA, TELESALES_SCHEMA

# Made up for these tests; the expected results below are worked out by hand.
CALLS = [
    (11, "IT", 200, 170),
    (12, "IT", 40, 31),
    (13, "Finance", 90, 81),
    (14, "Marketing", 25, 10),
    (15, "Marketing", 80, 64),
    (16, "Support", 30, 6),
]
PROFILES = [
    (11, "Tjitske Wolda", "Turfsingel, 61, 9711 VK", 41250.5),
    (12, "Ravi Bos", "Zonnedauw, 8, 6534 XL", 18800.0),
    (13, "Imke Terpstra", "Grachtzijde, 204, 3511 NR", 52000.25),
    (14, "Noor Haas", "Beukenpad, 33, 7314 PW", 9900.0),
    (15, "Cem Yildiz", "Wilgenstee, 2, 8243 RT", 27300.0),
    (16, "Jelle Mol", "Duinrand, 19, 1976 BA", 4100.0),
]
SALES = [
    (501, 13, "Zeewier BV", "Ottilie", 44, "Netherlands", "Monitor", 7),
    (502, 13, "Kaasmakerij", "Bram", 61, "Netherlands", "Keyboard", 9),
    (503, 11, "Fietshal", "Saar", 29, "Netherlands", "Monitor", 4),
    (504, 12, "Fietshal", "Saar", 29, "Netherlands", "Monitor", 6),
    (505, 15, "Brouwhuis", "Leopold", 52, "Belgium", "Webcam", 11),
    (506, 16, "Glasatelier", "Mette", 37, "Denmark", "Keyboard", 2),
    (507, 11, "Lodge Nord", "Aksel", 48, "Denmark", "Monitor", 5),
    (508, 15, "Tuinderij", "Fenna", 33, "Netherlands", "Webcam", 3),
]


@pytest.fixture
def tables(spark):
    calls = spark.createDataFrame(CALLS, STAFF_CALLS_SCHEMA)
    profile = spark.createDataFrame(PROFILES, STAFF_PROFILE_SCHEMA)
    sales = spark.createDataFrame(SALES, TELESALES_SCHEMA)
    return calls, profile, sales, reports.staff_rows(calls, profile)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_sellers_in_order(tables):
    *_, staff = tables
    out = reports.top_sellers(staff)
    assert out.columns == ["id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"]
    assert [r[0] for r in rows(out)] == [11, 12]


def test_mailing_list(tables):
    *_, staff = tables
    assert sorted(rows(reports.mailing_list(staff))) == [("Beukenpad, 33,", "7314 PW"), ("Wilgenstee, 2,", "8243 RT")]


def test_department_summary(tables):
    *_, staff = tables
    assert rows(reports.department_summary(staff)) == [
        ("Finance", 52000.25, "90.00%"),
        ("IT", 60050.5, "83.75%"),
        ("Marketing", 37200.0, "70.48%"),
        ("Support", 4100.0, "20.00%"),
    ]


def test_top_performers(tables):
    *_, staff = tables
    assert rows(reports.top_performers(staff)) == [
        ("Finance", "Imke Terpstra", "90.00%", 52000.25, 1),
        ("IT", "Tjitske Wolda", "85.00%", 41250.5, 1),
        ("IT", "Ravi Bos", "77.50%", 18800.0, 2),
        ("Marketing", "Cem Yildiz", "80.00%", 27300.0, 1),
    ]


def test_top_products(tables):
    calls, _, sales, _ = tables
    assert rows(reports.top_products(sales, calls)) == [
        ("Finance", "Keyboard", 9, 1),
        ("Finance", "Monitor", 7, 2),
        ("IT", "Monitor", 10, 1),
        ("Marketing", "Webcam", 3, 1),
    ]


def test_country_leaders(tables):
    _, profile, sales, _ = tables
    assert rows(reports.country_leaders(sales, profile)) == [
        ("Belgium", "Cem Yildiz", 11),
        ("Denmark", "Tjitske Wolda", 5),
        ("Netherlands", "Imke Terpstra", 16),
    ]


def test_bonus_winner(tables):
    *_, staff = tables
    assert rows(reports.bonus_winner(reports.top_performers(staff))) == [("Finance", "Imke Terpstra", "90.00%", 52000.25, 1)]


def _staff(spark, calls, profiles=None):
    calls_df = spark.createDataFrame(calls, STAFF_CALLS_SCHEMA)
    if profiles is None:
        profiles = [(c[0], f"name{c[0]}", "Straat, 1, 1234 AB", 100.0) for c in calls]
    return reports.staff_rows(calls_df, spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA))


def test_exactly_75_percent_is_excluded(spark):
    staff = _staff(spark, [(1, "IT", 100, 75), (2, "IT", 100, 76)])
    assert [r.name for r in reports.top_performers(staff).collect()] == ["name2"]


def test_zero_calls_give_null_rate_and_no_performer(spark):
    staff = _staff(spark, [(1, "HR", 0, 0), (2, "IT", 10, 9)])
    summary = dict((r.area, r.call_success_rate) for r in reports.department_summary(staff).collect())
    assert summary == {"HR": None, "IT": "90.00%"}
    assert [r.area for r in reports.top_performers(staff).collect()] == ["IT"]


def test_pooled_rate_is_not_mean_of_rates(spark):
    staff = _staff(spark, [(1, "IT", 1, 1), (2, "IT", 9, 0)])
    assert reports.department_summary(staff).first().call_success_rate == "10.00%"


def test_percent_rounding_of_summary(spark):
    staff = _staff(spark, [(1, "A", 32, 1), (2, "B", 160, 23)])
    assert [r.call_success_rate for r in reports.department_summary(staff).collect()] == ["3.12%", "14.37%"]


def test_ties_at_the_cut_keep_every_tied_row(spark):
    calls = [(i, "IT", 1, 1) for i in range(1, 6)]
    totals = [9, 8, 7, 7, 6]
    sales = [(i, i, "c", "r", 30, "Netherlands", f"P{i}", q) for i, q in enumerate(totals, start=1)]
    out = reports.top_products(spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(calls, STAFF_CALLS_SCHEMA))
    assert [(r.total_quantity, r.rank) for r in out.collect()] == [(9, 1), (8, 2), (7, 3), (7, 3)]


def test_gap_after_a_tie(spark):
    calls = [(i, "IT", 1, 1) for i in range(1, 5)]
    sales = [(i, i, "c", "r", 30, "Netherlands", f"P{i}", q) for i, q in enumerate([9, 9, 9, 8], start=1)]
    out = reports.top_products(spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(calls, STAFF_CALLS_SCHEMA))
    assert [(r.total_quantity, r.rank) for r in out.collect()] == [(9, 1), (9, 1), (9, 1)]


def test_top_100_cut_takes_lowest_ids_among_ties(spark):
    calls = [(i, "IT", 10, 5) for i in range(101, 0, -1)]
    staff = _staff(spark, calls)
    ids = [r.id for r in reports.top_sellers(staff).collect()]
    assert ids == list(range(1, 101))


def test_shared_name_merges_in_country_leaders(spark):
    profiles = [(1, "Sam", "a", 1.0), (2, "Sam", "b", 1.0), (3, "Kim", "c", 1.0)]
    sales = [(1, 1, "c", "r", 30, "NL", "P", 6), (2, 2, "c", "r", 30, "NL", "P", 6), (3, 3, "c", "r", 30, "NL", "P", 10)]
    out = reports.country_leaders(
        spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA)
    )
    assert rows(out) == [("NL", "Sam", 12)]


def test_leader_with_null_totals_only_when_all_null(spark):
    profiles = [(1, "A", "a", 1.0), (2, "B", "b", 1.0), (3, "C", "c", 1.0)]
    sales = [
        (1, 1, "c", "r", 30, "X", "P", None),
        (2, 2, "c", "r", 30, "X", "P", 1),
        (3, 3, "c", "r", 30, "Y", "P", None),
    ]
    out = reports.country_leaders(
        spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA)
    )
    assert rows(out) == [("X", "B", 1), ("Y", "C", None)]


def test_duplicate_staff_id_counts_its_sales_twice(spark):
    calls = [(1, "IT", 10, 5), (1, "IT", 10, 5)]
    sales = [(1, 1, "c", "r", 30, "Netherlands", "Laptop", 4)]
    out = reports.top_products(spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(calls, STAFF_CALLS_SCHEMA))
    assert rows(out) == [("IT", "Laptop", 8, 1)]
    staff = _staff(spark, calls, [(1, "n", "a", 50.0)])
    assert reports.department_summary(staff).first().total_sales_amount == 100.0


def test_null_area_is_its_own_group_and_sorts_first(spark):
    staff = _staff(spark, [(1, None, 10, 9), (2, "IT", 10, 9)])
    assert [r.area for r in reports.department_summary(staff).collect()] == [None, "IT"]
    assert [r.area for r in reports.top_performers(staff).collect()] == [None, "IT"]


def test_empty_tables_give_empty_reports(spark):
    calls = spark.createDataFrame([], STAFF_CALLS_SCHEMA)
    profile = spark.createDataFrame([], STAFF_PROFILE_SCHEMA)
    sales = spark.createDataFrame([], TELESALES_SCHEMA)
    staff = reports.staff_rows(calls, profile)
    for df in [
        reports.top_sellers(staff),
        reports.mailing_list(staff),
        reports.department_summary(staff),
        reports.top_performers(staff),
        reports.top_products(sales, calls),
        reports.country_leaders(sales, profile),
    ]:
        assert df.count() == 0


def test_country_leaders_can_keep_namesakes_apart(spark):
    profiles = [(1, "Sam", "a", 1.0), (2, "Sam", "b", 1.0)]
    sales = [(1, 1, "c", "r", 30, "NL", "P", 6), (2, 2, "c", "r", 30, "NL", "P", 5)]
    out = reports.country_leaders(
        spark.createDataFrame(sales, TELESALES_SCHEMA),
        spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA),
        by=("caller_id", "name"),
    )
    assert rows(out) == [("NL", 1, "Sam", 6)]


def test_orphan_sales_by_country_sums_to_orphan_count(spark):
    calls = spark.createDataFrame([(1, "IT", 1, 1), (1, "IT", 1, 1), (None, "IT", 1, 1)], STAFF_CALLS_SCHEMA)
    sales = spark.createDataFrame(
        [(1, 99, "c", "r", 1, "NL", "P", 2), (2, 99, "c", "r", 1, "NL", "P", 3), (3, None, "c", "r", 1, None, "P", None),
         (4, 1, "c", "r", 1, "NL", "P", 7)],
        TELESALES_SCHEMA,
    )
    got = sorted(rows(reports.orphan_sales_by_country(sales, calls)), key=lambda r: str(r[0]))
    assert got == [("NL", 2, 5), (None, 1, None)]


def test_per_caller_presum_matches_plain_join(spark):
    calls = spark.createDataFrame([(1, "IT", 1, 1), (1, "IT", 1, 1), (2, "HR", 1, 1)], STAFF_CALLS_SCHEMA)
    sales = spark.createDataFrame(
        [(i, 1 + i % 3, "c", "r", 1, "Netherlands", f"P{i % 4}", (i % 7) - 2 if i % 5 else None) for i in range(60)],
        TELESALES_SCHEMA,
    )
    fast = rows(reports.top_products(sales, calls, n=100))
    joined = sales.where(F.col("country") == "Netherlands").join(calls, sales.caller_id == calls.id)
    slow = joined.groupBy("area", "product_sold").agg(F.sum("quantity").alias("t")).collect()
    assert sorted((r[0], r[1], r[2]) for r in fast) == sorted(
        (r.area, r.product_sold, r.t) for r in slow
    )


def test_leaders_without_groups(spark):
    from telesight.operators.ranking import group_leaders

    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, None)], "id int, v double")
    assert sorted(r.id for r in group_leaders(df, [], "v").collect()) == [2, 3]
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v double")
    assert sorted(r.id for r in group_leaders(nulls, [], "v").collect()) == [1, 2]
    empty = spark.createDataFrame([], "id int, v double")
    assert group_leaders(empty, [], "v").count() == 0
