"""Product offers against a plain Python count of shared buyers."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from telesight.plans import product_offers
from telesight.sources.tables import TELESALES_SCHEMA, read_table


def expected_offers(rows, n=3):
    """company and rank to product and score, from (company, product, quantity) rows."""
    bought = defaultdict(set)
    for company, product, quantity in rows:
        if company is not None and product is not None and (quantity or 0) > 0:
            bought[company].add(product)
    buyers = Counter(p for basket in bought.values() for p in basket)
    common = Counter((p, q) for basket in bought.values() for p in basket for q in basket)
    offers = {}
    for company, basket in bought.items():
        scores = {p: round(sum(common[p, q] / math.sqrt(buyers[p] * buyers[q]) for q in basket), 9) for p in buyers if p not in basket}
        best = sorted(((-score, p) for p, score in scores.items() if score > 0))[:n]
        offers |= {(company, rank): (p, -score) for rank, (score, p) in enumerate(best, 1)}
    return offers


def as_offers(df):
    return {(r.company, r["rank"]): (r.product_sold, r.score) for r in df.collect()}


def sales_frame(spark, rows):
    sales = [(i, 1, company, "r", 30, "NL", product, quantity) for i, (company, product, quantity) in enumerate(rows)]
    return spark.createDataFrame(sales, TELESALES_SCHEMA)


def test_hand_stated_offers(spark):
    # Made-up sales: returns and missing values buy nothing, repeats count once.
    rows = [("a", "Desk", 1), ("a", "Lamp", 2), ("a", "Lamp", 5), ("b", "Desk", 1), ("b", "Lamp", 1), ("b", "Chair", 1),
            ("c", "Desk", 3), ("d", "Safe", 1), ("e", "Chair", -1), ("e", None, 1), (None, "Desk", 1), ("f", "Lamp", None)]
    assert as_offers(product_offers.next_product_offers(sales_frame(spark, rows))) == {
        ("a", 1): ("Chair", round(1 / math.sqrt(3) + 1 / math.sqrt(2), 9)),
        ("c", 1): ("Lamp", round(2 / math.sqrt(6), 9)),
        ("c", 2): ("Chair", round(1 / math.sqrt(3), 9)),
    }
    assert product_offers.next_product_offers(sales_frame(spark, [])).count() == 0


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_offers_match_python(spark, data_root, folder_name):
    sales = read_table(spark, os.path.join(data_root, folder_name), "telesales")
    want = expected_offers([tuple(r) for r in sales.select("company", "product_sold", "quantity").collect()])
    got = as_offers(product_offers.next_product_offers(sales))
    assert got.keys() == want.keys() and len(want) > 50
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], abs_tol=2e-9) for k in want)


def test_a_company_with_very_many_products_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(product_offers, "DEALT_TOGETHER", 20)
    rows = [("large", f"p{i:03d}", 1) for i in range(200)] + [(f"c{i}", f"p{j:03d}", 1) for i in range(30) for j in range(i, 230, 17)]
    sales = sales_frame(spark, rows)
    _, baskets = product_offers.company_baskets(sales)
    dealt = product_offers.dealt_baskets(baskets.where(F.col("company") == "large"))
    assert [len(r.part) for r in dealt.collect()] == [20] * 10
    assert dealt.select(F.spark_partition_id()).distinct().count() > 1
    got, want = as_offers(product_offers.next_product_offers(sales)), expected_offers(rows)
    assert got.keys() == want.keys() and all(math.isclose(got[k][1], want[k][1], abs_tol=2e-9) for k in want)


def test_scores_are_summed_where_they_are_made(spark, monkeypatch, capsys):
    rows = [(f"c{i}", f"p{j}", 1) for i in range(40) for j in range(i % 7, 20, 3)]
    sales = sales_frame(spark, rows)
    offers = product_offers.next_product_offers(sales)
    offers.explain()
    # Few pairs of products: no company's partial scores are exchanged.
    assert not re.search(r"hashpartitioning\(company_no#\d+L, other_no", capsys.readouterr().out)
    monkeypatch.setattr(product_offers, "FEW_PAIRS", 0)
    assert as_offers(offers).keys() == as_offers(product_offers.next_product_offers(sales)).keys() == expected_offers(rows).keys()
