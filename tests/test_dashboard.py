"""Dashboard totals against a plain Python count, and how they are counted."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from telesight.plans.dashboard import dashboard_totals
from telesight.sources.tables import STAFF_CALLS_SCHEMA, TELESALES_SCHEMA


def test_each_subtotal_counts_every_company_and_caller_once(spark, capsys):
    # Made-up sales, with missing values, callers in two departments and unknown ones.
    places, goods, firms = ("NL", "BE", None), ("Desk", "Lamp", None), ("a", "b", "c", None)
    sales = [(i, i % 7 or None, firms[i % 4], "r", 30, places[i % 3], goods[i // 5 % 3], None if i % 6 == 0 else i) for i in range(200)]
    staff = [(1, "IT", 1, 1), (1, "IT", 2, 1), (2, "HR", 1, 1), (2, "IT", 1, 1), (3, None, 1, 1), (4, "HR", 1, 1), (None, "HR", 1, 1)]
    want = defaultdict(lambda: ([], set(), set()))
    for (_, caller, firm, _, _, country, good, quantity), (staff_id, area, *_), covered in product(sales, staff, product((False, True), repeat=3)):
        if caller is not None and caller == staff_id:
            key = tuple(None if c else v for v, c in zip((country, area, good), covered, strict=True)) + covered
            quantities, companies, callers = want[key]
            quantities += [quantity] if quantity is not None else []
            companies |= {firm} - {None}
            callers.add(caller)
    totals = dashboard_totals(spark.createDataFrame(sales, TELESALES_SCHEMA), spark.createDataFrame(staff, STAFF_CALLS_SCHEMA))
    # Only the sums go through the cube: distinct values would multiply its rows before they are exchanged.
    totals.explain()
    assert capsys.readouterr().out.count("Expand") == 1
    got = {tuple(r)[:6]: tuple(r)[6:] for r in totals.collect()}
    assert got == {k: (sum(q) if q else None, len(companies), len(callers)) for k, (q, companies, callers) in want.items()}
