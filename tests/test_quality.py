"""Data-quality rules, suites, the gate and the row-level listings."""

from __future__ import annotations

import logging
from collections import Counter

import pytest

from telesight.quality import listings, rules, suites
from telesight.sources.tables import STAFF_CALLS_SCHEMA, STAFF_PROFILE_SCHEMA, TELESALES_SCHEMA


def observed(spark, table_rows, schema, rule_list, dataset="t"):
    df = spark.createDataFrame(table_rows, schema)
    result = rules.findings({dataset: df}, rule_list).table.collect()
    return [(r.seq, r.observed, r.passed) for r in result]


def test_key_rule_counts_nulls_and_duplicates(spark):
    ids = [(None,), (None,), (1,), (1,), (1,)]
    got = observed(spark, ids, "id bigint", [rules.not_null(1, "t"), rules.unique(2, "t")])
    assert got == [(1, 2, False), (2, 3, False)]


@pytest.mark.parametrize("ids, ok", [([1, 2], True), ([1, 1], False), ([None, 2], False), ([], True)])
def test_key_rule_verdicts(spark, ids, ok):
    got = observed(spark, [(i,) for i in ids], "id bigint", [rules.not_null(1, "t"), rules.unique(2, "t")])
    assert all(p for *_, p in got) == ok


def test_row_count_rule(spark):
    assert observed(spark, [(1,), (2,)], "id bigint", [rules.row_count(1, "t", 2)]) == [(1, 2, True)]
    assert observed(spark, [(1,), (2,)], "id bigint", [rules.row_count(1, "t", 5)]) == [(1, 2, False)]


def test_non_negative_ignores_null_nan_and_zero(spark):
    values = [(10.0,), (5.0,), (0.0,), (None,), (float("nan"),)]
    assert observed(spark, values, "v double", [rules.non_negative(1, "t", "v")]) == [(1, 0, True)]
    assert observed(spark, values + [(-1.0,)], "v double", [rules.non_negative(1, "t", "v")]) == [(1, 1, False)]


def test_column_order_rule(spark):
    rule = [rules.not_greater(1, "t", "calls_successful", "calls_made")]
    schema = "calls_made int, calls_successful int"
    assert observed(spark, [(10, 8), (5, 5), (None, 9)], schema, rule) == [(1, 0, True)]
    assert observed(spark, [(5, 10)], schema, rule) == [(1, 1, False)]


def test_pattern_rule(spark):
    rule = [rules.matches_pattern(1, "t")]
    assert observed(spark, [("Duinrand, 19, 1976 BA",), (None,)], "address string", rule) == [(1, 0, True)]
    assert observed(spark, [("Duinrand zonder nummer",)], "address string", rule) == [(1, 1, False)]


def test_foreign_key_counts_orphan_rows(spark):
    child = spark.createDataFrame([(99,), (99,), (None,), (1,)], "caller_id bigint")
    parent = spark.createDataFrame([(1,), (1,)], "id bigint")
    rule = rules.foreign_key(1, "child", "caller_id", "parent")
    got = rules.findings({"child": child, "parent": parent}, [rule]).table.first()
    assert (got.observed, got.passed) == (3, False)
    assert got.message == "DATA QUALITY ISSUE: [child] 3 caller_id value(s) have no matching id in parent."


def _tables(spark, calls, profiles, sales):
    return {
        "staff_calls": spark.createDataFrame(calls, STAFF_CALLS_SCHEMA),
        "staff_profile": spark.createDataFrame(profiles, STAFF_PROFILE_SCHEMA),
        "telesales": spark.createDataFrame(sales, TELESALES_SCHEMA),
    }


def test_empty_tables_fail_only_the_row_counts(spark):
    result = suites.suite_findings(_tables(spark, [], [], [])).table.collect()
    assert [r.seq for r in result] == list(range(1, 18))
    assert [r.seq for r in result if not r.passed] == [7, 8, 9]


def test_suite_layout_and_messages(spark, caplog):
    calls = [(1, "IT", 10, 12), (None, "IT", -1, 0)]
    profiles = [(1, "A", "Straat 1, 1234 AB", -5.0)]
    sales = [(1, 7, "c", "r", -3, "NL", "P", 1), (1, 1, "c", "r", 20, "NL", "P", -2)]
    findings = suites.suite_findings(_tables(spark, calls, profiles, sales), expected_rows=(2, 1, 2))
    with caplog.at_level(logging.WARNING, logger="telesight.quality"):
        evaluated = suites.enforce(findings)
    table = {r.seq: (r.dataset, r.rule, r.column_name, r.observed, r.expected, r.passed) for r in evaluated}
    assert table[1] == ("staff_calls", "not_null", "id", 1, 0, False)
    assert table[6] == ("telesales", "unique", "id", 1, 0, False)
    assert table[7] == ("staff_calls", "row_count", None, 2, 2, True)
    assert table[10] == ("staff_calls", "non_negative", "calls_made", 1, 0, False)
    assert table[15] == ("telesales", "foreign_key", "caller_id", 1, 0, False)
    assert table[16] == ("staff_calls", "calls_successful_le_calls_made", "calls_successful", 2, 0, False)
    assert table[17] == ("staff_profile", "address_format", "address", 1, 0, False)
    messages = [r.getMessage() for r in caplog.records]
    assert messages[0] == "DATA QUALITY ISSUE: [staff_calls] Column 'id' has 1 NULL value(s)."
    assert "DATA QUALITY ISSUE: [staff_calls] 2 row(s) where calls_successful > calls_made." in messages
    assert "DATA QUALITY ISSUE: [staff_profile] 1 address(es) do not match the expected format." in messages
    assert "DATA QUALITY ISSUE: [telesales] Column 'age' has 1 negative value(s)." in messages


def test_halt_raises_for_lowest_failing_seq_after_all_warnings(spark, caplog):
    calls = [(1, "IT", 10, 12)]
    profiles = [(1, "A", "Straat, 1, 1234 AB", 5.0)]
    sales = [(1, 1, "c", "r", 20, "NL", "P", -2)]
    findings = suites.suite_findings(_tables(spark, calls, profiles, sales), expected_rows=(1, 1, 1))
    with caplog.at_level(logging.WARNING, logger="telesight.quality"), pytest.raises(suites.DataQualityError) as err:
        suites.enforce(findings, halt_on_failure=True)
    assert str(err.value) == "[telesales] Column 'quantity' has 1 negative value(s)."
    assert len(err.value.findings) == 17
    assert len(caplog.records) == 2


def test_warn_mode_raises_nothing(spark):
    findings = suites.suite_findings(_tables(spark, [(1, "IT", 1, 1), (1, "IT", 1, 1)], [], []))
    rows = suites.enforce(findings, halt_on_failure=False)
    assert not all(r.passed for r in rows)


def _brute_violations(calls, profiles, sales):
    import re

    pattern = re.compile(r"^[A-Za-z0-9 ]+,[ \t\n\x0b\f\r]*\d+,[ \t\n\x0b\f\r]*\d{4}[ \t\n\x0b\f\r][A-Z]{2}")
    out = []
    named = {"staff_calls": (calls, {"calls_made": 2, "calls_successful": 3}),
             "staff_profile": (profiles, {"sales_amount": 3}),
             "telesales": (sales, {"age": 4, "quantity": 7})}
    for d, (table, signed) in named.items():
        counts = Counter(r[0] for r in table if r[0] is not None)
        for r in table:
            if r[0] is None:
                out.append((d, "not_null", "id", None))
            elif counts[r[0]] > 1:
                out.append((d, "unique", "id", r[0]))
            for c, i in signed.items():
                if r[i] is not None and r[i] < 0:
                    out.append((d, "non_negative", c, r[0]))
    staff_ids = {r[0] for r in calls if r[0] is not None}
    for r in sales:
        if r[1] is None or r[1] not in staff_ids:
            out.append(("telesales", "foreign_key", "caller_id", r[0]))
    for r in calls:
        if r[2] is not None and r[3] is not None and r[3] > r[2]:
            out.append(("staff_calls", "calls_successful_le_calls_made", "calls_successful", r[0]))
    for r in profiles:
        if r[2] is not None and not pattern.match(r[2]):
            out.append(("staff_profile", "address_format", "address", r[0]))
    return out


def test_violation_rows_match_brute_force(spark):
    calls = [(1, "IT", 10, 12), (1, "IT", 10, 12), (None, None, -1, None), (2, "HR", None, 3), (3, "HR", 0, 0)]
    profiles = [(1, "A", "Straat, 1, 1234 AB", -1.0), (None, "B", None, None), (4, "C", "St. X, 1, 1234 AB", 2.0)]
    sales = [(10, 1, "c", "r", -1, "NL", "P", -3), (10, 5, "c", "r", 2, "NL", "P", 3), (None, None, None, None, None, None, None, None)]
    got = listings.violation_rows(_tables(spark, calls, profiles, sales)).collect()
    assert Counter(tuple(r) for r in got) == Counter(_brute_violations(calls, profiles, sales))


def test_duplicate_ids_listing(spark):
    calls = [(1, "IT", 1, 1), (1, "IT", 1, 1), (2, "IT", 1, 1), (2, None, 1, 1), (2, None, 1, 1), (None, "x", 1, 1), (None, "x", 1, 1), (3, "HR", 1, 1)]
    got = listings.duplicate_ids_listing(_tables(spark, calls, [], [])).collect()
    assert sorted(tuple(r) for r in got) == [("staff_calls", 1, 2, 1), ("staff_calls", 2, 3, 2)]
