"""The standard assertions on the telesales datasets, and the gate that acts on them.

The basic suite (seq 1-14) checks keys, row counts and signs; the
intermediate suite (seq 15-17) checks the caller foreign key, call counts and
the address layout. Together they need one aggregate per table plus one
anti-join.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from telesight.functions.address import ADDRESS_FORMAT_PATTERN
from telesight.quality.rules import (
    FINDINGS_SCHEMA,
    WARNING_PREFIX,
    Findings,
    Rule,
    findings,
    foreign_key,
    matches_pattern,
    non_negative,
    not_greater,
    not_null,
    row_count,
    unique,
)

log = logging.getLogger("telesight.quality")

DATASETS = ("staff_calls", "staff_profile", "telesales")
DEFAULT_EXPECTED_ROWS = (1000, 1000, 10000)


class DataQualityError(Exception):
    """A failed assertion in halt mode. ``findings`` holds every evaluated row."""

    def __init__(self, message: str, findings_rows: Sequence[Row] = ()):
        super().__init__(message)
        self.findings = list(findings_rows)


def basic_rules(expected_rows: Sequence[int] = DEFAULT_EXPECTED_ROWS) -> list[Rule]:
    """Fourteen assertions: NULL and duplicate ids, row counts, non-negative numbers."""
    calls, profile, sales = DATASETS
    rules: list[Rule] = []
    for i, dataset in enumerate(DATASETS):
        rules.append(not_null(1 + 2 * i, dataset))
        rules.append(unique(2 + 2 * i, dataset))
    for i, (dataset, expected) in enumerate(zip(DATASETS, expected_rows)):
        rules.append(row_count(7 + i, dataset, expected))
    signed = [
        (calls, "calls_made"),
        (calls, "calls_successful"),
        (profile, "sales_amount"),
        (sales, "age"),
        (sales, "quantity"),
    ]
    for i, (dataset, column) in enumerate(signed):
        rules.append(non_negative(10 + i, dataset, column))
    return rules


def intermediate_rules(address_pattern: str = ADDRESS_FORMAT_PATTERN) -> list[Rule]:
    """Three assertions across columns and tables."""
    calls, profile, sales = DATASETS
    return [
        foreign_key(15, sales, "caller_id", calls),
        not_greater(16, calls, "calls_successful", "calls_made"),
        matches_pattern(17, profile, "address", address_pattern),
    ]


def suite_findings(
    tables: Mapping[str, DataFrame],
    basic: bool = True,
    intermediate: bool = True,
    expected_rows: Sequence[int] = DEFAULT_EXPECTED_ROWS,
    address_pattern: str = ADDRESS_FORMAT_PATTERN,
) -> Findings:
    rules: list[Rule] = []
    if basic:
        rules += basic_rules(expected_rows)
    if intermediate:
        rules += intermediate_rules(address_pattern)
    return findings(tables, rules)


def enforce(result: Findings, halt_on_failure: bool = False, logger: logging.Logger = log) -> list[Row]:
    """Evaluate the findings with one action, warn about each failure in seq order.

    In halt mode, raise ``DataQualityError`` for the failure with the lowest
    seq after every warning has been logged. Returns the findings rows, one
    per rule, so their number is bounded by the rule set, not by the data.
    """
    rows = sorted(result.table.collect(), key=lambda r: r.seq)
    failed = [r for r in rows if not r.passed]
    for r in failed:
        logger.warning(r.message)
    if halt_on_failure and failed:
        raise DataQualityError(failed[0].message[len(WARNING_PREFIX):], rows)
    return rows


def findings_frame(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Evaluated findings rows as a DataFrame with the findings schema."""
    return spark.createDataFrame(
        [tuple(r[c] for c in FINDINGS_SCHEMA.fieldNames()) for r in rows], FINDINGS_SCHEMA
    )
