"""Declarative data-quality rules and their findings table.

A rule states what to count and what count is expected. ``findings``
compiles all rules about one table into a single aggregate, so each table is
scanned once however many rules it has. A foreign-key rule counts child rows
per key and anti-joins them with the distinct parent keys. The counts are
summed partially before any shuffle, so a key that many rows share costs one
row per scan task. The result is a small table, one row
per rule:

``seq int, dataset string, rule string, column_name string,
observed bigint, expected bigint, passed boolean``.

NULL is handled the way the rules are stated: a comparison or pattern that
is NULL is not a violation, a NULL key is one distinct value for
uniqueness, and a NULL foreign key is an orphan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.functions.address import ADDRESS_FORMAT_PATTERN
from telesight.operators.aggregates import duplicates
from telesight.operators.joins import parent_keys

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

WARNING_PREFIX = "DATA QUALITY ISSUE: "


@dataclass(frozen=True)
class Rule:
    """One assertion: an aggregate over its dataset compared with ``expected``.

    ``count`` builds the aggregate expression. ``message`` is the warning
    text, with ``{observed}`` standing for the count. A rule with
    ``parent`` set is a foreign-key rule and is evaluated by an anti-join.
    """

    seq: int
    dataset: str
    rule: str
    column_name: str | None
    message: str
    count: Callable[[], Column] | None = None
    expected: int = 0
    parent: str | None = None
    parent_key: str | None = None

    def message_column(self, observed: Column) -> Column:
        before, _, after = self.message.partition("{observed}")
        return F.concat(F.lit(WARNING_PREFIX + before), observed.cast("string"), F.lit(after))


def not_null(seq: int, dataset: str, column: str = "id") -> Rule:
    return Rule(
        seq, dataset, "not_null", column,
        f"[{dataset}] Column '{column}' has {{observed}} NULL value(s).",
        count=lambda: F.count_if(F.col(column).isNull()),
    )


def unique(seq: int, dataset: str, column: str = "id") -> Rule:
    return Rule(
        seq, dataset, "unique", column,
        f"[{dataset}] Column '{column}' has {{observed}} duplicate value(s).",
        count=lambda: duplicates(column),
    )


def row_count(seq: int, dataset: str, expected: int) -> Rule:
    return Rule(
        seq, dataset, "row_count", None,
        f"[{dataset}] Expected {expected} rows, found {{observed}}.",
        count=lambda: F.count(F.lit(1)),
        expected=expected,
    )


def non_negative(seq: int, dataset: str, column: str) -> Rule:
    return Rule(
        seq, dataset, "non_negative", column,
        f"[{dataset}] Column '{column}' has {{observed}} negative value(s).",
        count=lambda: F.count_if(F.col(column) < F.lit(0)),
    )


def not_greater(seq: int, dataset: str, column: str, bound_column: str) -> Rule:
    """``column`` must not exceed ``bound_column`` where both are present."""
    return Rule(
        seq, dataset, f"{column}_le_{bound_column}", column,
        f"[{dataset}] {{observed}} row(s) where {column} > {bound_column}.",
        count=lambda: F.count_if(F.col(column) > F.col(bound_column)),
    )


def matches_pattern(
    seq: int, dataset: str, column: str = "address", pattern: str = ADDRESS_FORMAT_PATTERN,
    rule: str = "address_format",
    message: str = "[{dataset}] {{observed}} address(es) do not match the expected format.",
) -> Rule:
    """Non-NULL text in ``column`` must contain a match of ``pattern``."""
    return Rule(
        seq, dataset, rule, column,
        message.format(dataset=dataset),
        count=lambda: F.count_if(~F.col(column).rlike(pattern)),
    )


def foreign_key(seq: int, dataset: str, column: str, parent: str, parent_key: str = "id") -> Rule:
    """Every ``column`` value must be a non-NULL key of ``parent``; rows are counted."""
    return Rule(
        seq, dataset, "foreign_key", column,
        f"[{dataset}] {{observed}} {column} value(s) have no matching {parent_key} in {parent}.",
        parent=parent, parent_key=parent_key,
    )


def _rows(rules: Sequence[Rule], observed: Callable[[Rule], Column]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r.seq).cast("int").alias("seq"),
                    F.lit(r.dataset).alias("dataset"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(r.column_name).cast("string").alias("column_name"),
                    observed(r).cast("long").alias("observed"),
                    F.lit(r.expected).cast("long").alias("expected"),
                    r.message_column(observed(r)).alias("message"),
                )
                for r in rules
            ]
        )
    )


def _table_findings(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    counts = table.agg(*[r.count().alias(f"_r{r.seq}") for r in rules])
    return counts.select(_rows(rules, lambda r: F.col(f"_r{r.seq}")))


def _foreign_key_findings(child: DataFrame, parent: DataFrame, rule: Rule) -> DataFrame:
    per_key = child.groupBy(F.col(rule.column_name).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent_keys(parent, rule.parent_key, "_parent_key")
    orphans = per_key.join(keys, per_key["_key"] == keys["_parent_key"], "left_anti")
    counted = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_orphans"))
    return counted.select(_rows([rule], lambda r: F.col("_orphans")))


@dataclass
class Findings:
    """The lazily built findings of a set of rules over named tables."""

    table: DataFrame
    rules: list[Rule] = field(default_factory=list)


def findings(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> Findings:
    """Findings of ``rules`` over ``tables`` (dataset name to DataFrame), ordered by seq.

    Rules on the same dataset share one aggregate; each foreign-key rule adds
    one anti-join against the distinct parent keys. Columns are those of ``FINDINGS_SCHEMA``
    plus ``message``, the warning text.
    """
    parts: list[DataFrame] = []
    by_dataset: dict[str, list[Rule]] = {}
    for r in rules:
        if r.parent is None:
            by_dataset.setdefault(r.dataset, []).append(r)
    for dataset, group in by_dataset.items():
        parts.append(_table_findings(tables[dataset], group))
    for r in rules:
        if r.parent is not None:
            parts.append(_foreign_key_findings(tables[r.dataset], tables[r.parent], r))
    combined = reduce(DataFrame.unionByName, parts)
    table = combined.withColumn("passed", F.col("observed") == F.col("expected")).select(
        *FINDINGS_SCHEMA.fieldNames(), "message"
    )
    return Findings(table.orderBy("seq"), list(rules))
