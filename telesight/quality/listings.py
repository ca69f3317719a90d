"""Row-level views of the quality rules: which rows break them, and repeated ids.

These list offending rows for inspection; nothing is removed from the
source tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.address import ADDRESS_FORMAT_PATTERN
from telesight.operators.joins import parent_keys
from telesight.quality.suites import DATASETS

VIOLATION_COLUMNS = ("dataset", "rule", "column_name", "id")

NON_NEGATIVE_COLUMNS = {
    "staff_calls": ("calls_made", "calls_successful"),
    "staff_profile": ("sales_amount",),
    "telesales": ("age", "quantity"),
}


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Non-NULL key values held by more than one row, with their row count.

    Counting is partial per task before the shuffle, so a key held by a
    large share of the rows still moves one row per task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _flag_repeated(df: DataFrame, key: str = "id") -> DataFrame:
    flags = repeated_keys(df, key).select(key, F.lit(True).alias("_repeated"))
    return df.join(flags, on=key, how="left")


def _broken(table: DataFrame, dataset: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over ``table``: an array of the (rule, column) pairs each row breaks, exploded."""
    tags = [
        F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
        for rule, column, condition in checks
    ]
    broken = table.select(
        F.col("id").cast("long").alias("id"),
        F.filter(F.array(*tags), lambda t: t.isNotNull()).alias("_broken"),
    )
    exploded = broken.select("id", F.explode("_broken").alias("_b"))
    return exploded.select(
        F.lit(dataset).alias("dataset"), F.col("_b.rule").alias("rule"), F.col("_b.column_name").alias("column_name"), "id"
    )


def violation_rows(
    tables: Mapping[str, DataFrame],
    address_pattern: str = ADDRESS_FORMAT_PATTERN,
) -> DataFrame:
    """One row per (source row, broken rule): dataset, rule, column_name, id.

    Each table is read in one pass that tags every rule a row breaks; the
    repeated-id rule adds one partial-aggregated count of ids, and the
    foreign-key rule one outer join against the distinct staff ids.
    """
    calls, profile, sales = (tables[name] for name in DATASETS)
    is_null = F.col("id").isNull()
    repeated = F.coalesce(F.col("_repeated"), F.lit(False))

    def base(dataset: str) -> list[tuple[str, str, Column]]:
        checks = [("not_null", "id", is_null), ("unique", "id", repeated)]
        return checks + [("non_negative", c, F.col(c) < 0) for c in NON_NEGATIVE_COLUMNS[dataset]]

    calls_checks = base("staff_calls") + [
        ("calls_successful_le_calls_made", "calls_successful", F.col("calls_successful") > F.col("calls_made"))
    ]
    profile_checks = base("staff_profile") + [
        ("address_format", "address", ~F.col("address").rlike(address_pattern))
    ]
    staff_ids = parent_keys(calls, "id", "_staff_id")
    flagged_sales = _flag_repeated(sales).join(staff_ids, F.col("caller_id") == F.col("_staff_id"), "left")
    sales_checks = base("telesales") + [("foreign_key", "caller_id", F.col("_staff_id").isNull())]
    parts = [
        _broken(_flag_repeated(calls), "staff_calls", calls_checks),
        _broken(_flag_repeated(profile), "staff_profile", profile_checks),
        _broken(flagged_sales, "telesales", sales_checks),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_ids(df: DataFrame, dataset: str, key: str = "id") -> DataFrame:
    """Each non-NULL id on several rows: how many rows, and how many distinct whole rows.

    The repeated ids are found from the id column alone (counted partially
    per task); only the rows carrying them are then grouped by all their
    columns (NULL equal to NULL) and counted per id. The wide shuffle thus
    carries the repeated rows, not the whole table.
    """
    repeated = repeated_keys(df, key).select(key)
    per_row = (
        df.join(repeated, on=key, how="left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = per_row.groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.select(
        F.lit(dataset).alias("dataset"),
        F.col(key).cast("long").alias("id"),
        F.col("copies").cast("long"),
        F.col("distinct_rows").cast("long"),
    )


def duplicate_ids_listing(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_ids(tables[d], d) for d in DATASETS])
