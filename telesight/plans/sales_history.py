"""Reports over time from delivered files: who worked where, and what was sold when.

All take the raw delivered lines (``csv_drops``) and use the latest delivery
of each file, so a late or repeated delivery changes nothing but what it
brings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesight.operators.history import validity_stretches, value_on_date
from telesight.sources.deliveries import accepted, business_date, current_from_month_end, current_rows, newest_row_per_id, typed_rows


def first_of_month(date: str) -> Column:
    return F.trunc(date, "month")


def _dated(rows: DataFrame) -> DataFrame:
    """Add ``business_date``, the date in the file name, and leave out rows without one."""
    return rows.withColumn("business_date", business_date("file_name")).where(F.col("business_date").isNotNull())


def staff_area_history(drops: DataFrame) -> DataFrame:
    """Per employee and unbroken stretch in one department: ``id``, ``area``, ``valid_from`` and ``valid_to``.

    Of several rows for one employee and business date, the one of the
    greatest file name, then line number, counts. Files without a date in
    their name are left out.
    """
    rows = _dated(accepted(current_rows(drops, "staff_calls", ["area"])))
    daily = rows.groupBy("id", "business_date").agg(F.max(F.struct("file_name", "line_no", "area")).alias("last"))
    return validity_stretches(daily.select("id", "business_date", "last.area"), "id", "business_date", "area")


def dated_sales(drops: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per sale id with the given ``columns`` and ``business_date``, the date of the file it comes from.

    Files without a date in their name are left out.
    """
    return _dated(newest_row_per_id(accepted(current_rows(drops, "telesales", columns))))


def monthly_department_sales(drops: DataFrame) -> DataFrame:
    """Units sold per month and department of the caller on the day of the sale, with the change from the month before.

    Sales are summed per caller and day before they meet the department
    history, so a caller who makes most sales brings one row per day.
    """
    per_day = dated_sales(drops, ["caller_id", "quantity"]).groupBy("caller_id", "business_date").agg(F.sum("quantity").alias("quantity"))
    history = staff_area_history(drops).withColumnRenamed("id", "caller_id")
    placed = value_on_date(per_day, history, "caller_id", "business_date", "area")
    monthly = placed.groupBy(first_of_month("business_date").alias("month"), "area").agg(F.sum("quantity").alias("quantity"))
    before = F.lag(F.struct("month", "quantity")).over(Window.partitionBy("area").orderBy("month"))
    return monthly.withColumn("_before", before).select(
        "month", "area", "quantity",
        F.when(F.col("_before.month") == F.add_months("month", -1), F.col("quantity") - F.col("_before.quantity")).alias("change"),
    )


def customer_retention(drops: DataFrame) -> DataFrame:
    """Of the companies that first bought in a month (their ``cohort``), how many are ``active`` in each month since.

    A company is active in a month with a sale of a quantity above 0. Months
    without activity are listed with 0, up to the last month in which any
    company is active.
    """
    bought = dated_sales(drops, ["company", "quantity"]).where((F.col("quantity") > 0) & F.col("company").isNotNull())
    # A company has at most one entry per calendar month, however often it buys.
    months = bought.groupBy("company").agg(F.collect_set(first_of_month("business_date")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per pair of months.
    last = F.max("month").over(Window.partitionBy(F.lit(1)))
    cohorts = active.withColumn("_last", last).where("cohort = month").select(
        "cohort", F.explode(F.sequence("cohort", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"), F.col("active").alias("cohort_size")
    )
    return cohorts.join(active, ["cohort", "month"], "left").fillna(0, ["active"])


def sales_restatements(drops: DataFrame) -> DataFrame:
    """How many units each month had sold as known at every month end, and how much that changed since the month end before.

    A delivery counts from the end of the month (UTC) in which it arrives until
    a later one replaces its file. Each sale id is first reduced to one row per
    span of month ends, so an id that fills many lines costs no more than the
    pairs of months.
    """
    spans, last = current_from_month_end(drops, "telesales")
    rows = accepted(typed_rows(drops.join(spans, ["file_name", "drop_id"]), "telesales", ["quantity"], keep=["known_from", "known_until"]))
    newest = F.max(F.struct("file_name", "line_no", "quantity")).alias("newest")
    per_span = rows.groupBy("id", "known_from", "known_until").agg(newest)
    until = F.coalesce(F.col("known_until") - 1, F.lit(last).cast("int"))
    known = per_span.select("id", "newest", F.explode(F.sequence("known_from", until)).alias("known"))
    sales = _dated(known.groupBy("id", "known").agg(F.max("newest").alias("newest")).select("known", "newest.*"))
    monthly = sales.groupBy("known", first_of_month("business_date").alias("month")).agg(F.sum("quantity").alias("quantity"))
    before = F.lag(F.struct("known", "quantity")).over(Window.partitionBy("month").orderBy("known"))
    return monthly.withColumn("_before", before).select(
        F.last_day(F.make_date(F.floor(F.col("known") / 12).cast("int"), F.col("known") % 12 + 1, F.lit(1))).alias("known_by"), "month", "quantity",
        F.when(F.col("_before.known") == F.col("known") - 1, F.col("quantity") - F.col("_before.quantity")).alias("restated"),
    )
