"""What arrived: one row per delivered file, and the rows of each file's latest delivery.

Files are named ``<dataset>_<YYYYMMDD business date>_<serial>.csv``. A file
name delivered again arrives under a new ``drop_id`` with a later
``delivered_at``; its copies are numbered in delivery order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.functions.columns import as_column
from telesight.functions.csv_line import LAYOUTS, line_problems, parsed_columns, split_fields, without_carriage_return
from telesight.sources.delivered_lines import parse_delivered

# Delivered file names: dataset, business date as YYYYMMDD, serial number.
FILE_NAME_PATTERN = r"^(.+)_([0-9]{8})_([0-9]+)\.csv$"


def business_date(file_name: str | Column) -> Column:
    """The date in a delivered file's name, or NULL."""
    text = F.regexp_extract(as_column(file_name), FILE_NAME_PATTERN, 2)
    return F.when(text != F.lit(""), F.try_to_date(text, "yyyyMMdd"))


def _malformed_by_dataset(fields: Column) -> Column:
    """The malformed flag of a split line under its own dataset's layout; NULL for other datasets."""
    flag = None
    for dataset, layout in LAYOUTS.items():
        _, malformed = parsed_columns(fields, layout)
        condition = F.col("dataset") == F.lit(dataset)
        flag = F.when(condition, malformed) if flag is None else flag.when(condition, malformed)
    return flag


def delivered_files(drops: DataFrame) -> DataFrame:
    """Per delivered file: business date, delay, data and malformed lines, delivery number.

    One aggregate over the lines gives the per-file counts (partial per task,
    so a large file costs one row per task); the delivery number is then
    ranked over the few deliveries of each file name.
    """
    is_data = (F.col("line_no") > 1) & (F.col("line") != F.lit(""))
    lines = drops.select(
        "drop_id", "dataset", "file_name", "delivered_at",
        is_data.alias("_data"),
        split_fields(without_carriage_return("line")).alias("_fields"),
    )
    flagged = lines.select(
        "drop_id", "dataset", "file_name", "delivered_at", "_data",
        (F.col("_data") & _malformed_by_dataset(F.col("_fields"))).alias("_malformed"),
    )
    per_file = flagged.groupBy("drop_id", "dataset", "file_name").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count_if("_data").alias("data_lines"),
        F.count_if("_malformed").alias("malformed_lines"),
    )
    dated = business_date("file_name")
    order = Window.partitionBy("file_name").orderBy("delivered_at", "drop_id")
    return per_file.select(
        "drop_id",
        "dataset",
        "file_name",
        dated.alias("business_date"),
        "delivered_at",
        F.datediff(F.to_date("delivered_at"), dated).alias("delay_days"),
        "data_lines",
        "malformed_lines",
        F.row_number().over(order).alias("delivery_number"),
    )


def deliveries_by_month(files: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per dataset and business month: files, late files, redeliveries, data and malformed lines.

    ``files`` is the output of ``delivered_files``. A file is late when it
    arrived more than ``late_after_days`` days after its business date; a
    redelivery is any delivery of a file name after its first.
    """
    month = F.date_format("business_date", "yyyy-MM")
    return files.groupBy("dataset", month.alias("business_month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delay_days") > F.lit(late_after_days)).alias("late_files"),
        F.count_if(F.col("delivery_number") > 1).alias("redeliveries"),
        F.sum("data_lines").alias("data_lines"),
        F.sum("malformed_lines").alias("malformed_lines"),
    )


def latest_deliveries(drops: DataFrame) -> DataFrame:
    """The lines of each file name's latest delivery: latest ``delivered_at``, then largest ``drop_id``.

    The latest delivery is found with one row per file and task, so only
    delivery numbers meet the lines in the join.
    """
    newest = drops.groupBy("file_name").agg(F.max(F.struct("delivered_at", "drop_id")).alias("_latest"))
    return drops.join(newest.select("file_name", F.col("_latest.drop_id").alias("drop_id")), ["file_name", "drop_id"], "left_semi")


def latest_delivery_rows(drops: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of ``dataset`` from the latest delivery of each file name only."""
    return parse_delivered(latest_deliveries(drops.where(F.col("dataset") == F.lit(dataset))), dataset)


def current_rows(drops: DataFrame, dataset: str, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Every data line of each file's latest delivery as a typed row.

    Returns ``drop_id``, ``line_no``, ``file_name``, the columns of ``drops``
    named in ``keep``, ``id``, the dataset's other ``columns`` (default: all)
    and ``malformed``.
    """
    return typed_rows(latest_deliveries(drops.where(F.col("dataset") == F.lit(dataset))), dataset, columns, keep)


def typed_rows(lines: DataFrame, dataset: str, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Every given data line as a typed row, with the columns that ``current_rows`` has."""
    wanted = [field.name for field in LAYOUTS[dataset] if field.name != "id" and (columns is None or field.name in columns)]
    rows = parse_delivered(lines, dataset, keep=["file_name", *keep])
    # Filters aren't moved across this step. Spark would otherwise put the whole parsing of a line into a filter,
    # once for every column that the filter looks at.
    return rows.select(F.inline(F.array(F.struct("drop_id", "line_no", "file_name", *keep, "id", *wanted, "malformed"))))


def accepted(rows: DataFrame) -> DataFrame:
    """The well-formed ``current_rows`` that have an id; an id may still occur several times."""
    return rows.where(~F.col("malformed") & F.col("id").isNotNull()).drop("malformed")


def rejected(rows: DataFrame) -> DataFrame:
    """The ``current_rows`` that are malformed or have no id."""
    return rows.where(F.col("malformed") | F.col("id").isNull())


def newest_row_per_id(rows: DataFrame) -> DataFrame:
    """Of the ``accepted`` rows that share an id, the one of the greatest file name, then the greatest line number.

    File names start with the business date after the dataset's name, so a
    file that arrives late does not replace the row of a later date. Each
    task first reduces its rows to one per id, so an id that fills many lines
    costs one row per task.
    """
    others = [c for c in rows.columns if c not in ("id", "file_name", "line_no")]
    newest = F.max(F.struct("file_name", "line_no", *others)).alias("_newest")
    return rows.groupBy("id").agg(newest).select("_newest.*", "id").select(*rows.columns)


def malformed_lines(drops: DataFrame) -> DataFrame:
    """Every malformed data line, once per problem, for fixing deliveries.

    ``problem`` is ``field_count`` for a line with too few or too many
    fields, or the name of a number column whose field does not parse. Each
    line is split once and checked against its own dataset's layout in the
    same pass.
    """
    lines = drops.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select(
        "drop_id", "dataset", "file_name", "line_no", "line",
        split_fields(without_carriage_return("line")).alias("_fields"),
    )
    found = None
    for dataset, layout in LAYOUTS.items():
        names = F.array(*[F.when(condition, F.lit(name)) for name, condition in line_problems(F.col("_fields"), layout)])
        problems = F.filter(names, lambda p: p.isNotNull())
        condition = F.col("dataset") == F.lit(dataset)
        found = F.when(condition, problems) if found is None else found.when(condition, problems)
    exploded = lines.select(
        "drop_id", "dataset", "file_name", "line_no", F.size("_fields").alias("fields"), "line",
        F.explode(found).alias("problem"),
    )
    return exploded.select("drop_id", "dataset", "file_name", "line_no", "problem", "fields", "line")


def current_from_month_end(drops: DataFrame, dataset: str) -> tuple[DataFrame, int | None]:
    """At which month ends a delivery was the latest of its file; months are numbered from year 0, in UTC.

    Returns ``file_name``, ``drop_id``, ``known_from`` and ``known_until`` (the
    first month end at which a later delivery counts, NULL for none) of the
    deliveries that were ever current, and the month of the last delivery
    (None without deliveries).
    """
    arrived = F.col("delivered_at")
    if drops.schema["delivered_at"].dataType == T.TimestampType():
        arrived = F.to_utc_timestamp(arrived, F.current_timezone())
    deliveries = drops.where(F.col("dataset") == F.lit(dataset)).groupBy("file_name", "drop_id").agg(F.max("delivered_at").alias("delivered_at"))
    months = deliveries.withColumn("known_from", 12 * F.year(arrived) + F.month(arrived) - 1)
    in_order = Window.partitionBy("file_name").orderBy("delivered_at", "drop_id")
    spans = months.withColumn("known_until", F.lead("known_from").over(in_order)).drop("delivered_at")
    last = months.agg(F.max("known_from")).first()[0]
    return spans.where("known_until IS NULL OR known_until > known_from"), last
