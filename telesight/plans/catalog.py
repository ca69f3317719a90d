"""Ready-made queries over a folder of the telesales tables.

Each function takes a session and the folder holding ``staff_calls``,
``staff_profile``, ``telesales`` and ``csv_drops`` as Parquet, reads the
tables it needs and returns a lazy DataFrame. Check queries that log their
warnings evaluate the findings (one small row per assertion) and return them
as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.functions import address, ratios
from telesight.functions.address import ADDRESS_FORMAT_PATTERN, postcode, street_part
from telesight.functions.ratios import percent_text, safe_ratio
from telesight.operators import aggregates, joins, ranking, rows, sketches
from telesight.plans import dashboard, delivery_job, product_offers, reports, sales_history
from telesight.quality import listings, suites
from telesight.quality.rules import findings, foreign_key
from telesight.sources.csv_files import read_single_csv, write_single_csv
from telesight.sources.deliveries import deliveries_by_month, delivered_files, latest_delivery_rows, malformed_lines
from telesight.sources.delivered_lines import parse_delivered
from telesight.sources.scratch import new_scratch_dir
from telesight.sources.tables import read_table

DATASETS = suites.DATASETS


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in DATASETS}


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_rows(read_table(spark, folder, "staff_calls"), read_table(spark, folder, "staff_profile"))


# Data-quality checks -------------------------------------------------------


def check_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: NULL ids and duplicate ids (NULL counting as one value)."""
    parts = [
        read_table(spark, folder, d).agg(
            F.lit(d).alias("dataset"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            aggregates.duplicates("id").alias("duplicate_ids"),
        )
        for d in DATASETS
    ]
    combined = reduce(DataFrame.unionByName, parts)
    return combined.withColumn("passed", (F.col("null_ids") == 0) & (F.col("duplicate_ids") == 0))


def check_row_count(
    spark: SparkSession, folder: str, expected=suites.DEFAULT_EXPECTED_ROWS
) -> DataFrame:
    """Per table: all rows against the expected count."""
    parts = [
        read_table(spark, folder, d).agg(
            F.lit(d).alias("dataset"),
            F.count(F.lit(1)).alias("observed"),
            F.lit(e).cast("long").alias("expected"),
        )
        for d, e in zip(DATASETS, expected)
    ]
    combined = reduce(DataFrame.unionByName, parts)
    return combined.withColumn("passed", F.col("observed") == F.col("expected"))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Per checked numeric column: values below zero (NULL and NaN are not)."""
    parts = []
    for d in DATASETS:
        columns = listings.NON_NEGATIVE_COLUMNS[d]
        counts = read_table(spark, folder, d).agg(
            *[F.count_if(F.col(c) < 0).alias(c) for c in columns]
        )
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(d).alias("dataset"),
                                F.lit(c).alias("column_name"),
                                F.col(c).alias("violations"),
                            )
                            for c in columns
                        ]
                    )
                )
            )
        )
    combined = reduce(DataFrame.unionByName, parts)
    return combined.withColumn("passed", F.col("violations") == 0)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows whose caller is NULL or not an id of the call table."""
    rule = foreign_key(15, "telesales", "caller_id", "staff_calls")
    result = findings(_tables(spark, folder), [rule]).table
    return result.select(F.col("observed").alias("orphan_rows"), "passed")


def check_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """Call rows with more successful calls than calls made."""
    calls = read_table(spark, folder, "staff_calls")
    counted = calls.agg(F.count_if(F.col("calls_successful") > F.col("calls_made")).alias("violations"))
    return counted.withColumn("passed", F.col("violations") == 0)


def check_pattern(spark: SparkSession, folder: str, pattern: str = ADDRESS_FORMAT_PATTERN) -> DataFrame:
    """Non-NULL addresses that do not start with street, number and postcode."""
    profile = read_table(spark, folder, "staff_profile")
    counted = profile.agg(F.count_if(~F.col("address").rlike(pattern)).alias("violations"))
    return counted.withColumn("passed", F.col("violations") == 0)


def check_suite_basic(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen basic assertions; each failure is logged as a warning."""
    evaluated = suites.enforce(suites.suite_findings(_tables(spark, folder), intermediate=False))
    return suites.findings_frame(spark, evaluated)


def check_suite_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """The three cross-column and cross-table assertions; failures are logged."""
    evaluated = suites.enforce(suites.suite_findings(_tables(spark, folder), basic=False))
    return suites.findings_frame(spark, evaluated)


def quality_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """The logged warning text of each failed assertion, by seq."""
    evaluated = suites.enforce(suites.suite_findings(_tables(spark, folder)))
    failed = [(r.seq, r.message) for r in evaluated if not r.passed]
    return spark.createDataFrame(failed, "seq int, message string")


def violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row that breaks a rule, once per broken rule, for inspection."""
    return listings.violation_rows(_tables(spark, folder))


def duplicate_ids_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Each id held by several rows of a table, with its copies and distinct whole rows."""
    return listings.duplicate_ids_listing(_tables(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All sales rows, and those with a negative quantity."""
    sales = read_table(spark, folder, "telesales")
    return aggregates.count_rows(sales, F.col("quantity") < 0, "negative_quantity")


def count_distinct_with_null(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sale ids (NULL counting as one) and the duplicate count they imply."""
    sales = read_table(spark, folder, "telesales")
    return sales.agg(
        aggregates.distinct_with_null("id").alias("distinct_ids"),
        aggregates.duplicates("id").alias("duplicates"),
    )


# Delivered files -------------------------------------------------------------


def csv_ingest_staff_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call-count rows from every delivered call-count line, malformed lines flagged."""
    return parse_delivered(read_table(spark, folder, "csv_drops"), "staff_calls")


def csv_ingest_staff_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profile rows from every delivered profile line, malformed lines flagged."""
    return parse_delivered(read_table(spark, folder, "csv_drops"), "staff_profile")


def csv_ingest_telesales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows from every delivered sales line, malformed lines flagged."""
    return parse_delivered(read_table(spark, folder, "csv_drops"), "telesales")


def delivered_files_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: business date, delay in days, data and malformed lines, delivery number."""
    return delivered_files(read_table(spark, folder, "csv_drops"))


def late_deliveries_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and business month: files, late files, redeliveries and malformed lines."""
    return deliveries_by_month(delivered_files(read_table(spark, folder, "csv_drops")))


def malformed_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed delivered line with each of its problems."""
    return malformed_lines(read_table(spark, folder, "csv_drops"))


def latest_delivery_telesales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows from the latest delivery of each sales file only."""
    return latest_delivery_rows(read_table(spark, folder, "csv_drops"), "telesales")


def staff_area_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which department each employee belonged to and when."""
    return sales_history.staff_area_history(read_table(spark, folder, "csv_drops"))


def monthly_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per month and the department the caller belonged to on the day, with the change from the month before."""
    return sales_history.monthly_department_sales(read_table(spark, folder, "csv_drops"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the companies that first bought in a month, how many bought again in each month after."""
    return sales_history.customer_retention(read_table(spark, folder, "csv_drops"))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's units sold as known at every month end, and the change since the month end before."""
    return sales_history.sales_restatements(read_table(spark, folder, "csv_drops"))


def delivered_reports_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take all delivered files through to the six reports; returns the rows of every table kept on the way."""
    root = root or new_scratch_dir(spark, "delivered")
    delivery_job.run_delivery_job(read_table(spark, folder, "csv_drops"), root)
    return delivery_job.kept_row_counts(spark, root)


def csv_report_sink(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Export the department summary as one CSV file and read that file back."""
    summary = reports.department_summary(_staff(spark, folder))
    root = output_root or new_scratch_dir(spark, "reports")
    target = f"{root.rstrip('/')}/department_breakdown"
    write_single_csv(summary, target, reports.area_order())
    return read_single_csv(spark, target, summary.schema)


# Operators on the tables -----------------------------------------------------


def join_shared_key(spark: SparkSession, folder: str) -> DataFrame:
    """The staff rows: call counts and profiles joined on their shared id."""
    return _staff(spark, folder)


def join_mapped_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sales joined to their caller's call-count row, keeping both keys and the department."""
    return joins.join_mapped_key(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls"))


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with their caller's name looked up from the profiles."""
    return joins.join_lookup(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_profile"))


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose caller is NULL or not in the call-count table."""
    return joins.join_anti(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls"))


def group_multi_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: sales amount, calls made and successful calls of the staff rows."""
    return aggregates.group_sums(
        _staff(spark, folder),
        "area",
        {
            "sum_sales_amount": "sales_amount",
            "sum_calls_made": "calls_made",
            "sum_calls_successful": "calls_successful",
        },
    )


def group_composite_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per customer country and product."""
    sales = read_table(spark, folder, "telesales")
    return aggregates.group_sums(sales, ["country", "product_sold"], {"total_quantity": "quantity"})


def group_ratio_of_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled call success rate per department."""
    calls = read_table(spark, folder, "staff_calls")
    return aggregates.ratio_of_sums(calls, "area", "calls_successful", "calls_made", "success_rate")


def top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, staff rows ranked up to 3 by success rate, then sales amount."""
    ranked = reports.ranked_performers(_staff(spark, folder), threshold=None, n=3)
    return ranked.select("area", "id", "rate", "sales_amount", "rank")


def top_n_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the products ranked up to 3 by units sold."""
    sales = read_table(spark, folder, "telesales")
    return ranking.top_n_by_total(sales, "country", "product_sold", "quantity", 3, "total_quantity")


def group_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, every caller tied for the most units sold."""
    sales = read_table(spark, folder, "telesales")
    totals = aggregates.group_sums(sales, ["country", "caller_id"], {"total_quantity": "quantity"})
    return ranking.group_leaders(totals, "country", "total_quantity")


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 profiles with the highest sales amount, ties broken by id."""
    profile = read_table(spark, folder, "staff_profile")
    order = [F.col("sales_amount").desc_nulls_last(), F.col("id").asc_nulls_last()]
    return ranking.top_k(profile, order, 100)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The profile id, renamed caller_id, and the name."""
    return rows.project_columns(read_table(spark, folder, "staff_profile"), [("id", "caller_id"), "name"])


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Call-count rows with their success rate and its percentage text appended."""
    calls = read_table(spark, folder, "staff_calls")
    rate = safe_ratio("calls_successful", "calls_made")
    return calls.withColumns({"success_rate": rate, "success_rate_pct": percent_text(rate)})


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Call-count rows of the IT department, spelled exactly."""
    return rows.filter_equals(read_table(spark, folder, "staff_calls"), "area", "IT")


def filter_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with a negative sales amount."""
    return rows.filter_threshold(read_table(spark, folder, "staff_profile"), "sales_amount", "<", 0)


def filter_column_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Call-count rows with more successful calls than calls made."""
    calls = read_table(spark, folder, "staff_calls")
    return calls.where(F.col("calls_successful") > F.col("calls_made"))


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sales without an id."""
    return read_table(spark, folder, "telesales").where(F.col("id").isNull())


def filter_regex_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose address does not start with street, number and postcode."""
    profile = read_table(spark, folder, "staff_profile")
    return rows.filter_regex_mismatch(profile, "address", ADDRESS_FORMAT_PATTERN)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Call-count rows ordered by department, then id, NULLs first."""
    calls = read_table(spark, folder, "staff_calls")
    return calls.orderBy(F.col("area").asc_nulls_first(), F.col("id").asc_nulls_first())


def regex_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile address with its first postcode."""
    profile = read_table(spark, folder, "staff_profile")
    return profile.select("id", "address", postcode("address").alias("zip_code"))


def regex_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile address with its street part (postcodes removed, punctuation tidied)."""
    profile = read_table(spark, folder, "staff_profile")
    return profile.select("id", "address", street_part("address").alias("street_address"))


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with postcode and street part appended."""
    return address.split_address(read_table(spark, folder, "staff_profile"))


def row_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Call-count rows with their success rate."""
    calls = read_table(spark, folder, "staff_calls")
    return calls.select(
        "id", "calls_made", "calls_successful", safe_ratio("calls_successful", "calls_made").alias("success_rate")
    )


def round_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with the sales amount rounded to cents."""
    profile = read_table(spark, folder, "staff_profile")
    return profile.select("id", "sales_amount", ratios.round_amount("sales_amount").alias("sales_amount_rounded"))


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee id with its success rate as percentage text."""
    calls = read_table(spark, folder, "staff_calls")
    rate = safe_ratio("calls_successful", "calls_made")
    return calls.select("id", percent_text(rate).alias("success_rate_pct"))


def approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct callers per customer country."""
    sales = read_table(spark, folder, "telesales")
    return sketches.approx_distinct(sales, "country", "caller_id", "distinct_callers")


# Reports -----------------------------------------------------------------------


def report_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 IT staff rows with the highest sales amount."""
    return reports.top_sellers(_staff(spark, folder))


def report_mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Street part and postcode of every Marketing staff row."""
    return reports.mailing_list(_staff(spark, folder))


def mailing_list_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing staff rows whose address holds no postcode."""
    return reports.mailing_list_unparsed(_staff(spark, folder))


def report_department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: total sales amount and pooled call success rate."""
    return reports.department_summary(_staff(spark, folder))


def department_summary_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """The department summary with area spellings folded into their department."""
    return reports.department_summary_normalised(_staff(spark, folder))


def report_top_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, the top three employees above a 75% success rate."""
    return reports.top_performers(_staff(spark, folder))


def bonus_winner(spark: SparkSession, folder: str) -> DataFrame:
    """The top performer with the highest sales amount."""
    return reports.bonus_winner(reports.top_performers(_staff(spark, folder)))


def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, the three products sold most to the Netherlands."""
    return reports.top_products(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls"))


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and department, the three products sold most."""
    return reports.top_products_per_country(
        read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls")
    )


def report_country_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the salesperson names with the most units sold."""
    return reports.country_leaders(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_profile"))


def country_leaders_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the employee ids tied for the largest total quantity; namesakes stay apart."""
    return reports.country_leaders(
        read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_profile"), by=("caller_id", "name")
    )


def caller_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and sale rows per employee with a profile."""
    return reports.caller_sales_totals(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_profile"))


def next_product_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer company, the three products it has not bought that best match what it has."""
    return product_offers.next_product_offers(read_table(spark, folder, "telesales"))


def orphan_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, sale rows and units without a known caller."""
    return reports.orphan_sales_by_country(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls"))


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff row: calls, success rate, sales amount and what the employee sold."""
    return reports.employee_scorecard(_staff(spark, folder), read_table(spark, folder, "telesales"))


def address_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile: postcode, street part and whether the address layout is valid."""
    return reports.address_audit(read_table(spark, folder, "staff_profile"))


def sales_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units, companies and callers by country, department and product, with every subtotal."""
    return dashboard.dashboard_totals(read_table(spark, folder, "telesales"), read_table(spark, folder, "staff_calls"))


def same_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids that appear to belong to one person."""
    return reports.same_person_ids(read_table(spark, folder, "staff_profile"))
