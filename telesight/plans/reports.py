"""The management reports, as lazy compositions of the operators.

Defaults are the business constants: the IT top 100, the Marketing mailing
list, a 75% success threshold, top three per department and the Netherlands
as the product market.

Sales are large and skewed by caller (one employee can make a large share of
all sales). Every report that joins sales to a staff table therefore sums
sales per caller and the columns it reports first; Spark computes those sums
partially in each scan task, so the join and the final grouping see one row
per caller and group instead of one per sale, and a hot caller cannot
overload one task. Repeated staff ids still multiply the pre-summed rows
exactly as they would multiply the sales themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.address import (
    POSTCODE_PATTERN,
    has_address_format,
    postcode,
    split_address,
    street_part,
)
from telesight.functions.ratios import percent_text, round_amount, safe_ratio
from telesight.operators.groups import linked_groups
from telesight.operators.joins import join_anti, join_lookup, join_mapped_key, join_shared_key
from telesight.operators.ranking import group_leaders, top_k, top_n_by_total, top_n_per_group
from telesight.operators.rows import filter_equals


def area_order() -> list[Column]:
    """Report order by department, NULL first."""
    return [F.col("area").asc_nulls_first()]


def area_rank_order() -> list[Column]:
    """Report order by department, NULL first, then rank."""
    return [F.col("area").asc_nulls_first(), F.col("rank").asc()]


def country_order() -> list[Column]:
    """Report order by country, NULL first."""
    return [F.col("country").asc_nulls_first()]


def top_sellers_order() -> list[Column]:
    """Highest sales amount first, NULL last, then ascending id."""
    return [F.col("sales_amount").desc_nulls_last(), F.col("id").asc_nulls_last()]


def staff_rows(staff_calls: DataFrame, staff_profile: DataFrame) -> DataFrame:
    """Inner join of the two staff tables on id: id, call columns, profile columns."""
    return join_shared_key(staff_calls, staff_profile, "id")


def top_sellers(staff: DataFrame, department: str = "IT", limit: int = 100) -> DataFrame:
    """The ``limit`` staff rows of ``department`` with the highest sales amount.

    Ties on the amount are broken by ascending id, so the cut is stable.
    """
    return top_k(filter_equals(staff, "area", department), top_sellers_order(), limit)


def mailing_list(staff: DataFrame, department: str = "Marketing") -> DataFrame:
    """Street part and postcode of every staff row of ``department``, repeats kept."""
    return split_address(filter_equals(staff, "area", department)).select("street_address", "zip_code")


def mailing_list_unparsed(staff: DataFrame, department: str = "Marketing") -> DataFrame:
    """Staff rows of ``department`` whose address is NULL or holds no postcode."""
    rows = filter_equals(staff, "area", department)
    no_postcode = F.col("address").isNull() | ~F.col("address").rlike(POSTCODE_PATTERN)
    return rows.where(no_postcode).select("id", "name", "address")


def department_summary(staff: DataFrame) -> DataFrame:
    """Per area: total sales amount to the cent and the pooled call success rate as text."""
    return (
        staff.groupBy("area")
        .agg(
            round_amount(F.sum("sales_amount")).alias("total_sales_amount"),
            percent_text(safe_ratio(F.sum("calls_successful"), F.sum("calls_made"))).alias(
                "call_success_rate"
            ),
        )
        .orderBy(*area_order())
    )


# The departments of the company, in their canonical spelling.
DEPARTMENTS = ("IT", "Marketing", "Games", "Finance", "HR", "Sales", "Support")

# Accented letters folded to their base letter when matching department names.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncAAAAAAEEEEIIIIOOOOOUUUUNC"


def canonical_department(area: str | Column = "area", departments: Sequence[str] = DEPARTMENTS) -> Column:
    """The known department an area spelling stands for, else the spelling unchanged.

    Spellings are compared without accents, white space, dots and case, so
    ``it``, ``IT ``, ``I.T.``, ``Gámes`` and ``MARKETING`` fold into their
    department. NULL stays NULL.
    """
    raw = F.col(area) if isinstance(area, str) else area
    folded = F.upper(F.regexp_replace(F.translate(raw, ACCENTED, UNACCENTED), r"[\s.]", ""))
    result = None
    for name in departments:
        match = folded == F.lit(name.upper())
        result = F.when(match, F.lit(name)) if result is None else result.when(match, F.lit(name))
    return result.otherwise(raw)


def department_summary_normalised(staff: DataFrame) -> DataFrame:
    """The department summary after folding spelling variants of the area into its department."""
    folded = staff.withColumn("_raw_area", F.col("area")).withColumn("area", canonical_department("area"))
    return (
        folded.groupBy("area")
        .agg(
            round_amount(F.sum("sales_amount")).alias("total_sales_amount"),
            percent_text(safe_ratio(F.sum("calls_successful"), F.sum("calls_made"))).alias("call_success_rate"),
            F.count_distinct("_raw_area").alias("spellings"),
        )
        .orderBy(*area_order())
    )


def ranked_performers(staff: DataFrame, threshold: float | None, n: int) -> DataFrame:
    """Staff rows with their success rate ``rate``, ranked within area by rate then sales."""
    rated = staff.withColumn("rate", safe_ratio("calls_successful", "calls_made"))
    if threshold is not None:
        rated = rated.where(F.col("rate") > F.lit(threshold))
    return top_n_per_group(rated, "area", ["rate", "sales_amount"], n)


def top_performers(staff: DataFrame, threshold: float = 0.75, n: int = 3) -> DataFrame:
    """Per area, employees above ``threshold`` success ranked up to ``n`` by rate, then sales."""
    ranked = ranked_performers(staff, threshold, n)
    return ranked.select(
        "area",
        "name",
        percent_text("rate").alias("success_rate_pct"),
        "sales_amount",
        "rank",
    ).orderBy(*area_rank_order())


def bonus_winner(performers: DataFrame) -> DataFrame:
    """The top performers with the highest sales amount over all areas; ties all win."""
    return group_leaders(performers, [], "sales_amount")


def sales_per_caller(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quantity (``_quantity``) and sale rows (``_rows``) per caller and ``keys``."""
    return sales.groupBy("caller_id", *keys).agg(
        F.sum("quantity").alias("_quantity"), F.count(F.lit(1)).alias("_rows")
    )


def top_products(
    sales: DataFrame, staff_calls: DataFrame, country: str = "Netherlands", n: int = 3
) -> DataFrame:
    """Per area, the ``n`` products sold in the largest quantity to ``country``."""
    local = filter_equals(sales, "country", country)
    return top_products_from_caller_sums(sales_per_caller(local, ["product_sold"]), staff_calls, n)


def top_products_from_caller_sums(per_caller: DataFrame, staff_calls: DataFrame, n: int = 3) -> DataFrame:
    """The product ranking from quantities already summed per caller and product."""
    joined = join_mapped_key(per_caller, staff_calls, "caller_id", "id", "_staff_id", ["area"])
    ranked = top_n_by_total(joined, "area", "product_sold", "_quantity", n, "total_quantity")
    return ranked.select("area", "product_sold", "total_quantity", "rank").orderBy(*area_rank_order())


def top_products_per_country(sales: DataFrame, staff_calls: DataFrame, n: int = 3) -> DataFrame:
    """The product ranking of ``top_products`` for every country at once."""
    per_caller = sales_per_caller(sales, ["country", "product_sold"])
    joined = join_mapped_key(per_caller, staff_calls, "caller_id", "id", "_staff_id", ["area"])
    ranked = top_n_by_total(joined, ["country", "area"], "product_sold", "_quantity", n, "total_quantity")
    return ranked.select("country", "area", "product_sold", "total_quantity", "rank")


def country_totals(
    sales: DataFrame, staff_profile: DataFrame, by: Sequence[str] = ("name",)
) -> DataFrame:
    """Units sold per country and salesperson (profile columns ``by``)."""
    return country_totals_from_caller_sums(sales_per_caller(sales, ["country"]), staff_profile, by)


def country_totals_from_caller_sums(
    per_caller: DataFrame, staff_profile: DataFrame, by: Sequence[str] = ("name",)
) -> DataFrame:
    """Units per country and salesperson from quantities already summed per caller and country."""
    named = join_lookup(per_caller, staff_profile, "caller_id", "id", [c for c in by if c != "caller_id"])
    return named.groupBy("country", *by).agg(F.sum("_quantity").alias("total_quantity"))


def country_leaders(
    sales: DataFrame, staff_profile: DataFrame, by: Sequence[str] = ("name",)
) -> DataFrame:
    """Per country, every salesperson tied for the largest total quantity.

    Grouping by ``name`` alone merges employees who share a name; pass
    ``by=("caller_id", "name")`` to keep them apart.
    """
    return leaders_of_country_totals(country_totals(sales, staff_profile, by), by)


def leaders_of_country_totals(totals: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Every salesperson tied for the largest total of their country, in country order."""
    leaders = group_leaders(totals, "country", "total_quantity")
    return leaders.select("country", *by, "total_quantity").orderBy(*country_order())


def caller_sales_totals(sales: DataFrame, staff_profile: DataFrame) -> DataFrame:
    """Units sold and joined sale rows per employee id and profile name."""
    per_caller = sales_per_caller(sales, [])
    named = join_lookup(per_caller, staff_profile, "caller_id", "id", ["name"])
    return named.groupBy("caller_id", "name").agg(
        F.sum("_quantity").alias("total_quantity"), F.sum("_rows").alias("sales_rows")
    )


def orphan_sales_by_country(sales: DataFrame, staff_calls: DataFrame) -> DataFrame:
    """Per country, sale rows and units whose caller is NULL or not in the call table."""
    per_caller = sales_per_caller(sales, ["country"])
    orphans = join_anti(per_caller, staff_calls, "caller_id", "id")
    return orphans.groupBy("country").agg(
        F.sum("_rows").alias("orphan_rows"), F.sum("_quantity").alias("orphan_quantity")
    )


def employee_scorecard(staff: DataFrame, sales: DataFrame) -> DataFrame:
    """Per staff row: calls, success rate, sales amount, units sold, sale rows and countries served.

    Sales are summed per caller before the join (one row per caller), and
    employees without sales keep their row with zero sale rows.
    """
    per_caller = sales.where(F.col("caller_id").isNotNull()).groupBy("caller_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_distinct("country").alias("countries"),
    )
    joined = staff.join(per_caller, staff["id"] == per_caller["caller_id"], "left")
    return joined.select(
        "id",
        "name",
        "area",
        "calls_made",
        "calls_successful",
        safe_ratio("calls_successful", "calls_made").alias("success_rate"),
        "sales_amount",
        "units_sold",
        F.coalesce(F.col("sale_rows"), F.lit(0)).alias("sale_rows"),
        F.coalesce(F.col("countries"), F.lit(0)).alias("countries"),
    )


def address_audit(staff_profile: DataFrame) -> DataFrame:
    """Per profile row: the parsed postcode and street part, and whether the layout is valid."""
    return staff_profile.select(
        "id",
        "address",
        postcode("address").alias("zip_code"),
        street_part("address").alias("street_address"),
        has_address_format("address").alias("format_ok"),
    )


def same_person_ids(profiles: DataFrame) -> DataFrame:
    """Ids that share a name and address with another id, directly or over others, with the smallest of them as ``person_id``.

    Names and addresses compare without spaces at their ends and without
    regard to the case of A to Z. Missing or blank ones link nothing.
    """
    plain = lambda c: F.nullif(F.trim(F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), F.lit("")).alias(c)
    return linked_groups(profiles.select("id", plain("name"), plain("address")), "id", ["name", "address"], "person_id")
