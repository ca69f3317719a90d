"""Figures behind the management dashboard, with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sales that one task counts companies or callers of, on average.
ROWS_PER_TASK = 500_000

#: Columns that the figures are broken down by, and those that tell a subtotal over them.
BY, COVERS = ("country", "area", "product_sold"), ("all_countries", "all_areas", "all_products")


def _holders(rows: DataFrame, column: str, tasks: int, name: str) -> DataFrame:
    """``name``: how many values of ``column`` each group and subtotal has.

    All rows of a value come to one task, which finds the groups that hold it.
    The tasks then only exchange their counts, one row per group. A value has
    at most one row per country, department and product.
    """
    groups = F.array(
        *(
            F.struct(
                *(F.when(F.lit(not covered), F.col(c)).alias(c) for c, covered in zip(BY, some, strict=True)),
                *(F.lit(covered).alias(c) for c, covered in zip(COVERS, some, strict=True)),
            )
            for some in product((False, True), repeat=len(BY))
        )
    )
    dealt = rows.repartition(tasks, column).select(column, F.inline(groups))
    return dealt.distinct().groupBy(*BY, *COVERS).agg(F.count(F.lit(1)).alias(name))


def dashboard_totals(sales: DataFrame, staff_calls: DataFrame) -> DataFrame:
    """Units, companies and callers by country, department and product, for each subset of the three.

    ``all_countries``, ``all_areas`` and ``all_products`` tell a subtotal from
    the group of missing values. Sales without a known caller are left out,
    and a repeated staff id multiplies its sales. Sales are summed before they
    meet the staff table and the subtotals, so a caller who makes most sales
    brings one row per country and product, or per company, country and product.
    """
    tasks = sales.count() // ROWS_PER_TASK + int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staff = staff_calls.where("id IS NOT NULL").groupBy(F.col("id").alias("caller_id"), "area").agg(F.count(F.lit(1)).alias("_copies"))
    summed = sales.groupBy("caller_id", "country", "product_sold").agg(F.sum("quantity").alias("_quantity")).join(staff, "caller_id")
    bought = sales.where("company IS NOT NULL").select("caller_id", "country", "product_sold", "company").distinct().join(staff, "caller_id")

    covers = [F.grouping(column).cast("boolean").alias(name) for column, name in zip(BY, COVERS, strict=True)]
    units = summed.cube(*BY).agg(*covers, F.sum(F.col("_quantity") * F.col("_copies")).alias("total_quantity"))
    companies = _holders(bought.select(*BY, "company").distinct(), "company", tasks, "companies")
    callers = _holders(summed.select(*BY, "caller_id"), "caller_id", tasks, "callers")
    together = units.unionByName(companies, allowMissingColumns=True).unionByName(callers, allowMissingColumns=True)
    return together.groupBy(*BY, *COVERS).agg(
        F.sum("total_quantity").alias("total_quantity"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("companies", "callers")),
    )
