"""What to offer next: products that sell to the same companies as those a company already has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.sources.scratch import settled

#: Products of one company that one task combines with all its others.
DEALT_TOGETHER = 1000

#: Pairs of alike products up to which every task gets all of them.
FEW_PAIRS = 1_000_000

#: Companies that one task scores products for, on average, if every task gets all pairs.
COMPANIES_PER_TASK = 10_000


def company_baskets(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every company has bought, in numbers, which take far less work to pair and to sum than names.

    A company has bought a product if a sale names both with a quantity above
    0. Returns the products (``product_no``, ``product_sold``), numbered in
    order of their names, and the baskets (``company_no``, ``company`` and
    the ``products`` it has, by number). A basket is at most as long as the
    list of all products.
    """
    held = sales.where((F.col("quantity") > 0) & F.col("company").isNotNull() & F.col("product_sold").isNotNull())
    in_order = held.select("product_sold").distinct().orderBy("product_sold")
    products = settled(in_order.withColumn("product_no", F.monotonically_increasing_id()), "products")
    baskets = held.join(products, "product_sold").groupBy("company").agg(F.collect_set("product_no").alias("products"))
    return products, settled(baskets.withColumn("company_no", F.monotonically_increasing_id()), "baskets")


def dealt_baskets(baskets: DataFrame) -> DataFrame:
    """Cut long baskets into parts, each beside the whole basket, so that several tasks work on a company with very many products."""
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(DEALT_TOGETHER))
    parts = F.transform(starts, lambda start: F.slice("products", start, F.lit(DEALT_TOGETHER)))
    # A stated number of partitions is kept: the baskets are small, but the pairs made from them are many.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return baskets.select("company_no", "products", F.posexplode(parts).alias("part_no", "part")).repartition(tasks, "company_no", "part_no")


def product_similarity(dealt: DataFrame) -> DataFrame:
    """``product_no``, ``other_no`` and the ``similarity`` of every two products with a buyer in common.

    It is the number of companies that bought both, divided by the square root
    of the product of their two buyer counts; 1 for a product and itself.
    """
    pairs = dealt.select(F.explode("part").alias("product_no"), "products").select("product_no", F.explode("products").alias("other_no"))
    # Each pair is counted in one direction, first in the task that makes it.
    common = pairs.where("product_no <= other_no").groupBy("product_no", "other_no").agg(F.count(F.lit(1)).alias("_common"))
    common = settled(common, "common-buyers")
    buyers = common.where("product_no = other_no")
    one = buyers.select("product_no", F.col("_common").alias("_buyers"))
    two = buyers.select("other_no", F.col("_common").alias("_buyers_2"))
    alike = F.col("_common") / F.sqrt(F.col("_buyers").cast("double") * F.col("_buyers_2"))
    half = common.join(one, "product_no").join(two, "other_no").select("product_no", "other_no", alike.alias("similarity"))
    mirrored = half.where("product_no != other_no").select(F.col("other_no").alias("product_no"), F.col("product_no").alias("other_no"), "similarity")
    return half.unionByName(mirrored)


def company_matches(baskets: DataFrame, dealt: DataFrame, similarity: DataFrame) -> DataFrame:
    """``company_no``, ``other_no`` and ``similarity`` for each product of a company and each one like it.

    With few pairs of products, every task gets all of them and companies stay
    whole, so scores are summed and ranked where they are made. Otherwise both
    sides are dealt by product.
    """
    if similarity.count() > FEW_PAIRS:
        return dealt.select("company_no", F.explode("part").alias("product_no")).join(similarity, "product_no")
    tasks = baskets.count() // COMPANIES_PER_TASK + int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = baskets.select("company_no", "products").repartition(tasks, "company_no")
    return whole.select("company_no", F.explode("products").alias("product_no")).join(F.broadcast(similarity), "product_no")


def next_product_offers(sales: DataFrame, n: int = 3) -> DataFrame:
    """Per company, the ``n`` products it has not bought that best match what it has.

    A product's score is the sum of its similarities to everything the company
    bought, rounded to 9 decimals; equal scores are ranked by product name.
    Products without a common buyer score nothing and are not offered.
    Returns ``company``, ``rank``, ``product_sold`` and ``score``.
    """
    products, baskets = company_baskets(sales)
    dealt = dealt_baskets(baskets)
    matches = company_matches(baskets, dealt, settled(product_similarity(dealt), "similarity"))
    scores = (
        matches.groupBy("company_no", "other_no")
        .agg(F.round(F.sum("similarity"), 9).alias("score"), F.max(F.col("product_no") == F.col("other_no")).alias("_has"))
        .where("NOT _has AND score > 0")
    )
    best = Window.partitionBy("company_no").orderBy(F.desc("score"), "other_no")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    named = ranked.join(baskets.select("company_no", "company"), "company_no").join(products.withColumnRenamed("product_no", "other_no"), "other_no")
    return named.select("company", "rank", "product_sold", "score")
