"""Analyses of a stored star beyond the dashboard: baskets, returning customers, discounts.

All of them join the fact to the dimensions they need, so rows with a null or unknown key drop out.
Ids are compared as exact text; an id stored under two keys counts as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_away_ratio, millionths
from tillroll.operators.reports import star_view
from tillroll.operators.star import Star
from tillroll.schema import MONEY_SQL

#: An order's products are dealt to blocks of about this many, so that no task pairs a huge order alone.
BLOCK_PRODUCTS = 512


def products_bought_together(star: Star, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share an order, how many orders they share, and their lift.

    Lift compares the shared orders with what chance would give: above 1 means that the two sell
    together. Every pair that occurs is returned, however rare. An order with more than ``block``
    products is split: one side of its pairs is dealt to blocks, the other side is sent to each of them.
    Pairs are formed and counted on numbers (the smallest key of a product) and named at the end.
    """
    names = star.dim_product.groupBy("product_id").agg(F.min("product_key").alias("product"))
    numbers = star.dim_product.select("product_key", "product_id").join(names, "product_id")
    lines = star.fact_orders.filter(F.col("order_id").isNotNull()).select("order_id", "product_key")
    items = lines.join(numbers.select("product_key", "product"), "product_key").select("order_id", "product").distinct()
    sized = items.withColumn("_blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / block))
    left = sized.select(
        "order_id", F.col("product").alias("_a"), F.pmod(F.xxhash64("product"), F.col("_blocks")).alias("_block")
    )
    right = sized.select(
        "order_id", F.col("product").alias("_b"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_block"),
    )
    pairs = left.join(right, ["order_id", "_block"]).filter("_a < _b")
    together = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("orders_together"))
    each = items.groupBy("product").agg(F.count(F.lit(1)).alias("_orders")).join(names, "product")
    orders = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    first, second = (
        each.select(F.col("product").alias(key), F.struct("product_id", "_orders").alias(side))
        for key, side in (("_a", "_x"), ("_b", "_y"))
    )
    named = together.join(first, "_a").join(second, "_b").select(
        "orders_together", F.least("_x", "_y").alias("_x"), F.greatest("_x", "_y").alias("_y")
    )
    lift = F.col("orders_together") * orders / (F.col("_x._orders").cast("double") * F.col("_y._orders"))
    return named.select(
        F.col("_x.product_id").alias("product_a"), F.col("_y.product_id").alias("product_b"), "orders_together",
        F.col("_x._orders").alias("orders_a"), F.col("_y._orders").alias("orders_b"), lift.alias("lift"),
    )


def customer_retention(star: Star) -> DataFrame:
    """For customers by the month of their first order: how many order again in each later month.

    Sales are summed per customer and month before anything is grouped by customer, so a customer
    with a large share of all lines is a few rows from then on.
    """
    lines = star_view(star, ["dim_date", "dim_customer"]).filter(F.col("order_date").isNotNull())
    months = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(F.col("sales").cast("decimal(28,6)")).alias("_sales")
    )
    since = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))).select(
        "cohort_month", "_sales",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).alias("months_since"),
    )
    cohorts = since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_sales").alias("_sales")
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", F.col("months_since").cast("int"), "cohort_customers", "active_customers",
        half_away_ratio(F.col("active_customers"), F.col("cohort_customers"), 100).alias("retention_pct"),
        F.col("_sales").cast(MONEY_SQL).alias("revenue"),
    )


def discount_profitability(star: Star) -> DataFrame:
    """Revenue, profit and margin of each sub-category at each discount that was given."""
    by = ["category", "sub_category", "discount"]
    view = star_view(star, ["dim_product"]).withColumn("discount", F.round("discount", 2).cast(MONEY_SQL))
    summed = view.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sales").cast("decimal(28,6)")).alias("_sales"),
        F.sum(F.col("profit").cast("decimal(28,6)")).alias("_profit"),
    )
    return summed.select(
        *by, "lines", F.col("_sales").cast(MONEY_SQL).alias("revenue"), F.col("_profit").cast(MONEY_SQL).alias("profit"),
        half_away_ratio(millionths(F.col("_profit")), millionths(F.col("_sales")), 100).alias("margin_pct"),
    )
