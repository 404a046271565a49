"""What discounts cost, measured against every product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.operators.enrich import PRODUCT_COLUMNS, join_product

MONEY = "decimal(28,2)"


def discount_cost(dated: DataFrame, product: DataFrame) -> DataFrame:
    """Full value, net sales and discount per product group and week.

    A line's price is its amount divided by its units, in cents. A product's usual price in a year is
    the price above zero that most of its lines have, the highest of equally frequent ones; products
    without one are left out for that year. A line is discounted if its amount is below its units at the
    usual price. Only lines with units above zero and an amount of at least zero count.

    Lines alike in product, week, amount and units are counted first: they share price and discount, and a
    best-selling product has few different ones.
    """
    sold = dated.where("productId is not null and sales_units > 0 and net_sales >= 0")
    lines = sold.groupBy("productId", "year", "week", "net_sales", "sales_units").agg(F.count("*").alias("lines"))
    price = F.round(F.col("net_sales") / F.col("sales_units").cast("decimal(10,0)"), 2).cast("decimal(18,2)")
    prices = lines.groupBy("productId", "year", price.alias("price")).agg(F.sum("lines").alias("lines")).where("price > 0")
    usual = prices.groupBy("productId", "year").agg(F.max(F.struct("lines", "price"))["price"].alias("usual"))

    full = F.col("usual") * F.col("sales_units").cast("decimal(10,0)")
    count, below = F.col("lines").cast("decimal(10,0)"), full > F.col("net_sales")
    products = lines.join(usual, ["productId", "year"]).groupBy("productId", "year", "week").agg(
        F.sum((full * count).cast(MONEY)).alias("full_value"), F.sum((F.col("net_sales") * count).cast(MONEY)).alias("net_sales"),
        F.sum(F.when(below, (full - F.col("net_sales")) * count).otherwise(0).cast(MONEY)).alias("discount"),
        F.sum(F.when(below, F.col("sales_units") * F.col("lines")).otherwise(0)).alias("discounted_units"))
    return join_product(products, product).groupBy(*PRODUCT_COLUMNS, "year", "week").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("full_value", "net_sales", "discount")],
        F.sum("discounted_units").alias("discounted_units"))
