"""What moves sales: price elasticity, and the drivers of yearly change.

Both sum the sales lines per product before anything else, so one best-selling product costs no
more than any other, and attach the product hierarchy to those sums only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.operators.enrich import PRODUCT_COLUMNS, join_product

MONEY = "decimal(28,2)"


def price_elasticity(dated: DataFrame, product: DataFrame) -> DataFrame:
    """How strongly weekly units respond to price, per (division, gender, category).

    Within each product, the logarithms of a week's price and units are compared with their means
    over the product's weeks; the elasticity is the slope of units on price over all products of
    the group. Only weeks with a price and units above zero count. Products that had one price
    all along say nothing about the slope, which is null when a group has no others.
    """
    weeks = dated.where(F.col("productId").isNotNull()).groupBy("productId", "year", "week").agg(
        F.sum("net_sales").alias("net"), F.sum("sales_units").alias("units"))
    price = F.round(F.try_divide("net", F.col("units").cast("decimal(18,0)")), 2)
    weeks = weeks.where("units > 0").withColumn("price", price).where("price > 0")
    x, y, count = F.log(F.col("price").cast("double")), F.log("units"), F.count(F.lit(1))
    varied = F.min("price") < F.max("price")
    products = weeks.groupBy("productId").agg(
        count.alias("weeks"), F.when(varied, F.covar_pop(x, y) * count).alias("xy"),
        F.when(varied, F.var_pop(x) * count).alias("xx"))
    return join_product(products, product).groupBy(*PRODUCT_COLUMNS).agg(
        F.round(F.sum("xy") / F.sum("xx"), 4).alias("elasticity"),
        F.count(F.lit(1)).alias("products"), F.sum("weeks").alias("product_weeks"))


def _expected_net() -> Column:
    """The previous year's amount at this year's units, in whole cents, halves away from zero."""
    return F.expr("""
        case when prior_net < 0 then -0.01 else 0.01 end * cast(
            (2 * abs(cast(prior_net * 100 as decimal(20, 0))) * cast(units as decimal(17, 0)) + prior_units)
            div (2 * cast(prior_units as decimal(17, 0))) as decimal(20, 0))
    """)


def change_drivers(dated: DataFrame, product: DataFrame) -> DataFrame:
    """Each product group's change in net sales against the previous year, by driver.

    A product that sold units in both years continues: the previous year's amount at this year's
    units splits its change into a volume and a price effect. All other products were added or
    dropped. The effects add up to the whole change. Years without a previous year are left out.
    """
    yearly = dated.groupBy("productId", "year").agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce(F.sum("sales_units"), F.lit(0)).alias("sold"))
    # Every sum serves twice: in its own year, and as the previous year of the next.
    turns = yearly.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "year", F.col("year") + F.col("later"))

    def part(later: int, value: str):
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(value))), F.lit(0))

    pairs = turns.groupBy("productId", "year").agg(
        part(1, "amount").cast(MONEY).alias("prior_net"), part(1, "sold").alias("prior_units"),
        part(0, "amount").cast(MONEY).alias("net_sales"), part(0, "sold").alias("units"),
        F.max("later").alias("has_prior"), F.min("later").alias("lacks_current"))
    continues = (F.col("prior_units") > 0) & (F.col("units") > 0)
    pairs = pairs.withColumn("expected", F.when(continues, _expected_net().cast(MONEY)))

    def effect(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast(MONEY)

    groups = join_product(pairs, product).groupBy("year", *PRODUCT_COLUMNS).agg(
        F.sum("prior_net").cast(MONEY).alias("prior_net"),
        effect(F.col("expected") - F.col("prior_net"), continues).alias("volume_effect"),
        effect(F.col("net_sales") - F.col("expected"), continues).alias("price_effect"),
        effect(F.col("net_sales"), ~continues).alias("added"),
        effect(-F.col("prior_net"), ~continues).alias("dropped"),
        F.sum("net_sales").cast(MONEY).alias("net_sales"),
        F.max("has_prior").alias("has_prior"), F.min("lacks_current").alias("lacks_current"))
    year = Window.partitionBy("year")
    return (groups.withColumn("has_prior", F.max("has_prior").over(year))
            .withColumn("lacks_current", F.min("lacks_current").over(year))
            .where("has_prior = 1 and lacks_current = 0").drop("has_prior", "lacks_current"))
