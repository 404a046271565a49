"""Sales whose product or store id lost its leading zeros or gained spaces, given their id back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.functions.measures import trim_ws
from salesweek.operators.enrich import typed_measures
from salesweek.operators.joins import lookup_join
from salesweek.sources.tables import SalesTables


def _core(code: Column) -> Column:
    """What is left of an id without outer white space and then leading zeros; null if nothing."""
    left = F.regexp_replace(trim_ws(code), "^0+", "")
    return F.when(left != "", left)


def _repairs(sums: DataFrame, ids: DataFrame, kind: str) -> DataFrame:
    """Repairs of the ids in ``sums`` that are none of ``ids``; both call them ``id``."""
    unknown = sums.where("id is not null").join(ids, "id", "left_anti").withColumn("core", _core(F.col("id")))
    known = ids.groupBy(_core(F.col("id")).alias("core")).agg(F.count("*").alias("candidates"), F.min("id").alias("only"))
    found = unknown.join(known, "core", "left")
    one = F.col("candidates") == 1
    reason = (F.when(one & (trim_ws("id") == trim_ws("only")), "spaces").when(one, "zeros")
              .when(F.col("candidates") > 1, "ambiguous").otherwise("unknown"))
    return found.select(F.lit(kind).alias("kind"), "id", F.when(one, F.col("only")).alias("repaired_id"),
                        reason.alias("reason"), "sale_rows", "net_sales")


def id_repairs(tables: SalesTables) -> DataFrame:
    """Every product and store id of the sales that no dimension has, and its repair if there is exactly one.

    An id's candidates equal it without outer white space and leading zeros. ``reason`` is ``spaces`` or
    ``zeros``, by what had to be ignored, ``ambiguous`` with several candidates, or ``unknown``.
    """
    sales = typed_measures(tables.sales)

    def sums(column: str) -> DataFrame:
        return sales.groupBy(F.col(column).alias("id")).agg(
            F.count("*").alias("sale_rows"), F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"))

    return _repairs(sums("productId"), tables.product.select(F.col("productid").alias("id")), "product").unionByName(
        _repairs(sums("storeId"), tables.store.select(F.col("storeid").alias("id")), "store"))


def repaired_sales(sales: DataFrame, repairs: DataFrame) -> DataFrame:
    """``sales`` as delivered, with the ids that ``repairs`` gives back; all others stay."""
    columns = sales.columns
    for kind, column in (("product", "productId"), ("store", "storeId")):
        table = repairs.where((F.col("kind") == kind) & F.col("repaired_id").isNotNull()).select("id", "repaired_id")
        sales = lookup_join(sales, table, column, "id").withColumn(column, F.coalesce("repaired_id", column)).drop("repaired_id")
    return sales.select(*columns)
