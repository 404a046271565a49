"""Spells in which a steadily selling product suddenly stopped selling in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_out_spells(dated: DataFrame, least_days: int = 30, chance: float = 0.001) -> DataFrame:
    """Spells without sales that are longer than the sales rate explains: probable stock-outs.

    ``dated`` has ``productId``, ``storeId``, ``cal_date`` and ``sales_units``. Pairs of product and store
    with ``least_days`` sale days or more are judged. Their rate is the share of days with a sale from the
    first to the last; a spell counts if so many silent days have a probability below ``chance``. The
    spell after the last sale is ``open`` and reaches to the latest sale of all. ``lost_units`` is what
    the pair sells in as many days.
    """
    counted = dated.where("sales_units > 0 and cal_date is not null and productId is not null and storeId is not null")
    days = counted.groupBy("productId", "storeId", "cal_date").agg(F.sum("sales_units").alias("units"))
    latest = counted.agg(F.max("cal_date")).first()[0]
    pair = Window.partitionBy("productId", "storeId")
    span = F.datediff(F.max("cal_date").over(pair), F.min("cal_date").over(pair)) + 1
    after = F.lead("cal_date").over(pair.orderBy("cal_date"))
    rows = days.select("productId", "storeId", "cal_date", after.alias("after"), F.count("*").over(pair).alias("sale_days"),
                       F.sum("units").over(pair).alias("sold"), span.alias("span")).where(F.col("sale_days") >= least_days)
    end = F.coalesce(F.date_sub("after", 1), F.lit(latest).cast("date"))
    silent = F.datediff("last_day", "cal_date").cast("bigint")
    rate = F.col("sale_days") / F.col("span")
    return rows.withColumn("last_day", end).withColumn("days", silent).where(
        (F.col("days") > 0) & (F.pow(1 - rate, F.col("days")) < chance)).select(
        "productId", "storeId", F.date_add("cal_date", 1).alias("first_day"), "last_day", "days",
        F.col("after").isNull().alias("open"), (F.col("days") * F.col("sold") / F.col("span")).alias("lost_units"))
