"""Growth on last year from stores that were open throughout both years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesweek.functions.keys import normalize_text

MONEY = "decimal(28,2)"


def like_for_like_growth(dated: DataFrame, store: DataFrame) -> DataFrame:
    """Net sales per country, year and month of comparable stores, against the same stores' last year.

    A store is comparable in a year if it has sale lines in each month of that year and of the year
    before. ``dated`` has ``storeId``, ``year``, ``month`` and ``net_sales``. Lines are summed per store
    and month before anything else, so a busy web shop costs no more than a small store. Countries are
    trimmed and upper-cased; stores without one form one group. ``growth`` is null if last year's
    amount is 0.
    """
    months = dated.groupBy("storeId", "year", "month").agg(F.coalesce(F.sum("net_sales"), F.lit(0)).cast(MONEY).alias("net"))
    whole = months.groupBy("storeId", "year").agg(
        F.array_sort(F.collect_list(F.struct("month", "net"))).alias("months")).where(F.size("months") == 12)
    before = Window.partitionBy("storeId").orderBy("year")
    pairs = (whole.withColumn("prior", F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("months").over(before)))
             .where("prior is not null"))
    lines = pairs.select("storeId", "year", F.inline(F.zip_with("months", "prior", lambda now, then: F.struct(
        now["month"].alias("month"), now["net"].alias("net"), then["net"].alias("prior")))))
    countries = store.select(F.col("storeid").alias("storeId"), normalize_text("country").alias("country"))
    sums = lines.join(countries, "storeId").groupBy("country", "year", "month").agg(
        F.count("*").alias("stores"), F.sum("net").cast(MONEY).alias("net_sales"), F.sum("prior").cast(MONEY).alias("prior_net"))
    change = (F.col("net_sales") - F.col("prior_net")).cast("double")
    return sums.withColumn("growth", F.when(F.col("prior_net") != 0, change / F.col("prior_net").cast("double")))
