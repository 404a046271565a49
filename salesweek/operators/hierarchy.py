"""Weekly demand forecasts for all levels of the product hierarchy that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.functions.keys import normalize_text
from salesweek.operators.enrich import PRODUCT_COLUMNS, join_product

#: Weeks after which the season repeats; a forecast covers half of them.
SEASON = 52
AHEAD = SEASON // 2
#: Units that a group's own season has to outweigh.
PRIOR = 100.0


def _history(dated: DataFrame, product: DataFrame, start: dt.date, years: int) -> DataFrame:
    """Units of each lowest group: lately, in the same half of earlier seasons, and in the weeks that followed.

    ``recent`` are the units of the last ``AHEAD`` weeks, ``base`` lists those of the same weeks in ``years``
    earlier seasons. For each week ``ahead``, ``season`` lists the units of that week in those seasons.
    """
    weeks_back = F.ceil(F.datediff(F.lit(start), "cal_date") / 7).cast("int")
    weeks = dated.where(F.col("cal_date") < F.lit(start)).groupBy("productId", weeks_back.alias("back")).agg(
        F.coalesce(F.sum("sales_units"), F.lit(0)).alias("units"))
    clean = product.select("productid", *[normalize_text(c).alias(c) for c in PRODUCT_COLUMNS])
    placed = join_product(weeks, clean).withColumn("position", F.pmod(-F.col("back"), F.lit(SEASON))).withColumn(
        "ago", ((F.col("back") + F.col("position")) / SEASON).cast("int"))

    def units(where: Column) -> Column:
        return F.sum(F.when(where, F.col("units")).otherwise(0))

    late, ago = F.col("position") >= AHEAD, F.col("ago")
    groups = placed.groupBy(*PRODUCT_COLUMNS).agg(
        units(late & (ago == 1)).alias("recent"), F.array(*[units(late & (ago == y + 2)) for y in range(years)]).alias("base"),
        F.array(*[F.array(*[units((F.col("position") == n) & (ago == y + 1)) for y in range(years)])
                  for n in range(AHEAD)]).alias("season"))
    return groups.select(*PRODUCT_COLUMNS, "recent", "base", F.posexplode("season").alias("ahead", "season"))


def _total(values: str) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _median(values: Column) -> Column:
    known = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    size = F.size(known)
    return (F.get(known, F.floor((size - 1) / 2).cast("int")) + F.get(known, F.floor(size / 2).cast("int"))) / 2


def hierarchy_forecast(dated: DataFrame, product: DataFrame, start: dt.date, years: int = 4, prior: float = PRIOR) -> DataFrame:
    """Forecast units of the ``AHEAD`` weeks from Monday ``start`` for every group of the hierarchy.

    Level 3 are the (division, gender, category) sold before ``start``, level 2 their (division, gender),
    level 1 divisions and level 0 everything. Only sales before ``start`` are read.

    Each group has a forecast of its own: its latest half-year, times what the company sold in the same week
    of earlier years against the half-year before it (the median year, so that one odd year doesn't count),
    times how much more than the company the group used to sell in that week. The last factor is drawn
    towards 1 as if ``prior`` more units had sold as expected.

    These forecasts don't add up, so the weighted least-squares fit to all of them that does is taken,
    with errors in proportion to a forecast. On a tree it needs no solver: going up, a group's own forecast and
    its parts' sum are averaged (harmonically, by the levels each stands for), and the parts scaled to it.
    """
    leaves = _history(dated, product, start, years)
    week = Window.partitionBy("ahead")
    ratios = F.array(*[F.try_divide(F.sum(F.get("season", F.lit(y))).over(week), F.sum(F.get("base", F.lit(y))).over(week))
                       for y in range(years)])
    leaves = leaves.withColumns({"usual": F.coalesce(_median(ratios), F.lit(1 / AHEAD)), "base": _total("base"), "season": _total("season")})
    leaves = leaves.withColumn("rise", F.coalesce(F.try_divide(F.sum("season").over(week), F.sum("base").over(week)), F.lit(0.0)))
    lowest = len(PRODUCT_COLUMNS)
    for depth in range(lowest, -1, -1):
        group = Window.partitionBy("ahead", *PRODUCT_COLUMNS[:depth])
        recent, base, season = (F.greatest(F.sum(c).over(group), F.lit(0)) for c in ("recent", "base", "season"))
        own = recent * F.col("usual") * (season + prior) / (base * F.greatest("rise", F.lit(0.0)) + prior)
        if depth == lowest:
            leaves = leaves.withColumn("forecast", own)
            continue
        leaves = leaves.withColumns({"own": F.greatest(own, F.lit(0.0)), "parts": F.sum("forecast").over(group)})
        fitted = (lowest - depth + 1) / (1 / F.col("own") + (lowest - depth) / F.col("parts"))
        leaves = leaves.withColumn("forecast", F.when((F.col("own") > 0) & (F.col("parts") > 0),
                                                      F.col("forecast") * fitted / F.col("parts")).otherwise(F.col("forecast")))
    weeks = leaves.withColumn("week_start", F.date_add(F.lit(start), F.col("ahead") * 7))
    return _all_levels(weeks, "forecast").withColumnRenamed("forecast", "forecast_units")


def _all_levels(leaves: DataFrame, value: str) -> DataFrame:
    """Sums of ``value`` per ``week_start`` for each group of every level."""
    levels = F.array(*[F.struct(F.lit(depth).alias("level"), *[
        (F.col(c) if n < depth else F.lit(None).cast("string")).alias(c) for n, c in enumerate(PRODUCT_COLUMNS)])
        for depth in range(len(PRODUCT_COLUMNS) + 1)])
    rows = leaves.select("week_start", value, F.inline(levels))
    return rows.groupBy("week_start", "level", *PRODUCT_COLUMNS).agg(F.sum(value).alias(value))
