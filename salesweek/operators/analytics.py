"""Weekly analytics on the enriched fact and on the zero-filled week grid.

Windows over a series (at most 53 dense rows per series and year) follow
the dense grid, which is already hash-partitioned by the series columns,
so they add no shuffle.  Rankings use ``rank() <= k`` filters, which Spark
turns into a partial per-partition limit before the shuffle, so a ranking
never gathers a whole year's products into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesweek.operators.enrich import SERIES_COLUMNS, WEEKLY_KEY
from salesweek.operators.weekly import weekly_totals

_ATTRS = SERIES_COLUMNS[:4]
# Weekly and yearly money sums: a decimal(18,2) amount summed gives decimal(28,2);
# sums of those sums are cast back, which holds any realistic total.
MONEY = "decimal(28,2)"


def _series_window(order: str = "week"):
    return Window.partitionBy(*SERIES_COLUMNS).orderBy(order)


def rolling_weeks(dense: DataFrame, weeks: int = 4) -> DataFrame:
    """Moving totals over the last ``weeks`` week numbers of the same series and year."""
    w = _series_window().rangeBetween(-(weeks - 1), 0)
    return dense.select(*WEEKLY_KEY,
                        F.sum("weekly_sales").over(w).cast(MONEY).alias("rolling_net"),
                        F.sum("weekly_units").over(w).alias("rolling_units"))


def year_to_date(dense: DataFrame) -> DataFrame:
    """Running totals from the year's first week to each week."""
    w = _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(*WEEKLY_KEY,
                        F.sum("weekly_sales").over(w).cast(MONEY).alias("ytd_net"),
                        F.sum("weekly_units").over(w).alias("ytd_units"))


def week_over_week(dense: DataFrame) -> DataFrame:
    """Change against the previous week of the same series and year."""
    w = _series_window()
    prev_net = F.lag("weekly_sales").over(w)
    prev_units = F.lag("weekly_units").over(w)
    return dense.select(*WEEKLY_KEY, "weekly_sales",
                        prev_net.alias("prev_net"),
                        (F.col("weekly_sales") - prev_net).alias("net_change"),
                        (F.col("weekly_units") - prev_units).alias("units_change"))


def year_over_year(dense: DataFrame) -> DataFrame:
    """Weekly net sales against the same week number of the previous year.

    The window runs over one (attributes, week) across years, a handful of
    rows, and looks one row back only when that row is the previous year.
    """
    w = Window.partitionBy(*_ATTRS, "week").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("weekly_sales").over(w))
    out = dense.select(*WEEKLY_KEY, "weekly_sales", prior.alias("prior_net"))
    growth = F.when(F.col("prior_net") != 0,
                    (F.col("weekly_sales") - F.col("prior_net")).cast("double")
                    / F.col("prior_net").cast("double"))
    return out.withColumn("growth", growth)


def best_week(dense: DataFrame) -> DataFrame:
    """Each series' week with the largest net sales (smallest week on ties)."""
    best = F.max(F.struct(F.col("weekly_sales").alias("net"), (-F.col("week")).alias("neg_week")))
    return (dense.groupBy(*SERIES_COLUMNS)
            .agg(best.alias("b"), F.sum("weekly_sales").cast(MONEY).alias("year_net"))
            .select(*SERIES_COLUMNS, (-F.col("b.neg_week")).alias("best_week"),
                    F.col("b.net").alias("best_net"), "year_net"))


def zero_weeks(dense_with_sold: DataFrame) -> DataFrame:
    """Weeks with and without sales per series (needs the ``sold`` flag)."""
    return (dense_with_sold.groupBy(*SERIES_COLUMNS)
            .agg(F.count(F.lit(1)).alias("weeks"),
                 F.count(F.when(F.col("sold"), 1)).alias("sold_weeks"))
            .withColumn("zero_weeks", F.col("weeks") - F.col("sold_weeks")))


def first_last_week(enriched: DataFrame) -> DataFrame:
    """First and last ISO week and date in which each dated series sold."""
    dated = enriched.where(F.col("year").isNotNull())
    return dated.groupBy(*SERIES_COLUMNS).agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.min("cal_date").alias("first_date"), F.max("cal_date").alias("last_date"))


def weekly_returns(enriched: DataFrame) -> DataFrame:
    """Returned units and amounts (rows with negative units) per series and week."""
    returns = enriched.where(F.col("sales_units") < 0)
    return returns.groupBy(*WEEKLY_KEY).agg(
        F.count(F.lit(1)).alias("return_rows"),
        (-F.sum("sales_units")).cast("bigint").alias("returned_units"),
        (-F.sum("net_sales")).alias("returned_net"))


def weekly_avg_price(enriched: DataFrame) -> DataFrame:
    """Average selling price per unit for each dated series and week."""
    totals = weekly_totals(enriched.where(F.col("year").isNotNull()))
    price = F.when(F.col("weekly_units") != 0,
                   F.col("weekly_sales").cast("double") / F.col("weekly_units").cast("double"))
    return totals.withColumn("avg_price", price)


def channel_share(enriched: DataFrame) -> DataFrame:
    """Each channel's share of the week's net sales."""
    dated = enriched.where(F.col("year").isNotNull())
    per_channel = dated.groupBy("year", "week", "channel").agg(
        F.coalesce(F.sum("net_sales"), F.lit(0).cast("decimal(28,2)")).alias("net_sales"))
    total = F.sum("net_sales").over(Window.partitionBy("year", "week"))
    share = F.when(total != 0, F.col("net_sales").cast("double") / total.cast("double"))
    return per_channel.withColumn("share", share)


def top_by_rank(df: DataFrame, partition: tuple[str, ...], value: str, k: int) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` (descending) within ``partition`` is at most ``k``.

    Ties share a rank, so more than ``k`` rows may be kept.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn("sales_rank", F.rank().over(w).cast("int")).where(
        F.col("sales_rank") <= k)


def top_categories(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling categories of every week, ties kept."""
    rows = enriched.where(F.col("year").isNotNull() & F.col("category").isNotNull())
    per_cat = rows.groupBy("year", "week", "category").agg(
        F.coalesce(F.sum("net_sales"), F.lit(0).cast("decimal(28,2)")).alias("net_sales"))
    return top_by_rank(per_cat, ("year", "week"), "net_sales", k).select(
        "year", "week", "category", "net_sales", "sales_rank")


def top_products(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of every year, ties kept, with units."""
    rows = enriched.where(F.col("year").isNotNull() & F.col("productId").isNotNull())
    per_product = rows.groupBy("year", "productId").agg(
        F.coalesce(F.sum("net_sales"), F.lit(0).cast("decimal(28,2)")).alias("net_sales"),
        F.coalesce(F.sum("sales_units"), F.lit(0)).cast("bigint").alias("units"))
    return top_by_rank(per_product, ("year",), "net_sales", k).select(
        "year", "productId", "sales_rank", "net_sales", "units")


def hierarchy_rollup(enriched: DataFrame) -> DataFrame:
    """Weekly sums rolled up category -> gender -> division -> all products.

    The fact is first summed at the finest level; the rollup's grouping sets
    then expand only those sums, not the raw rows.
    """
    dated = enriched.where(F.col("year").isNotNull())
    fine = dated.groupBy("year", "week", "division", "gender", "category").agg(
        F.sum("net_sales").alias("s"), F.sum("sales_units").alias("u"))
    rolled = fine.groupingSets(
        [["year", "week", "division", "gender", "category"],
         ["year", "week", "division", "gender"],
         ["year", "week", "division"],
         ["year", "week"]],
        "year", "week", "division", "gender", "category",
    ).agg(F.sum("s").cast(MONEY).alias("weekly_sales"),
          F.sum("u").cast("bigint").alias("weekly_units"),
          F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select("year", "week", level.alias("level"), "division", "gender", "category",
                         "weekly_sales", "weekly_units")


def division_channel_cube(enriched: DataFrame) -> DataFrame:
    """Yearly sums for every (division, channel), per division, per channel and in total."""
    dated = enriched.where(F.col("year").isNotNull())
    fine = dated.groupBy("year", "division", "channel").agg(
        F.sum("net_sales").alias("s"), F.sum("sales_units").alias("u"))
    cubed = fine.groupingSets(
        [["year", "division", "channel"], ["year", "division"], ["year", "channel"], ["year"]],
        "year", "division", "channel",
    ).agg(F.sum("s").cast(MONEY).alias("net_sales"), F.sum("u").cast("bigint").alias("units"),
          F.grouping_id().cast("int").alias("grouping_id"))
    return cubed.select("year", "grouping_id", "division", "channel", "net_sales", "units")


def totals_by(enriched: DataFrame, keys: list, lines: bool = True) -> DataFrame:
    """Sums of net sales and units (and optionally the line count) per ``keys``."""
    aggs = [F.sum("net_sales").alias("weekly_sales"),
            F.sum("sales_units").cast("bigint").alias("weekly_units")]
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return enriched.groupBy(*keys).agg(*aggs)


def distinct_products(enriched: DataFrame) -> DataFrame:
    """Exact number of different products per dated series and week."""
    dated = enriched.where(F.col("year").isNotNull())
    return dated.groupBy(*WEEKLY_KEY).agg(F.count_distinct("productId").alias("products"))
