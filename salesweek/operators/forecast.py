"""Forecasts and anomaly flags on the zero-filled week grid.

All per-series work is bounded by a year's 53 weeks: a series' weeks are
gathered into one sorted array or scanned by a window, never a growing
group.  Spark expressions do the arithmetic (``aggregate`` over the sorted
array for the smoothing recursion), so nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesweek.operators.enrich import SERIES_COLUMNS, WEEKLY_KEY

_ATTRS = SERIES_COLUMNS[:4]


def exponential_smoothing(dense: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next-week net sales per series by simple exponential smoothing.

    level_1 = x_1; level_t = alpha * x_t + (1 - alpha) * level_(t-1), over the
    series' weeks in ascending order; the forecast is the last level.
    """
    weeks = F.array_sort(F.collect_list(F.struct(
        F.col("week"), F.col("weekly_sales").cast("double").alias("x"))))
    per_series = dense.groupBy(*SERIES_COLUMNS).agg(weeks.alias("xs"))
    level = F.aggregate(
        F.slice("xs", 2, F.size("xs")), F.col("xs")[0]["x"],
        lambda acc, e: F.lit(alpha) * e["x"] + F.lit(1.0 - alpha) * acc)
    return per_series.select(
        *SERIES_COLUMNS,
        F.element_at("xs", -1)["week"].alias("last_week"),
        F.size("xs").cast("bigint").alias("weeks"),
        level.alias("forecast_net"))


def robust_anomalies(dense: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Weeks whose net sales sit more than ``threshold`` scaled MADs from the series median.

    m is the median of the series' weekly net sales, mad the median of
    |x - m|; a week is flagged when mad > 0 and |x - m| > threshold * 1.4826 * mad.
    """
    w = Window.partitionBy(*SERIES_COLUMNS)
    x = F.col("weekly_sales").cast("double")
    with_median = dense.withColumn("median_net", F.median(x).over(w))
    with_mad = with_median.withColumn(
        "mad", F.median(F.abs(x - F.col("median_net"))).over(w))
    scale = F.lit(1.4826) * F.col("mad")
    flagged = with_mad.where((F.col("mad") > 0)
                             & (F.abs(x - F.col("median_net")) > F.lit(threshold) * scale))
    return flagged.select(*WEEKLY_KEY, "weekly_sales", "median_net",
                          ((x - F.col("median_net")) / scale).alias("score"))


def seasonal_demand_forecast(dense: DataFrame, target_year: int, first_week: int,
                             last_week: int) -> DataFrame:
    """Forecast weekly units of ``target_year`` weeks ``first_week``..``last_week``.

    The forecast is the series' own recent level times a pooled seasonal
    index:

    * level: the series' mean weekly units over the target year's weeks
      before ``first_week``;
    * index(week): across all earlier years and all series, the week's total
      units divided by the mean weekly total of that year's weeks before
      ``first_week`` (averaged over the years).

    Pooling the seasonal shape over every series removes most of the noise
    a single series' last year carries, while the level follows the series.
    Only rows before the held-out weeks are read to fit; the held-out rows
    only supply the (series, week) pairs to predict.
    """
    is_target = (F.col("year") == target_year) & F.col("week").between(first_week, last_week)
    history = dense.where((F.col("year") < target_year)
                          | ((F.col("year") == target_year) & (F.col("week") < first_week)))
    # Sums stay integers and every average is one division, or a sum taken
    # in sorted order, so the forecast does not depend on partitioning.
    level = (history.where(F.col("year") == target_year)
             .groupBy(*SERIES_COLUMNS)
             .agg((F.sum("weekly_units").cast("double") / F.count(F.lit(1))).alias("level")))
    totals = (history.where(F.col("year") < target_year)
              .groupBy("year", "week").agg(F.sum("weekly_units").alias("t")))
    base = (totals.where(F.col("week") < first_week)
            .groupBy("year").agg((F.sum("t").cast("double") / F.count(F.lit(1))).alias("base")))
    ratios = (totals.join(base, "year")
              .where(F.col("base") > 0)
              .groupBy("week").agg(F.array_sort(F.collect_list(
                  F.col("t").cast("double") / F.col("base"))).alias("r")))
    index = ratios.select("week", (F.aggregate("r", F.lit(0.0), lambda acc, x: acc + x)
                                   / F.size("r")).alias("index"))
    targets = dense.where(is_target).select(*WEEKLY_KEY)
    joined = (targets.join(level, [targets[c].eqNullSafe(level[c]) for c in SERIES_COLUMNS],
                           "left")
              .select(*[targets[c] for c in WEEKLY_KEY], level["level"]))
    # The index holds one row per week number (at most 53), whatever the data size.
    with_index = joined.join(F.broadcast(index), "week", "left")
    prediction = F.greatest(F.lit(0.0), F.coalesce(F.col("level"), F.lit(0.0))
                            * F.coalesce(F.col("index"), F.lit(1.0)))
    return with_index.select(*WEEKLY_KEY, prediction.alias("predicted_units"))
