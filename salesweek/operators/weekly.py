"""Weekly series: totals, zero-filled week grids and wide pivots.

A *series* is one (division, gender, category, channel, year); null
attributes form their own group.  Weekly totals are one partial plus one
final hash aggregate of the enriched fact, so the fact is pre-aggregated on
the map side before any shuffle and a hot series costs no more than a cold
one.

Zero filling never joins a grid back to the totals.  Instead, each series'
weekly totals (at most 53 per year) are gathered into one map, the sorted
week list of the series' year is attached from a tiny per-year table, and
the map is looked up week by week.  The result stays hash-partitioned by
the series columns, so windows over a series that follow need no further
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.functions.keys import coded_key
from salesweek.functions.time import utc_date
from salesweek.operators.calendar import year_weeks
from salesweek.operators.enrich import SERIES_COLUMNS, WEEKLY_KEY


def weekly_totals(enriched: DataFrame, keys: tuple[str, ...] = WEEKLY_KEY,
                  net: str = "net_sales", units: str = "sales_units") -> DataFrame:
    """Sum net sales and units per series and week.

    Sums skip nulls and are null when every value is null.  Undated sales
    form groups with null year and week.  Output: ``keys`` plus
    ``weekly_sales`` decimal(28,2) and ``weekly_units`` bigint.
    """
    return enriched.groupBy(*keys).agg(
        F.sum(net).alias("weekly_sales"),
        F.sum(units).cast("bigint").alias("weekly_units"))


def totals_by_load_day(enriched: DataFrame) -> DataFrame:
    """Weekly totals as known at the end of each UTC day on which one of their sales was loaded.

    The running sums are taken over one row per group and load day, never over sale lines.
    """
    daily = weekly_totals(enriched.withColumn("load_day", utc_date("loadTs")), (*WEEKLY_KEY, "load_day"))
    known = Window.partitionBy(*WEEKLY_KEY).orderBy("load_day")
    return daily.withColumns({
        "weekly_sales": F.sum("weekly_sales").over(known).cast("decimal(28,2)"),
        "weekly_units": F.sum("weekly_units").over(known)})


def ordered_by_key(weekly: DataFrame) -> DataFrame:
    """Weekly rows sorted by coded key text, then year and week (a range-partitioned sort).

    Sorting is only done on request: nothing downstream depends on row order.
    """
    return weekly.orderBy(coded_key(), F.col("year").asc_nulls_first(),
                          F.col("week").asc_nulls_first())


def fill_missing_measures(weekly: DataFrame,
                          columns: tuple[str, ...] = ("weekly_sales", "weekly_units")) -> DataFrame:
    """Replace null measures by zero; keys and other columns are untouched."""
    return weekly.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(weekly.schema[c].dataType))
                               for c in columns})


def by_series(weekly: DataFrame, series: tuple[str, ...] = SERIES_COLUMNS) -> DataFrame:
    """Hash-partition weekly rows by series into the session's shuffle width.

    The weekly rows are already aggregated, so this is the one shuffle the
    per-series step needs anyway.  Giving the width explicitly keeps
    adaptive execution from merging the partitions by their input size:
    the zero-filled grid that follows is up to 53 times larger.
    """
    width = int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return weekly.repartition(width, *series)


def series_weeks(weekly: DataFrame, series: tuple[str, ...] = SERIES_COLUMNS) -> DataFrame:
    """Gather each dated series' weekly totals into ``by_week``: map<week, struct>.

    The map holds at most 53 entries, one per week with sales, so no group
    grows with the fact.
    """
    return (by_series(weekly.where(F.col("year").isNotNull()), series)
            .groupBy(*series)
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.col("week"),
                F.struct(F.col("weekly_sales").alias("net"),
                         F.col("weekly_units").alias("units"))))).alias("by_week")))


def with_year_weeks(series: DataFrame, calendar_weeks: DataFrame,
                    basis: str = "calendar") -> DataFrame:
    """Attach ``weeks``, the sorted ISO week numbers of each row's year.

    The per-year table has one row per year of the calendar, so it is broadcast.
    """
    weeks = F.broadcast(year_weeks(calendar_weeks, basis))
    return series.join(weeks, "year", "left")


def _lookup(by_week: Column, week: Column, field: str) -> Column:
    return F.try_element_at(by_week, week)[field]


def dense_weekly(weekly: DataFrame, calendar_weeks: DataFrame, basis: str = "calendar",
                 series: tuple[str, ...] = SERIES_COLUMNS,
                 with_sold_flag: bool = False) -> DataFrame:
    """Every week of its year for every dated series, unsold weeks as zero.

    Output: the series columns, ``week``, ``weekly_sales`` decimal(28,2) and
    ``weekly_units`` bigint; with ``with_sold_flag`` also ``sold``, true when
    the week had at least one dated sale of the series.
    """
    framed = with_year_weeks(series_weeks(weekly, series), calendar_weeks, basis)
    cell = F.transform("weeks", lambda w: F.struct(
        w.alias("week"),
        F.coalesce(_lookup(F.col("by_week"), w, "net"),
                   F.lit(0).cast("decimal(28,2)")).alias("weekly_sales"),
        F.coalesce(_lookup(F.col("by_week"), w, "units"), F.lit(0).cast("bigint"))
        .alias("weekly_units"),
        F.array_contains(F.map_keys("by_week"), w).alias("sold")))
    out = (framed.select(*series, F.explode(cell).alias("c"))
           .select(*series, "c.week", "c.weekly_sales", "c.weekly_units", "c.sold"))
    return out if with_sold_flag else out.drop("sold")


def week_grid(weekly: DataFrame, calendar_weeks: DataFrame, basis: str = "calendar",
              series: tuple[str, ...] = SERIES_COLUMNS) -> DataFrame:
    """One row per dated series and each ISO week of its year, without values."""
    dated = weekly.where(F.col("year").isNotNull()).select(*series)
    distinct_series = by_series(dated, series).distinct()
    framed = with_year_weeks(distinct_series, calendar_weeks, basis)
    return framed.select(*series, F.explode("weeks").alias("week"))


def pivot_weeks(weekly: DataFrame, calendar_weeks: DataFrame, measure: str,
                basis: str = "calendar", series: tuple[str, ...] = SERIES_COLUMNS,
                max_week: int = 53) -> DataFrame:
    """Wide table: one row per dated series, columns ``w1`` .. ``w53``.

    A week of the series' year without sales is 0; a week that does not
    occur in that year's calendar is null.  The columns are looked up in each
    series' map of weeks, so the weekly rows are gathered once.
    """
    framed = with_year_weeks(series_weeks(weekly, series), calendar_weeks, basis)
    value_type = weekly.schema[measure].dataType
    field = {"weekly_sales": "net", "weekly_units": "units"}[measure]
    cols = [F.when(F.array_contains("weeks", n),
                   F.coalesce(_lookup(F.col("by_week"), F.lit(n), field), F.lit(0).cast(value_type)))
            .alias(f"w{n}")
            for n in range(1, max_week + 1)]
    return framed.select(*series, *cols)
