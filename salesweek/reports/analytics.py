"""Weekly analytics reports: trends, rankings, roll-ups and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesweek.operators import analytics as an
from salesweek.operators import weekly as wk
from salesweek.operators.comparable import like_for_like_growth as like_for_like
from salesweek.operators.enrich import join_product
from salesweek.reports.common import enriched_and_calendar, load
from salesweek.reports.sql import oracle
from salesweek.reports.weekly import DENSE_CTES


def _dense(spark: SparkSession, folder: str, with_sold_flag: bool = False) -> DataFrame:
    enriched, cal = enriched_and_calendar(spark, folder)
    return wk.dense_weekly(wk.weekly_totals(enriched), cal, with_sold_flag=with_sold_flag)


_SERIES = "division, gender, category, channel, year"
_SERIES_PARTITION = "partition by division, gender, category, channel, year"


def rolling_4_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week moving totals of net sales and units on the zero-filled grid."""
    return an.rolling_weeks(_dense(spark, folder), 4)


ROLLING_4_WEEK_SALES_SQL = oracle(f"""
select {_SERIES}, week,
       sum(weekly_sales) over w as rolling_net, sum(weekly_units) over w as rolling_units
from dense
window w as ({_SERIES_PARTITION} order by week range between 3 preceding and current row)
""", DENSE_CTES)


def ytd_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date running net sales and units, week by week."""
    return an.year_to_date(_dense(spark, folder))


YTD_CUMULATIVE_SALES_SQL = oracle(f"""
select {_SERIES}, week,
       sum(weekly_sales) over w as ytd_net, sum(weekly_units) over w as ytd_units
from dense
window w as ({_SERIES_PARTITION} order by week rows between unbounded preceding and current row)
""", DENSE_CTES)


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of net sales and units against the previous week."""
    return an.week_over_week(_dense(spark, folder))


WEEK_OVER_WEEK_CHANGE_SQL = oracle(f"""
select {_SERIES}, week, weekly_sales, lag(weekly_sales) over w as prev_net,
       weekly_sales - lag(weekly_sales) over w as net_change,
       weekly_units - lag(weekly_units) over w as units_change
from dense
window w as ({_SERIES_PARTITION} order by week)
""", DENSE_CTES)


def yoy_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly net sales against the same week number of the previous year."""
    return an.year_over_year(_dense(spark, folder))


YOY_WEEKLY_GROWTH_SQL = oracle(f"""
select d.{_SERIES.replace(', ', ', d.')}, d.week, d.weekly_sales, p.weekly_sales as prior_net,
       case when p.weekly_sales <> 0
            then (d.weekly_sales - p.weekly_sales)::double / p.weekly_sales::double end as growth
from dense d
left join dense p
  on p.division is not distinct from d.division and p.gender is not distinct from d.gender
 and p.category is not distinct from d.category and p.channel is not distinct from d.channel
 and p.year = d.year - 1 and p.week = d.week
""", DENSE_CTES)


def best_week_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' best week of the year by net sales."""
    return an.best_week(_dense(spark, folder))


BEST_WEEK_PER_SERIES_SQL = oracle(f"""
select {_SERIES}, week as best_week, weekly_sales as best_net, year_net from (
    select *, row_number() over ({_SERIES_PARTITION} order by weekly_sales desc, week) as r,
           sum(weekly_sales) over ({_SERIES_PARTITION}) as year_net
    from dense)
where r = 1
""", DENSE_CTES)


def series_zero_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks with and without sales per series."""
    return an.zero_weeks(_dense(spark, folder, with_sold_flag=True))


SERIES_ZERO_WEEKS_SQL = oracle(f"""
select {_SERIES}, count(*) as weeks, count(*) filter (where sold) as sold_weeks,
       count(*) - count(*) filter (where sold) as zero_weeks
from dense group by all
""", DENSE_CTES)


def series_first_last_week(spark: SparkSession, folder: str) -> DataFrame:
    """First and last week and date in which each series sold, per year."""
    enriched, _ = enriched_and_calendar(spark, folder, extra_calendar=("cal_date",))
    return an.first_last_week(enriched)


SERIES_FIRST_LAST_WEEK_SQL = oracle(f"""
select {_SERIES}, min(week) as first_week, max(week) as last_week,
       min(cal_date) as first_date, max(cal_date) as last_date
from enriched where year is not null group by all
""")


def weekly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units and amounts per series and week."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return an.weekly_returns(enriched)


WEEKLY_RETURNS_SQL = oracle(f"""
select {_SERIES}, week, count(*) as return_rows, (-sum(sales_units))::bigint as returned_units,
       -sum(net_sales) as returned_net
from enriched where sales_units < 0 group by all
""")


def weekly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average selling price per unit for each series and week."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return an.weekly_avg_price(enriched)


WEEKLY_AVG_PRICE_SQL = oracle(f"""
select *, case when weekly_units <> 0 then weekly_sales::double / weekly_units::double end
          as avg_price
from (select {_SERIES}, week, sum(net_sales) as weekly_sales,
             sum(sales_units)::bigint as weekly_units
      from enriched where year is not null group by all)
""")


def channel_share_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of net sales in every week."""
    enriched, _ = enriched_and_calendar(spark, folder, product_columns=())
    return an.channel_share(enriched)


CHANNEL_SHARE_WEEKLY_SQL = oracle("""
select year, week, channel, net_sales,
       case when sum(net_sales) over (partition by year, week) <> 0
            then net_sales::double / (sum(net_sales) over (partition by year, week))::double
       end as share
from (select year, week, channel, coalesce(sum(net_sales), 0)::decimal(28,2) as net_sales
      from enriched where year is not null group by all)
""")


def top_categories_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling categories of every week, ties kept."""
    enriched, _ = enriched_and_calendar(spark, folder, store_columns=())
    return an.top_categories(enriched, 5)


TOP_CATEGORIES_WEEKLY_SQL = oracle("""
select year, week, category, net_sales, sales_rank from (
    select *, (rank() over (partition by year, week order by net_sales desc))::integer as sales_rank
    from (select year, week, category, coalesce(sum(net_sales), 0)::decimal(28,2) as net_sales
          from enriched where year is not null and category is not null group by all))
where sales_rank <= 5
""")


def top_products_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products of each year, ties kept, with their units."""
    enriched, _ = enriched_and_calendar(spark, folder, product_columns=(), store_columns=())
    return join_product(an.top_products(enriched, 10), load(spark, folder).product,
                        ("division", "category"))


TOP_PRODUCTS_YEARLY_SQL = oracle("""
select year, productId, sales_rank, net_sales, units, division, category from (
    select *, (rank() over (partition by year order by net_sales desc))::integer as sales_rank
    from (select year, productId, coalesce(sum(net_sales), 0)::decimal(28,2) as net_sales,
                 coalesce(sum(sales_units), 0)::bigint as units,
                 any_value(division) as division, any_value(category) as category
          from enriched where year is not null and productId is not null group by year, productId))
where sales_rank <= 10
""")


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sums rolled up category, gender, division and all products."""
    enriched, _ = enriched_and_calendar(spark, folder, store_columns=())
    return an.hierarchy_rollup(enriched)


WEEKLY_ROLLUP_SQL = oracle("""
select year, week,
       (3 - grouping(category) - grouping(gender) - grouping(division))::integer as level,
       division, gender, category,
       sum(net_sales) as weekly_sales, sum(sales_units)::bigint as weekly_units
from enriched where year is not null
group by grouping sets ((year, week, division, gender, category), (year, week, division, gender),
                        (year, week, division), (year, week))
""")


def yearly_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sums for every division and channel combination, subtotals and total."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return an.division_channel_cube(enriched)


YEARLY_CUBE_SQL = oracle("""
select year, grouping_id(division, channel)::integer as grouping_id, division, channel,
       sum(net_sales) as net_sales, sum(sales_units)::bigint as units
from enriched where year is not null
group by grouping sets ((year, division, channel), (year, division), (year, channel), (year))
""")


def store_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, units and lines per store and week."""
    enriched, _ = enriched_and_calendar(spark, folder, product_columns=(), store_columns=())
    return an.totals_by(enriched, ["storeId", "year", "week"])


STORE_WEEKLY_TOTALS_SQL = oracle("""
select storeId, year, week, sum(net_sales) as weekly_sales,
       sum(sales_units)::bigint as weekly_units, count(*) as lines
from enriched group by all
""")


def product_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, units and lines per product and week."""
    enriched, _ = enriched_and_calendar(spark, folder, product_columns=(), store_columns=())
    return an.totals_by(enriched, ["productId", "year", "week"])


PRODUCT_WEEKLY_TOTALS_SQL = oracle("""
select productId, year, week, sum(net_sales) as weekly_sales,
       sum(sales_units)::bigint as weekly_units, count(*) as lines
from enriched group by all
""")


def country_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly net sales and units per store country (padding removed) and channel."""
    enriched, _ = enriched_and_calendar(spark, folder, product_columns=(), store_columns=("channel", "country"))
    dated = enriched.where(F.col("year").isNotNull()).withColumn("country", F.rtrim("country"))
    return an.totals_by(dated, ["country", "channel", "year", "week"], lines=False)


COUNTRY_WEEKLY_TOTALS_SQL = oracle("""
select rtrim(country) as country, channel, year, week, sum(net_sales) as weekly_sales,
       sum(sales_units)::bigint as weekly_units
from enriched where year is not null group by all
""")


def weekly_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of different products sold per series and week."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return an.distinct_products(enriched)


WEEKLY_DISTINCT_PRODUCTS_SQL = oracle(f"""
select {_SERIES}, week, count(distinct productId) as products
from enriched where year is not null group by all
""")


def daily_channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, units and lines per day and channel."""
    enriched, _ = enriched_and_calendar(spark, folder, extra_calendar=("cal_date",),
                                        product_columns=())
    return (enriched.groupBy(F.col("cal_date").alias("sale_date"), "channel")
            .agg(F.sum("net_sales").alias("net_sales"),
                 F.sum("sales_units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


DAILY_CHANNEL_TOTALS_SQL = oracle("""
select cal_date as sale_date, channel, sum(net_sales) as net_sales,
       sum(sales_units)::bigint as units, count(*) as lines
from enriched group by all
""")


def season_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and units per division, quarter and the calendar's own season week."""
    enriched, _ = enriched_and_calendar(spark, folder,
                                        extra_calendar=("month", "weeknumberofseason"),
                                        store_columns=())
    dated = enriched.where(F.col("year").isNotNull())
    return (dated.groupBy("division", "year",
                          F.floor((F.col("month") + 2) / 3).cast("int").alias("quarter"),
                          F.col("weeknumberofseason").alias("season_week"))
            .agg(F.sum("net_sales").alias("weekly_sales"),
                 F.sum("sales_units").cast("bigint").alias("weekly_units")))


SEASON_WEEK_TOTALS_SQL = oracle("""
select division, year, ((month + 2) // 3)::integer as quarter, weeknumberofseason as season_week,
       sum(net_sales) as weekly_sales, sum(sales_units)::bigint as weekly_units
from enriched where year is not null group by all
""")



def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth on last year per country, from stores that sold in every month of both years."""
    tables = load(spark, folder)
    enriched, _ = enriched_and_calendar(spark, folder, extra_calendar=("month",), product_columns=(), store_columns=())
    return like_for_like(enriched.where(F.col("year").isNotNull()), tables.store)


LIKE_FOR_LIKE_GROWTH_SQL = oracle(r"""
select nullif(upper(regexp_replace(a.country, '^\s+|\s+$', '', 'g')), '') as country, a.year, a.month, count(*) as stores,
       sum(a.net)::decimal(28,2) as net_sales, sum(b.net)::decimal(28,2) as prior_net,
       case when sum(b.net) != 0 then (sum(a.net) - sum(b.net))::double / sum(b.net)::double end as growth
from store_months a join store_months b on a.storeid = b.storeid and a.month = b.month and a.year = b.year + 1
where (a.storeid, a.year) in (select (storeid, year) from whole_years) and (b.storeid, b.year) in (select (storeid, year) from whole_years)
group by all
""", """
store_months as (
    select s.storeid, s.country, year, month, coalesce(sum(net_sales), 0) as net
    from enriched e join store_dim s on e.storeId = s.storeid where year is not null group by all
),
whole_years as (select storeid, year from store_months group by all having count(*) = 12)
""")
