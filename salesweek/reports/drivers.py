"""Reports on what moves sales: price, discounts, volume and range, and stores that sell alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesweek.operators import drivers
from salesweek.operators.discounts import discount_cost as cost_of_discounts
from salesweek.operators.segments import SEGMENTS, segment_stores
from salesweek.reports.common import enriched_and_calendar, load
from salesweek.reports.sql import oracle


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_and_calendar(spark, folder, product_columns=(), store_columns=())[0].where(
        F.col("year").isNotNull())


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly weekly units respond to price in each product group."""
    return drivers.price_elasticity(_dated(spark, folder), load(spark, folder).product)


PRICE_ELASTICITY_SQL = oracle("""
select division, gender, category,
       round(sum(x * y) filter (where varied) / sum(x * x) filter (where varied), 4) as elasticity,
       count(distinct productId) as products, count(*) as product_weeks
from centred group by division, gender, category
""", """
product_weeks as (
    select division, gender, category, productId, year, week,
           (sum(net_sales) * 100)::hugeint as cents, sum(sales_units)::hugeint as units
    from enriched where year is not null and productId is not null group by all
),
priced as (
    select *, (2 * cents + units) // (2 * units) / 100 as price
    from product_weeks where units > 0 and cents > 0
),
centred as (
    select *, ln(price) - avg(ln(price)) over p as x, ln(units) - avg(ln(units)) over p as y,
           min(price) over p < max(price) over p as varied
    from priced where price > 0 window p as (partition by productId)
)
""")


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each product group's yearly change in net sales by volume, price, and products added or dropped."""
    return drivers.change_drivers(_dated(spark, folder), load(spark, folder).product)


SALES_CHANGE_DRIVERS_SQL = oracle("""
select year, division, gender, category, sum(prior_net)::decimal(28,2) as prior_net,
       coalesce(sum(expected - prior_net) filter (where continues), 0)::decimal(28,2) as volume_effect,
       coalesce(sum(net_sales - expected) filter (where continues), 0)::decimal(28,2) as price_effect,
       coalesce(sum(net_sales) filter (where not continues), 0)::decimal(28,2) as added,
       coalesce(-sum(prior_net) filter (where not continues), 0)::decimal(28,2) as dropped,
       sum(net_sales)::decimal(28,2) as net_sales
from compared group by year, division, gender, category
""", """
yearly as (
    select division, gender, category, productId, year,
           coalesce(sum(net_sales), 0)::decimal(28,2) as net, coalesce(sum(sales_units), 0)::hugeint as units
    from enriched where year is not null group by all
),
product_years as (
    select distinct y.year, p.division, p.gender, p.category, p.productId
    from (select distinct year from yearly) y join yearly p on p.year in (y.year, y.year - 1)
    where y.year - 1 in (select year from yearly)
),
pairs as (
    select k.*, coalesce(b.net, 0) as prior_net, coalesce(a.net, 0) as net_sales,
           coalesce(b.units, 0) > 0 and coalesce(a.units, 0) > 0 as continues, a.units, b.units as prior_units
    from product_years k
    left join yearly a on a.productId is not distinct from k.productId and a.year = k.year
    left join yearly b on b.productId is not distinct from k.productId and b.year = k.year - 1
),
compared as (
    select *, case when continues then
        sign(prior_net) * ((2 * abs((prior_net * 100)::hugeint) * units + prior_units) // (2 * prior_units))::decimal(28,2) / 100
        end::decimal(28,2) as expected
    from pairs
)
""")


def discount_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What discounts cost each week in each product group, against every product's usual price."""
    return cost_of_discounts(_dated(spark, folder), load(spark, folder).product)


DISCOUNT_COST_SQL = oracle("""
select division, gender, category, year, week, sum(usual * sales_units)::decimal(28,2) as full_value,
       sum(net_sales)::decimal(28,2) as net_sales,
       coalesce(sum(usual * sales_units - net_sales) filter (where net_sales < usual * sales_units), 0)::decimal(28,2) as discount,
       coalesce(sum(sales_units) filter (where net_sales < usual * sales_units), 0)::bigint as discounted_units
from priced join usual_prices using (productId, year) group by all
""", """
priced as (
    select *, (((2 * (net_sales * 100)::hugeint + sales_units) // (2 * sales_units))::decimal(18,2) / 100)::decimal(18,2) as price
    from enriched where year is not null and productId is not null and sales_units > 0 and net_sales >= 0
),
usual_prices as (
    select productId, year, price as usual from (select productId, year, price, count(*) as lines from priced where price > 0 group by all)
    qualify row_number() over (partition by productId, year order by lines desc, price desc) = 1
)
""")


def store_segments(spark: SparkSession, folder: str, segments: int = SEGMENTS) -> DataFrame:
    """Stores grouped by the categories they sell, with their distance to the group's mean."""
    return segment_stores(load(spark, folder), segments)
