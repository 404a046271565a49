"""Reports on the quality of the sales feed and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.operators import quality as q
from salesweek.operators.cleaning import clean_products as cleaned
from salesweek.reports.common import enriched_and_calendar, load
from salesweek.reports.sql import oracle


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose product, store or day is missing from the dimensions."""
    return q.unmatched_sales(load(spark, folder))


UNMATCHED_SALES_SQL = oracle("""
select * from (
    select s.*,
           s.productId is null
               or s.productId not in (select productid from product_dim) as no_product,
           s.storeId is null or s.storeId not in (select storeid from store_dim) as no_store,
           s.dateId is null or s.dateId not in (select datekey from retail_calendar) as no_date
    from sales_txn s)
where no_product or no_store or no_date
""")


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines delivered more than once, exactly or in a later load."""
    return q.duplicate_sales(load(spark, folder).sales)


DUPLICATE_SALES_SQL = oracle("""
select saleId, count(*) as copies,
       count(*) - (select count(*) from (select distinct * from sales_txn x
                                         where x.saleId = s.saleId)) as exact_copies,
       count(distinct loadTs) as loads, min(loadTs) as first_load, max(loadTs) as last_load,
       (select count(*) from (select distinct netSales, salesUnits, storeId, dateId, productId
                              from sales_txn y where y.saleId = s.saleId)) = 1 as same_content
from sales_txn s group by saleId having count(*) > 1
""")


def late_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts by sale week and by delay after the sale day."""
    enriched, _ = enriched_and_calendar(spark, folder, extra_calendar=("cal_date",),
                                        product_columns=(), store_columns=())
    return q.late_sales_profile(enriched)


LATE_SALES_PROFILE_SQL = oracle("""
select year, week,
       case when d <= 1 then '0-1' when d <= 7 then '2-7' when d <= 30 then '8-30'
            when d <= 90 then '31-90' else '91+' end as bucket,
       count(*) as lines, sum(net_sales) as net_sales
from (select *, date_diff('day', cal_date, (loadTs at time zone 'UTC')::date) as d
      from enriched where cal_date is not null)
group by all
""")


def sales_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the raw feed: nulls, unreadable measures, orphans, repeats."""
    return q.sales_quality_profile(load(spark, folder))


SALES_QUALITY_PROFILE_SQL = oracle(r"""
select count(*) as rows,
       count(*) filter (where netSales is null) as null_net,
       count(*) filter (where salesUnits is null) as null_units,
       count(*) filter (where storeId is null) as null_store,
       count(*) filter (where productId is null) as null_product,
       count(*) filter (where dateId is null) as null_date,
       count(*) filter (where netSales is not null and not coalesce(regexp_full_match(net_text,
           '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)) as bad_net,
       count(*) filter (where salesUnits is not null and not coalesce(
           regexp_full_match(units_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           and try_cast(units_text as decimal(38,10))
               = trunc(try_cast(units_text as decimal(38,10)))
           and try_cast(try_cast(units_text as decimal(38,10)) as integer) is not null, false))
           as bad_units,
       count(*) filter (where productId is not null
                        and productId not in (select productid from product_dim))
           as unknown_product,
       count(*) filter (where storeId is not null
                        and storeId not in (select storeid from store_dim)) as unknown_store,
       count(*) filter (where dateId is not null
                        and dateId not in (select datekey from retail_calendar)) as unknown_date,
       count(*) - (select count(*) from (select distinct * from sales_txn)) as repeated_rows,
       count(*) - count(distinct saleId) as repeated_ids,
       min(loadTs) as min_load, max(loadTs) as max_load
from sales_typed
""")


def attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute spellings that merge once trimmed and upper-cased."""
    return q.attribute_variants(load(spark, folder))


ATTRIBUTE_VARIANTS_SQL = oracle(r"""
select attribute, raw_value, normal, dim_rows from (
    select attribute, raw_value, upper(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) as normal,
           count(*) as dim_rows
    from (select 'division' as attribute, division as raw_value from product_dim
          union all select 'gender', gender from product_dim
          union all select 'category', category from product_dim
          union all select 'channel', channel from store_dim)
    where raw_value is not null group by all)
qualify count(*) over (partition by attribute, normal) > 1
""")


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the product table that no sale refers to."""
    return q.products_never_sold(load(spark, folder))


PRODUCTS_NEVER_SOLD_SQL = oracle("""
select * from product_dim
where productid not in (select productId from sales_txn where productId is not null)
""")


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores in the store table that no sale refers to."""
    return q.stores_without_sales(load(spark, folder))


STORES_WITHOUT_SALES_SQL = oracle("""
select * from store_dim
where storeid not in (select storeId from sales_txn where storeId is not null)
""")


def weekly_restatement_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale week: net sales known a week after the week closed against the final total."""
    enriched, _ = enriched_and_calendar(spark, folder, extra_calendar=("cal_date",),
                                        product_columns=(), store_columns=())
    return q.restatement_share(enriched, 7)


WEEKLY_RESTATEMENT_SHARE_SQL = oracle("""
select year, week, net_on_time, net_final, late_lines, lines,
       case when net_final <> 0 then (net_final - net_on_time)::double / net_final::double end
           as late_share
from (
    select year, week,
           coalesce(sum(net_sales) filter (where on_time), 0)::decimal(28,2) as net_on_time,
           coalesce(sum(net_sales), 0)::decimal(28,2) as net_final,
           count(*) filter (where not on_time) as late_lines, count(*) as lines
    from (select *, (loadTs at time zone 'UTC')::date
                     <= cal_date + (14 - isodow(cal_date))::integer as on_time
          from enriched where cal_date is not null)
    group by year, week)
""")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product table with clean attributes, and what was repaired in each row."""
    return cleaned(load(spark, folder).product)


CLEAN_PRODUCTS_SQL = oracle(r"""
select m.productid, m.division, m.gender, coalesce(correct, m.category) as category,
       list_filter([case when format then 'format' end, case when moved then 'gender' end,
                    case when correct is not null then 'spelling' end], lambda x: x is not null) as repairs
from moved m left join (
    select a.category, min(b.category) as correct
    from counted a join counted b on b.products >= 20 * a.products and a.category != b.category and (
        list_has_any(a.shorter, b.shorter) and length(a.category) = length(b.category)
            and len(list_filter(range(1, length(a.category) + 1), lambda i: a.category[i] != b.category[i])) = 1
        or list_contains(a.shorter, b.category) or list_contains(b.shorter, a.category))
    group by all having count(*) = 1
) using (category)
""", r"""
formatted as (
    select productid, nullif(upper(regexp_replace(division, '^\s+|\s+$', '', 'g')), '') as division,
           nullif(upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') as gender,
           nullif(upper(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') as category,
           (p.division, p.gender, p.category) as delivered
    from product_dim p
),
marked as (
    select *, delivered is distinct from (division, gender, category) as format,
           coalesce(gender is null and contains(category, '_') and split_part(category, '_', 1) in (
               select gender from formatted where gender is not null), false) as moved
    from formatted
),
moved as (
    select productid, division, format, moved, case when moved then split_part(category, '_', 1) else gender end as gender,
           case when moved then nullif(regexp_replace(substr(category, strpos(category, '_') + 1), '^\s+|\s+$', '', 'g'), '')
                else category end as category
    from marked
),
counted as (
    select category, count(*) as products,
           list_transform(range(1, length(category) + 1), lambda i: category[:i - 1] || category[i + 1:]) as shorter
    from moved where category is not null group by all
)
""")
