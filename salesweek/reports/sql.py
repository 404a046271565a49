"""Reference SQL for the reports, in DuckDB's dialect.

Each report that can be stated in SQL has a constant beside its code (for
example ``WEEKLY_TOTALS_SQL``) that computes the same result over the four
input tables registered as views.  The test suite runs both and compares
them row for row.  The SQL restates the rules independently of the Spark
code: month inference, number reading, rounding and ISO weeks.
"""

from __future__ import annotations

# Shared definitions, prepended to every reference query.
#   calendar_weeks: the calendar with month, cal_date, ISO week and week-year.
#   sales_typed:    the fact with lenient net_sales / sales_units.
#   enriched:       every sale with year (calendar year), week and attributes.
#   enriched_iso:   the same with the ISO week-year as year.
BASE_CTES = r"""
calendar_months as (
    select *,
           sum(case when datecalendarday = 1 then 1 else 0 end) over (
               partition by datecalendaryear order by datekey
               rows between unbounded preceding and current row)::integer as month
    from retail_calendar
),
calendar_weeks as (
    select datekey, datecalendarday, datecalendaryear, weeknumberofseason, month,
           make_date(datecalendaryear, month, datecalendarday) as cal_date,
           week(make_date(datecalendaryear, month, datecalendarday))::integer as week,
           isoyear(make_date(datecalendaryear, month, datecalendarday))::integer as iso_year
    from calendar_months
),
sales_trimmed as (
    select *,
           regexp_replace(netSales, '^\s+|\s+$', '', 'g') as net_text,
           regexp_replace(salesUnits, '^\s+|\s+$', '', 'g') as units_text
    from sales_txn
),
sales_typed as (
    select *,
           case when regexp_full_match(net_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                then try_cast(net_text as decimal(18,2)) end as net_sales,
           case when regexp_full_match(units_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                then try_cast(trunc(try_cast(units_text as decimal(38,10))) as integer)
           end as sales_units
    from sales_trimmed
),
enriched_base as (
    select s.saleId, s.net_sales, s.sales_units, s.dateId, s.productId, s.storeId, s.loadTs,
           s.netSales, s.salesUnits,
           c.datecalendaryear, c.iso_year, c.week, c.cal_date, c.month, c.weeknumberofseason,
           p.division, p.gender, p.category, st.channel, st.country
    from sales_typed s
    left join calendar_weeks c on s.dateId = c.datekey
    left join product_dim p on s.productId = p.productid
    left join store_dim st on s.storeId = st.storeid
),
enriched as (
    select *, datecalendaryear as year from enriched_base
),
enriched_iso as (
    select *, iso_year as year from enriched_base
)
"""


def oracle(body: str, ctes: str = "") -> str:
    """Prefix ``body`` with the shared definitions (and optional extra CTEs)."""
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"with {BASE_CTES.strip()}{extra}\n{body.strip()}\n"
