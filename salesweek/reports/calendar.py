"""Calendar reports: recovered dates, the completed calendar, and its check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.operators import calendar as cal
from salesweek.reports.common import load
from salesweek.reports.sql import oracle


def calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar day's date, with the month inferred from day resets."""
    return cal.calendar_dates(load(spark, folder).calendar)


CALENDAR_DATES_SQL = oracle("select datekey, cal_date, month from calendar_weeks")


def calendar_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar completed with date, month, ISO week and ISO week-year."""
    return cal.complete_calendar(load(spark, folder).calendar).orderBy("cal_date")


CALENDAR_WEEKS_SQL = oracle("""
select datekey, datecalendarday, datecalendaryear, weeknumberofseason, month, cal_date, week,
       iso_year
from calendar_weeks order by cal_date
""")


def calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: day count, date range and whether the inferred dates are sound."""
    return cal.calendar_check(load(spark, folder).calendar)


CALENDAR_CHECK_SQL = oracle("""
select datecalendaryear as year, count(*) as n_days, min(d) as first_date, max(d) as last_date,
       bool_and(coalesce(row_ok, false)) as valid
from (
    select *,
           d is not null and case
               when lag(datekey) over w is null then month(d) = 1 and day(d) = 1
               else datekey = lag(datekey) over w + 1 and d = lag(d) over w + 1 end as row_ok
    from (select *, try_cast(printf('%04d-%02d-%02d', datecalendaryear, month, datecalendarday)
                             as date) as d
          from calendar_months)
    window w as (partition by datecalendaryear order by datekey)
)
group by datecalendaryear
""")
