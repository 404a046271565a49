"""Reports on series identity and the week grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.operators import series as sr
from salesweek.operators import weekly as wk
from salesweek.reports.common import enriched_and_calendar
from salesweek.reports.sql import oracle


def series_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its key text as coded and as specified."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return sr.series_keys(enriched)


SERIES_KEY_SQL = oracle("""
select division, gender, category, channel, year,
       concat_ws('_', division, gender, category, channel, year::varchar) as coded_key,
       concat_ws('_', 'RY' || lpad((year % 100)::varchar, 2, '0'), upper(channel),
                 upper(division), upper(gender), upper(category)) as spec_key
from (select distinct division, gender, category, channel, year from enriched)
""")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The coded key texts that get a document."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return sr.distinct_keys(enriched)


DISTINCT_KEYS_SQL = oracle("""
select distinct concat_ws('_', division, gender, category, channel, year::varchar) as key
from enriched
""")


def distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series that sold, with its coded key and five attributes."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return sr.distinct_series(enriched)


DISTINCT_SERIES_SQL = oracle("""
select concat_ws('_', division, gender, category, channel, year::varchar) as key,
       division, gender, category, channel, year
from (select distinct division, gender, category, channel, year from enriched
      where year is not null)
""")


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Coded key texts shared by different series."""
    enriched, _ = enriched_and_calendar(spark, folder)
    return sr.key_collisions(enriched)


KEY_COLLISIONS_SQL = oracle("""
select key, count(*) as series from (
    select distinct division, gender, category, channel, year,
           concat_ws('_', division, gender, category, channel, year::varchar) as key
    from enriched where year is not null)
group by key having count(*) > 1
""")


def week_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every week of its year for every series that sold in that year."""
    enriched, cal = enriched_and_calendar(spark, folder)
    return wk.week_grid(wk.weekly_totals(enriched), cal)


WEEK_GRID_SQL = oracle("""
select s.division, s.gender, s.category, s.channel, s.year, w.week
from (select distinct division, gender, category, channel, year from enriched
      where year is not null) s
join (select distinct datecalendaryear as year, week from calendar_weeks) w using (year)
""")
