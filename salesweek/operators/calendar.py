"""Completing the day calendar.

The calendar holds ``datekey`` (one higher each day), day of month and
calendar year, but no month and no date.  The month is recovered from
day-of-month resets: within a year, in ``datekey`` order, a row's month is
the number of that year's rows with day 1 up to and including it.  This is
a running count over a window partitioned by year, so each year is one
small window partition (at most 366 rows) and no row passes through the
Spark driver.

From the date come the ISO week (weeks start on Monday, week 1 holds the
year's first Thursday) and the ISO week-year, which differs from the
calendar year around New Year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_window():
    return (Window.partitionBy("datecalendaryear").orderBy("datekey")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def inferred_month() -> Column:
    """Running count of day-1 rows of the same year, in datekey order."""
    return F.sum((F.col("datecalendarday") == 1).cast("int")).over(_month_window())


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day), or null when the triple is no real date.

    Built from the first of the month plus ``day - 1`` days, then checked to
    stay in that month, so it never raises whatever the ANSI setting.
    """
    ok = month.between(1, 12) & day.between(1, 31)
    first = F.make_date(year, F.when(ok, month).otherwise(F.lit(1)), F.lit(1))
    candidate = F.date_add(first, F.when(ok, day - 1).otherwise(F.lit(0)))
    return F.when(ok & (F.month(candidate) == month), candidate)


def with_dates(calendar: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``month`` and ``cal_date`` to the calendar.

    With ``strict`` the job fails on any row whose month is 0 or above 12 or
    whose (year, month, day) is no real date; otherwise such rows get a
    null date.
    """
    month = F.col("month")
    date = date_or_null(F.col("datecalendaryear"), month, F.col("datecalendarday"))
    if strict:
        date = F.when(
            date.isNull(),
            F.raise_error(F.concat(
                F.lit("impossible calendar row: datekey "), F.col("datekey").cast("string"),
                F.lit(" year "), F.col("datecalendaryear").cast("string"),
                F.lit(" inferred month "), F.coalesce(month.cast("string"), F.lit("none")),
                F.lit(" day "), F.col("datecalendarday").cast("string"))),
        ).otherwise(date)
    return (calendar.withColumn("month", inferred_month().cast("int"))
            .withColumn("cal_date", date))


def _follows_on() -> Column:
    """Whether a dated row is its year's 1 January, or the day after the year's row before it."""
    w = Window.partitionBy("datecalendaryear").orderBy("datekey")
    first = F.row_number().over(w) == 1
    row_ok = (
        F.col("cal_date").isNotNull()
        & F.when(first, (F.month("cal_date") == 1) & (F.dayofmonth("cal_date") == 1))
        .otherwise((F.col("datekey") == F.lag("datekey").over(w) + 1)
                   & (F.col("cal_date") == F.date_add(F.lag("cal_date").over(w), 1)))
    )
    return F.coalesce(row_ok, F.lit(False))


def complete_calendar(calendar: DataFrame, strict: bool = True) -> DataFrame:
    """The calendar with ``month``, ``cal_date``, ISO ``week`` and ``iso_year``.

    Keeps the four delivered columns unchanged.  This is the dimension every
    weekly job joins to.  With ``strict`` any job that uses it fails when a
    year is invalid by the rules of :func:`calendar_check`, naming the year.
    """
    dated = with_dates(calendar, strict=strict)
    if strict:
        dated = dated.withColumn("sound", _follows_on()).where(F.when(F.col("sound"), True).otherwise(
            F.raise_error(F.concat(F.lit("calendar is invalid for year "),
                                   F.coalesce(F.col("datecalendaryear").cast("string"), F.lit("null")))).cast("boolean")))
    return dated.select(
        "datekey", "datecalendarday", "datecalendaryear", "weeknumberofseason",
        "month", "cal_date",
        F.weekofyear("cal_date").cast("int").alias("week"),
        F.extract(F.lit("YEAROFWEEK"), F.col("cal_date")).cast("int").alias("iso_year"),
    )


def calendar_dates(calendar: DataFrame) -> DataFrame:
    """``datekey``, ``cal_date`` and ``month`` per calendar row; fails on an impossible calendar."""
    return with_dates(calendar, strict=True).select("datekey", "cal_date", "month")


def calendar_check(calendar: DataFrame) -> DataFrame:
    """One row per calendar year saying whether its inferred dates are sound.

    A year is valid when every row's (year, month, day) is a real date, the
    first row is 1 January, the month never exceeds 12, and each row's date
    is one day after the previous row's while its datekey is one higher.
    Rows before the first day 1 have month 0, which makes the year invalid.
    """
    dated = with_dates(calendar, strict=False)
    checked = dated.withColumn("row_ok", _follows_on())
    return (checked.groupBy(F.col("datecalendaryear").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min("cal_date").alias("first_date"),
                 F.max("cal_date").alias("last_date"),
                 F.bool_and("row_ok").alias("valid")))


def assert_calendar_valid(calendar: DataFrame) -> None:
    """Raise ``ValueError`` naming the invalid years, if any.

    Collects one row per calendar year, so the result is bounded by the
    number of years, never by the fact.
    """
    bad = [r["year"] for r in calendar_check(calendar).where(~F.col("valid"))
           .select("year").collect()]
    if bad:
        raise ValueError(f"calendar is invalid for years {sorted(bad)}")


def year_weeks(calendar_weeks: DataFrame, basis: str = "calendar") -> DataFrame:
    """Sorted ISO week numbers per year: ``(year, weeks array<int>)``.

    ``basis='calendar'`` lists the distinct ISO weeks of the dates whose
    calendar year is ``year`` (so 31 December may add week 1);
    ``basis='iso'`` lists all weeks of ISO week-year ``year``, up to that of
    28 December, also where the calendar holds only part of them.  One row per
    year with at most 53 weeks, so the table is tiny and bounded by the
    calendar's span.
    """
    if basis == "iso":
        last = F.weekofyear(F.make_date("year", F.lit(12), F.lit(28)))
        return (calendar_weeks.select(F.col("iso_year").alias("year")).where("year is not null").distinct()
                .withColumn("weeks", F.sequence(F.lit(1), last)))
    return (calendar_weeks.groupBy(F.col("datecalendaryear").alias("year"))
            .agg(F.array_sort(F.collect_set("week")).alias("weeks")))
