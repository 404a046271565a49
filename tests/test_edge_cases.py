"""Edge cases on small hand-built tables (every row here is made up for the tests)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesweek.functions.measures import amount, amount_strict, units, units_strict
from salesweek.operators import calendar as cal
from salesweek.operators import documents as docs
from salesweek.operators import weekly as wk
from salesweek.operators.enrich import enrich
from tests.fixtures import calendar_rows, datekey, tables

P1, P2 = "00910400000017", "00910400000024"


def _week_values(doc, row=0):
    return doc["dataRows"][row]["dataRow"]


def test_week_list_with_holes_keeps_numeric_order(spark):
    weekly = spark.createDataFrame(
        [("A", "B", "C", "D", 2018, 5, Decimal("1.00"), 1)],
        "division string, gender string, category string, channel string, year int, week int, "
        "weekly_sales decimal(28,2), weekly_units bigint")
    weeks = spark.createDataFrame([(2018, [5, 6, 10])], "year int, weeks array<int>")
    framed = wk.series_weeks(weekly).join(weeks, "year")
    text = framed.select(F.to_json(docs.week_map("net", "decimal(28,2)"))).first()[0]
    assert list(json.loads(text)) == ["W5", "W6", "W10"]


def test_several_shuffled_years_give_real_dates(spark):
    rows = calendar_rows(dt.date(1999, 1, 1), dt.date(2001, 12, 31), shuffle=True)
    out = cal.calendar_dates(spark.createDataFrame(rows, "datekey bigint, datecalendarday int, "
                                                         "datecalendaryear int, "
                                                         "weeknumberofseason int")).collect()
    from tests.fixtures import EPOCH
    for r in out:
        assert r["cal_date"] == EPOCH + dt.timedelta(days=r["datekey"])
    assert any(r["cal_date"] == dt.date(2000, 2, 29) for r in out)


def _calendar_df(spark, rows):
    return spark.createDataFrame(rows, "datekey bigint, datecalendarday int, "
                                       "datecalendaryear int, weeknumberofseason int")


def test_impossible_calendars_fail(spark):
    mid_month = calendar_rows(dt.date(2018, 1, 15), dt.date(2018, 12, 31))
    # 1 and 2 March relabelled as 29 and 30 February.
    march_1 = datekey(dt.date(2018, 3, 1))
    feb_30 = [(k, {march_1: 29, march_1 + 1: 30}.get(k, d), y, w)
              for (k, d, y, w) in calendar_rows(dt.date(2018, 1, 1), dt.date(2018, 12, 31))]
    mid_year = calendar_rows(dt.date(2018, 3, 1), dt.date(2018, 12, 31))
    for rows in (mid_month, feb_30, mid_year):
        df = _calendar_df(spark, rows)
        with pytest.raises(Exception):
            cal.calendar_dates(df).collect()
        (check,) = cal.calendar_check(df).collect()
        assert check["valid"] is False
        with pytest.raises(ValueError):
            cal.assert_calendar_valid(df)


def test_valid_calendar_check(spark):
    df = _calendar_df(spark, calendar_rows(dt.date(2018, 1, 1), dt.date(2019, 12, 31)))
    checks = {r["year"]: r for r in cal.calendar_check(df).collect()}
    assert checks[2018]["valid"] and checks[2019]["valid"]
    assert checks[2018]["n_days"] == 365 and checks[2018]["last_date"] == dt.date(2018, 12, 31)


def test_null_measures_stay_null_in_totals_and_zero_in_grid(spark):
    t = tables(spark, [("1", None, None, "9001", dt.date(2018, 1, 10), P1),
                       ("2", "", "", "9001", dt.date(2018, 1, 11), P1)])
    cal_weeks = cal.complete_calendar(t.calendar)
    weekly = wk.weekly_totals(enrich(t, calendar_weeks=cal_weeks))
    (row,) = weekly.collect()
    assert row["weekly_sales"] is None and row["weekly_units"] is None
    (filled,) = wk.fill_missing_measures(weekly).collect()
    assert filled["weekly_sales"] == 0 and filled["weekly_units"] == 0
    dense = wk.dense_weekly(weekly, cal_weeks).where("week = 2").collect()
    assert dense[0]["weekly_sales"] == 0


def test_bad_numbers_lenient_and_strict(spark):
    df = spark.createDataFrame([("x", "5.7"), (" 12.505 ", "+3"), ("1e1", "1e1"), ("-2.50", "-2.0"),
                                ("N/A", "two"), ("12,50", " 4"), ("1.2.3", ""), ("NaN", None)],
                               "n string, u string")
    got = df.select(amount("n").alias("a"), units("u").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [
        (None, 5), (Decimal("12.51"), 3), (Decimal("10.00"), 10), (Decimal("-2.50"), -2),
        (None, None), (None, 4), (None, None), (None, None)]
    with pytest.raises(Exception):
        df.select(amount_strict("n")).collect()
    with pytest.raises(Exception):
        df.select(units_strict("u")).collect()
    clean = spark.createDataFrame([("1.005", "2.0"), (None, "1e1")], "n string, u string")
    got = clean.select(amount_strict("n"), units_strict("u")).collect()
    assert [tuple(r) for r in got] == [(Decimal("1.01"), 2), (None, 10)]


def test_returns_and_repeats_all_count(spark):
    sale = ("1", "10.00", "2", "9001", dt.date(2018, 1, 10), P1)
    t = tables(spark, [sale, sale, ("2", "-4.00", "-1", "9001", dt.date(2018, 1, 10), P1)])
    (row,) = wk.weekly_totals(enrich(t)).collect()
    assert row["weekly_sales"] == Decimal("16.00") and row["weekly_units"] == 3


def test_weekly_totals_ordered_by_key(spark):
    products = [("p1", "B", "X", "Y"), ("p2", "A", "X", "Y")]
    t = tables(spark, [("1", "1.00", "1", "9001", dt.date(2018, 2, 10), "p1"),
                       ("2", "1.00", "1", "9001", dt.date(2018, 1, 10), "p2"),
                       ("3", "1.00", "1", "9001", dt.date(2018, 3, 10), "p2")], products=products)
    rows = wk.ordered_by_key(wk.weekly_totals(enrich(t))).collect()
    assert [(r["division"], r["week"]) for r in rows] == [("A", 2), ("A", 10), ("B", 6)]
