"""Calendar inference against Python's calendar, on random spans of whole years in random order."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesweek.operators import calendar as cal

SCHEMA = "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int"


def _rows(first_year: int, years: int, key_offset: int, seed: int):
    start = dt.date(first_year, 1, 1)
    end = dt.date(first_year + years - 1, 12, 31)
    rows, day = [], start
    while day <= end:
        rows.append((key_offset + (day - start).days, day.day, day.year, 1))
        day += dt.timedelta(days=1)
    random.Random(seed).shuffle(rows)
    return rows, start


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(1896, 2096), st.integers(1, 3), st.integers(0, 10 ** 6), st.integers(0, 99))
def test_dates_weeks_and_check_match_python(spark, first_year, years, key_offset, seed):
    rows, start = _rows(first_year, years, key_offset, seed)
    df = spark.createDataFrame(rows, SCHEMA)
    for r in cal.complete_calendar(df).collect():
        expected = start + dt.timedelta(days=r["datekey"] - key_offset)
        iso = expected.isocalendar()
        assert r["cal_date"] == expected
        assert (r["month"], r["week"], r["iso_year"]) == (expected.month, iso.week, iso.year)
    checks = cal.calendar_check(df).collect()
    assert len(checks) == years and all(c["valid"] for c in checks)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(1990, 2030), st.integers(1, 360), st.integers(0, 99))
def test_a_missing_day_makes_its_year_invalid(spark, year, gap, seed):
    rows, _ = _rows(year, 1, 0, seed)
    kept = [r for r in rows if r[0] != gap]
    (check,) = cal.calendar_check(spark.createDataFrame(kept, SCHEMA)).collect()
    assert check["valid"] is False and check["n_days"] == len(kept)
