"""Invalid calendars, calendars that end inside an ISO year, and amounts that do not fit."""

import datetime as dt
from decimal import Decimal

import pytest

from salesweek.operators.enrich import enrich
from salesweek.operators.weekly import weekly_totals
from salesweek.session import shared_dir
from tests.fixtures import calendar_rows, datekey, tables

P = "00910400000017"


def test_a_missing_day_stops_weekly_totals(spark):
    days = [r for r in calendar_rows(dt.date(2018, 1, 1), dt.date(2018, 12, 31)) if r[0] != datekey(dt.date(2018, 2, 10))]
    t = tables(spark, [("1", "1.00", "1", "9001", dt.date(2018, 5, 5), P)], calendar=days)
    with pytest.raises(Exception, match="invalid for year 2018"):
        weekly_totals(enrich(t)).collect()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
