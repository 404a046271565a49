"""Clean products and forecasts that add up, on made-up rows and against their rules."""

import datetime as dt
from collections import defaultdict

import pytest
from salesweek.operators.cleaning import clean_products
from salesweek.operators.enrich import PRODUCT_COLUMNS, enrich, join_product
from salesweek.operators.hierarchy import hierarchy_forecast
from salesweek.reports.common import load
from salesweek.sources.schemas import PRODUCT_SCHEMA
from tests.fixtures import calendar_rows, tables


def test_clean_products(spark):
    many = [(f"r{n}", "SHOES", "KIDS", "RUNNING") for n in range(40)] + [(f"t{n}", "SHOES", "MENS", "TÖNNIS") for n in range(20)]
    close = [(f"{c}{n}", "SHOES", "MENS", c) for c in ("GOLFA", "GOLFB") for n in range(20)]
    odd = [("1", " shoes", "", "Runing "), ("2", "SHOES", None, "kids_ running"), ("3", "SHOES", None, "KIDS_"),
           ("4", "SHOES", None, "PETS_RUNNING"), ("5", "SHOES", "MENS", "KIDS_RUNNING"), ("6", None, None, None),
           ("7", "SHOES", "KIDS", "TONNIS"), ("8", "SHOES", "KIDS", "GOLFC"), ("9", "SHOES", None, "kids_RUNNINGS"),
           ("10", "SHOES", "KIDS", "RNUNING")]
    rows = clean_products(spark.createDataFrame(many + close + odd, PRODUCT_SCHEMA)).collect()
    found = {r["productid"]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(found) == len(many + close + odd)
    assert [found[str(n)] for n in range(1, 11)] == [
        ("SHOES", None, "RUNNING", ["format", "spelling"]), ("SHOES", "KIDS", "RUNNING", ["format", "gender"]),
        ("SHOES", "KIDS", None, ["gender"]), ("SHOES", None, "PETS_RUNNING", []), ("SHOES", "MENS", "KIDS_RUNNING", []),
        (None, None, None, []), ("SHOES", "KIDS", "TÖNNIS", ["spelling"]), ("SHOES", "KIDS", "GOLFC", []),
        ("SHOES", "KIDS", "RUNNING", ["format", "gender", "spelling"]), ("SHOES", "KIDS", "RNUNING", [])]
    assert clean_products(spark.createDataFrame([], PRODUCT_SCHEMA)).count() == 0


def check_sums(rows):
    """Every group's forecast is its children's sum, and none is negative."""
    groups = {(r["week_start"], r["level"], *[r[c] for c in PRODUCT_COLUMNS[:r["level"]]]): r["forecast_units"] for r in rows}
    assert len(groups) == len(rows) and min(groups.values(), default=0) >= 0
    parts = defaultdict(float)
    for (week, level, *names), units in groups.items():
        if level:
            parts[(week, level - 1, *names[:-1])] += units
    assert parts == pytest.approx({k: v for k, v in groups.items() if k[1] < 3}, rel=1e-9)
    return groups


def test_forecast_of_short_history(spark):
    """A group of returns only, unknown products and no earlier season; later sales don't count."""
    start, products = dt.date(2018, 7, 2), [("a", "SHOES", "KIDS", "GOLF"), ("b", "SHOES", None, "GOLF"), ("c", "HATS", None, None)]
    day = dt.date(2018, 6, 1)
    sales = [("1", "1", "52", "s", day, "a"), ("2", "1", "-3", "s", day, "b"), ("3", "1", "26", "s", day, "x"), ("4", "1", None, "s", day, "x")]

    def forecast(rows):
        t = tables(spark, rows, calendar_rows(dt.date(2018, 1, 1), dt.date(2018, 12, 31)), products)
        dated = enrich(t, extra_calendar=("cal_date",), product_columns=(), store_columns=())
        return check_sums(hierarchy_forecast(dated, t.product, start).collect())

    found = forecast(sales)
    assert len(found) == 26 * (3 + 3 + 2 + 1)
    assert found[(start, 3, "SHOES", None, "GOLF")] == 0 and found[(start, 3, "SHOES", "KIDS", "GOLF")] == pytest.approx(2, rel=0.1)
    assert found == forecast(sales + [("5", "1", "900", "s", start, "c")])
    assert forecast([]) == {}
