"""Estimates and forecasts: tolerance checks against exact or brute-force results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesweek.operators import forecast as fc
from salesweek.operators import weekly as wk
from salesweek.reports.common import enriched_and_calendar

KEYS = ["division", "gender", "category", "channel", "year", "week"]
SERIES = KEYS[:5]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _keyed(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys:] for r in rows}


def test_smoothing_matches_recursion(spark, folder):
    enriched, cal = enriched_and_calendar(spark, folder)
    dense = wk.dense_weekly(wk.weekly_totals(enriched), cal)
    got = _keyed(fc.exponential_smoothing(dense, 0.3).collect(), 5)
    series = defaultdict(list)
    for r in dense.collect():
        series[tuple(r[:5])].append((r["week"], float(r["weekly_sales"])))
    assert got.keys() == series.keys()
    for k, weeks in series.items():
        weeks.sort()
        level = weeks[0][1]
        for _, x in weeks[1:]:
            level = 0.3 * x + 0.7 * level
        last_week, n, forecast = got[k]
        assert last_week == weeks[-1][0] and n == len(weeks)
        assert forecast == pytest.approx(level, rel=1e-9, abs=1e-6)


def _dense(spark, folder):
    enriched, cal = enriched_and_calendar(spark, folder)
    return wk.dense_weekly(wk.weekly_totals(enriched), cal)


def test_demand_forecast_ignores_held_out_values(spark, folder):
    dense = _dense(spark, folder)
    held = (F.col("year") == 2023) & F.col("week").between(27, 52)
    # Replace every held-out value by a made-up one; predictions must not move.
    made_up = F.lit(999).cast("bigint")
    changed = dense.withColumn("weekly_units",
                               F.when(held, made_up).otherwise(F.col("weekly_units")))
    a = fc.seasonal_demand_forecast(dense, 2023, 27, 52).collect()
    b = fc.seasonal_demand_forecast(changed, 2023, 27, 52).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
