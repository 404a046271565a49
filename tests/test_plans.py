"""Physical plans: no Python in the hot path, the fact pre-aggregated before it
shuffles, dimensions broadcast, top-k limited before the shuffle."""

import re
from salesweek.reports import analytics, quality


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_scan_to_first_exchange(plan: str) -> list[str]:
    """Operators between the sales scan and the first shuffle above it."""
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines)
                if "FileScan parquet" in line and "netSales" in line)
    above = []
    for line in reversed(lines[:scan]):
        if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line:
            break
        above.append(line.strip())
    return above


def test_series_windows_reuse_partitioning(spark, sf0001):
    plan = _plan(analytics.rolling_4_week_sales(spark, sf0001))
    window = plan.index("Window [sum(weekly_sales")
    explode = plan.index("Generate explode")
    between = plan[window:explode]
    assert "Exchange" not in between


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(analytics.top_products_yearly(spark, sf0001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "SortAggregate" not in plan


def test_duplicate_sales_shuffle_once(spark, sf0001):
    plan = _plan(quality.duplicate_sales(spark, sf0001)).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
