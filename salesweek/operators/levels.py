"""Weeks in which a product group's sales settled at a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.functions.keys import normalize_text

GROUP = ("division", "gender", "category")


def level_runs(values: np.ndarray, shortest: int = 4) -> list[tuple[int, int]]:
    """``values`` cut into runs (start, end) of at least ``shortest``, at the least cost of all ways to cut.

    The cost is the squared deviations from each run's mean and a penalty for each run: 3 ln(n) times
    half the mean squared difference of neighbours. Of equal costs the fewest runs count, then the
    earliest breaks. With fewer values than ``shortest`` there is one run.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)]
    values = values - values.mean()
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = np.append(0, values.cumsum()), np.append(0, (values ** 2).cumsum())
    # From the end on: the least cost of what begins at each place, its number of runs, and where its first run ends.
    cost, runs, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        end = np.arange(start + shortest, n + 1)
        total = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty + cost[end]
        equal = end[total <= total.min() + 1e-10 * (squares[-1] + penalty)]
        best = equal[np.argmin(runs[equal])]
        cost[start], runs[start], ends[start] = total[best - start - shortest], runs[best] + 1, best
    found, at = [], 0
    while at < n:
        found.append((at, int(ends[at])))
        at = found[-1][1]
    return found


def level_shifts(dated: DataFrame) -> DataFrame:
    """One row for each level of weekly net sales of each (division, gender, category).

    ``dated`` has these columns, ``cal_date`` and ``net_sales``; attributes are trimmed and upper-cased. A
    group's series runs from its first to its last week with sales, with 0 where there is nothing to sum.
    Only weekly sums are gathered by group, of which there are as many as the calendar has weeks.
    """
    week = F.to_date(F.date_trunc("week", "cal_date"))
    weekly = dated.where("cal_date is not null").groupBy(*[normalize_text(c).alias(c) for c in GROUP], week.alias("week")).agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("double").alias("net"))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        series = group.assign(week=pd.to_datetime(group["week"])).set_index("week")["net"].sort_index().asfreq("7D", fill_value=0.0)
        found = level_runs(series.to_numpy())
        out = pd.DataFrame([(n, series.index[a].date(), series.index[b - 1].date(), b - a, series.iloc[a:b].mean())
                            for n, (a, b) in enumerate(found, 1)], columns=["segment", "first_week", "last_week", "weeks", "mean_net"])
        for n, column in enumerate(GROUP):
            out.insert(n, column, group[column].iloc[0])
        return out

    return weekly.groupBy(*GROUP).applyInPandas(
        cut, "division string, gender string, category string, segment int, first_week date, last_week date, weeks bigint, mean_net double")
