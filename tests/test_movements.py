"""Returns, stock-outs, product ranges and repaired ids against SQL or a plain scan."""

import datetime as dt
import math

import numpy as np
import pytest
from salesweek.operators.levels import level_runs


def test_levels_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(2)

    def cuts(start, n):
        yield from ([[(start, n)]] if n - start >= 4 else [])
        for end in range(start + 4, n - 3):
            yield from ([(start, end), *rest] for rest in cuts(end, n))

    for values in [np.zeros(12), np.repeat([1.0, 9.0], 6), *(rng.integers(0, 4, n) + np.repeat([0, 5], [n // 2, n - n // 2]) for n in range(8, 18))]:
        values = values.astype(float)
        penalty = 3 * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
        costs = [(round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in cut), 6), len(cut), cut)
                 for cut in cuts(0, len(values))]
        assert level_runs(values) == min(costs)[2]
    assert level_runs(np.ones(3)) == [(0, 3)]
