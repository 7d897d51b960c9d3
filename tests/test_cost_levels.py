"""Cost levels: the best division of all, planted shifts on their day, whole tables."""

import datetime as dt
import math
import os
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.operators import cost_levels
from fleetlens.plans import cost_reports


def total(costs, starts, penalty):
    parts = [costs[a:b] for a, b in zip(starts, [*starts[1:], len(costs)])]
    return sum(abs(x - median(part)) for part in parts for x in part) + penalty * (len(starts) - 1)


def divisions(n, least):
    yield [0]
    for cut in range(least, n - least + 1):
        for rest in divisions(n - cut, least):
            yield [0, *(cut + r for r in rest)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=13), st.integers(0, 15), st.integers(1, 4))
def test_no_division_is_better(costs, penalty, least):
    """Whole numbers, so that totals tie; among equal ones the fewest levels must win."""
    found = cost_levels.split_levels([float(c) for c in costs], float(penalty), least)
    best = min((total(costs, d, penalty), len(d)) for d in divisions(len(costs), least))
    assert (total(costs, found, penalty), len(found)) == best
    assert all(b - a >= least for a, b in zip(found, [*found[1:], len(costs)])) or found == [0]


def test_long_series_match_without_giving_up_starts():
    """Dividing 150 days with noise agrees with a plain program that keeps every start."""
    rng = np.random.default_rng(3)
    costs = np.concatenate([rng.normal(m, 4, n) for m, n in ((50, 40), (90, 9), (52, 61), (10, 40))]).tolist()
    best = {0: (-20.0, [])}
    for end in [*range(7, len(costs) - 6), len(costs)]:
        best[end] = min((t + 20 + total(costs[s:end], [0], 0), [*d, s]) for s, (t, d) in best.items() if end - s >= 7)
    assert cost_levels.split_levels(costs, 20.0) == best[len(costs)][1]


def test_planted_shifts(spark):
    first = dt.date(2026, 1, 1)
    day = lambda k: first + dt.timedelta(days=k)
    wave = lambda k: (k * 7 % 5) / 10
    rows = [("s", "shifted", day(k), (20 if k < 30 else 80 if k < 60 else 5) + wave(k)) for k in range(90)]
    rows += [("s", "flat", day(k), 7.0) for k in range(90)] + [("t", "flat", day(5), 3.0)]
    rows += [("s", "spike", day(k), 10 + wave(k) + 500 * (k == 40)) for k in range(90)]
    rows += [("s", "stopped", day(k), 9.0) for k in range(20)] + [("s", "stopped", day(49), 9.0)]  # no rows in between
    rows += [("s", "short", day(k), 1.0 + 50 * (k > 6)) for k in range(13)]
    found = cost_levels.pool_cost_levels(spark.createDataFrame(rows, "subscription string, pool string, usage_date date, cost double"))
    levels = {}
    for r in sorted(found.collect()):
        levels.setdefault((r.subscription, r.pool), []).append(((r.first_day - first).days, (r.last_day - first).days, round(r.daily_cost)))
    assert levels == {("s", "shifted"): [(0, 29, 20), (30, 59, 80), (60, 89, 5)], ("s", "flat"): [(0, 89, 7)],
                      ("t", "flat"): [(5, 5, 3)], ("s", "spike"): [(0, 89, 10)], ("s", "stopped"): [(0, 19, 9), (20, 49, 0)],
                      ("s", "short"): [(0, 12, 1)]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    """Levels cover each day once, start with the median before, and no single change makes the total less."""
    base = os.path.join(data_root, folder)
    series = {}
    for r in cost_reports.daily_cost_by_subscription(spark, base).collect():
        series.setdefault((r.subscription, r.pool), {})[r.usage_date] = r.cost
    levels = {}
    for r in sorted(cost_reports.pool_cost_levels(spark, base).collect(), key=lambda r: r.first_day):
        levels.setdefault((r.subscription, r.pool), []).append(r)
    assert levels.keys() == series.keys()
    for key, found in levels.items():
        first, n = min(series[key]), (max(series[key]) - min(series[key])).days + 1
        costs = [series[key].get(first + dt.timedelta(days=k), 0.0) for k in range(n)]
        starts = [(r.first_day - first).days for r in found]
        assert [(r.last_day - first).days + 1 for r in found] == [*starts[1:], n]
        assert [r.previous_cost for r in found] == [None, *(r.daily_cost for r in found[:-1])]
        assert [r.daily_cost for r in found] == [median(costs[a:b]) for a, b in zip(starts, [*starts[1:], n])]
        penalty = 2 * math.log(n) * float(np.abs(np.diff(costs)).mean()) if n > 1 else 0
        others = [starts[:k] + starts[k + 1:] for k in range(1, len(starts))]
        others += [sorted({*starts, c}) for c in range(7, n - 6) if all(abs(c - s) >= 7 for s in starts)]
        assert all(total(costs, starts, penalty) <= total(costs, o, penalty) + 1e-6 for o in others)
