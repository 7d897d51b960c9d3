"""Lasting levels in daily cost series: when did a pool's cost shift for good?"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from statistics import median

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEVEL_DAYS = 7
_ROUNDING = 1e-9  # totals closer than this, relative to the series, are equal


class _Spread:
    """Sum of the distances of growing data from their median."""

    def __init__(self) -> None:
        self.low: list[float] = []  # negated; as many values as ``high`` or one less
        self.high: list[float] = []
        self.total = 0.0  # sum of the high values less that of the low ones

    def add(self, value: float) -> None:
        if self.high and value < self.high[0]:
            heappush(self.low, -value)
            self.total -= value
        else:
            heappush(self.high, value)
            self.total += value
        if len(self.low) > len(self.high):
            moved = -heappop(self.low)
            heappush(self.high, moved)
            self.total += 2 * moved
        elif len(self.high) > len(self.low) + 1:
            moved = heappop(self.high)
            heappush(self.low, -moved)
            self.total -= 2 * moved

    def distance(self) -> float:
        return self.total - (self.high[0] if len(self.high) > len(self.low) else 0.0)


def split_levels(costs: list[float], penalty: float, least_days: int = LEVEL_DAYS) -> list[int]:
    """Where the levels of a series begin: the division with the least total distance from the levels' medians.

    Every level after the first adds ``penalty``. Dynamic programming over the end
    of the last level; a start that another one has beaten for good is given up.
    """
    n, equal = len(costs), _ROUNDING * max(1.0, float(np.abs(costs).sum()))
    best: dict[int, tuple[float, int, int]] = {0: (-penalty, 0, 0)}  # by end: total, levels, start of the last level
    open_starts: dict[int, _Spread] = {}
    given_up: dict[int, int] = {}  # start -> last end it may still serve
    for end in range(1, n + 1):
        if end - 1 in best:
            open_starts[end - 1] = _Spread()
        for start, spread in open_starts.items():
            spread.add(costs[end - 1])
        if end != n and (end < least_days or n - end < least_days):
            continue
        found = None
        for start, spread in open_starts.items():
            total, levels = best[start][0] + penalty + spread.distance(), best[start][1] + 1
            if end - start < least_days < n:
                continue
            if found is None or total < found[0] - equal or (total <= found[0] + equal and levels < found[1]):
                found = total, levels, start
        best[end] = found
        for start, spread in list(open_starts.items()):
            if best[start][0] + spread.distance() > found[0] + equal:
                given_up.setdefault(start, end + least_days - 1)
            if given_up.get(start, n) <= end:
                del open_starts[start]
    starts, end = [], n
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def level_rows(days: pd.DataFrame) -> pd.DataFrame:
    """The levels of one pool's days (``usage_date, cost``); days without a row cost 0."""
    dates = pd.to_datetime(days["usage_date"])
    place = (dates - dates.min()).dt.days.to_numpy()
    costs = np.zeros(place.max() + 1)
    costs[place] = days["cost"]
    change = float(np.abs(np.diff(costs)).mean()) if len(costs) > 1 else 0.0
    starts = split_levels(costs.tolist(), 2 * math.log(len(costs)) * change)
    levels = [median(costs[a:b].tolist()) for a, b in zip(starts, [*starts[1:], len(costs)])]
    first = dates.min() + pd.to_timedelta(starts, unit="D")
    last = [*(first[1:] - pd.Timedelta(days=1)), dates.max()]
    return pd.DataFrame({"subscription": days["subscription"].iloc[0], "pool": days["pool"].iloc[0],
                         "first_day": first.date, "last_day": [d.date() for d in last], "daily_cost": levels,
                         "previous_cost": [None, *levels[:-1]]})


def pool_cost_levels(daily: DataFrame) -> DataFrame:
    """Levels of at least a week in the daily costs of each subscription's pools.

    ``daily`` has one row per subscription, pool and day, so a series is as long
    as the calendar, however many billing lines there are.
    """
    return (daily.select("subscription", "pool", "usage_date", "cost").groupBy("subscription", "pool")
            .applyInPandas(level_rows, "subscription string, pool string, first_day date, last_day date, "
                                       "daily_cost double, previous_cost double"))
