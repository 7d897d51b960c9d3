"""Queue waits with runs that never started: counted by hand and against ranks."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.operators import waits
from fleetlens.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BEGIN = NOW - dt.timedelta(days=2)


def estimate(spark, rows):
    """Rows of (pool, ms until the start, ms until the end), counted from the same instant; None: not yet."""
    at = lambda ms: None if ms is None else BEGIN + dt.timedelta(milliseconds=ms)
    runs = [(f"t{k}", 0, "x", "x", None, BEGIN, at(s), at(e), None, None, NOW.date()) for k, (_, s, e) in enumerate(rows)]
    tasks = [(f"t{k}", "g", pool, "s", NOW.date(), None) for k, (pool, _, _) in enumerate(rows)]
    found = waits.full_queue_waits(spark.createDataFrame(runs + runs[:1], SCHEMAS["task_runs"]),
                                   spark.createDataFrame(tasks + tasks[:1], SCHEMAS["ci_tasks"]), NOW)
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def by_definition(rows):
    """(started, wait) rows by the formula, one wait after another."""
    left, found = 1.0, [None, None]
    for w in sorted({wait for started, wait in rows if started}):
        left *= 1 - sum(s and x == w for s, x in rows) / sum(x >= w for _, x in rows)
        for k, share in enumerate((0.5, 0.1)):
            if found[k] is None and left <= share + 1e-9:
                found[k] = w
    return tuple(found)


def test_small_pools(spark):
    later = 3 * 86_400_000  # after NOW: hasn't happened yet
    full = 2 * 86_400_000
    rows = [("a", 1000, 9000), ("a", 2000, None), ("a", None, 1500), ("a", 4000, 5000), ("a", 200_000, 300_000),
            ("b", None, 5), ("b", later, None), (None, 70_000, None), (None, None, later), (None, 70_000, None), ("c", -5, 10)]
    assert estimate(spark, rows) == {
        "a": (5, 4, *by_definition([(True, 1000), (True, 2000), (False, 1500), (True, 4000), (True, 200_000)])),
        "b": (2, 0, None, None), None: (3, 2, *by_definition([(True, 70_000), (False, full), (True, 70_000)])), "c": (1, 1, 0, 0)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40).map(lambda k: k * 9_999)), min_size=1, max_size=60))
def test_formula_and_ranks(spark, rows):
    """Waits lie in several ranges; where all runs started, the quantiles are plain ranks."""
    all_started = sorted(wait for _, wait in rows)
    data = [("some", wait if started else None, wait) for started, wait in rows] + [("all", wait, None) for wait in all_started]
    found = estimate(spark, data)
    rank = lambda share: all_started[math.ceil(share * len(rows) - 1e-9) - 1]
    assert found["all"] == (len(rows), len(rows), rank(0.5), rank(0.9))
    assert found["some"][2:] == by_definition(rows)
