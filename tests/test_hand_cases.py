"""Hand-worked cases on small made-up inputs: edge semantics of the cost and run reports."""

import datetime as dt

import pytest

from fleetlens.operators import costs, pushes, tasks
from fleetlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _cost_rows(spark, rows):
    """Made-up billing rows: (pool tag or None for no map, date, cost)."""
    data = []
    for i, (pool, day, cost) in enumerate(rows):
        tags = None if pool is None else {"worker-pool-id": pool}
        data.append(("sub", "ActualCost", dt.date.fromisoformat(day), "svc", f"r{i}", tags, cost, "USD", T0))
    return spark.createDataFrame(data, SCHEMAS["cost_usage"])


def test_monthly_review(spark):
    rows = _cost_rows(spark, [("a", "2026-01-05", 100.0), ("a", "2026-02-05", 900.0), ("a", "2026-03-05", 150.0),
                              ("b", "2026-01-05", 0.50), ("b", "2026-03-05", 10.01), ("c", "2026-03-05", 10.0),
                              ("d", "2026-01-05", 40.0)])
    r = costs.cost_rows(rows, "sub", "2026-01-01", "2026-03-31")
    change = costs.period_cost_change(r).collect()[0]
    assert (change["first_total"], change["last_total"]) == (140.5, 170.01)
    movers = [(m["pool"], round(m["delta"], 2)) for m in costs.top_cost_movers(r).orderBy("rank").collect()]
    assert movers == [("a", 50.0), ("c", 10.0), ("b", 9.51)]
    assert [p["pool"] for p in costs.new_pools(r).collect()] == ["b"]


def test_spikes_untagged_and_weekly(spark):
    rows = _cost_rows(spark, [("a", "2026-01-01", 10.0), ("a", "2026-01-02", 18.0), ("a", "2026-01-03", 0.005),
                              ("a", "2026-01-04", 32.41), ("b", "2026-01-01", 5.0), (None, "2026-01-05", 1.0),
                              ("", "2026-01-05", 2.0)])
    r = costs.cost_rows(rows, "sub", "2026-01-01", "2026-01-31")
    spikes = {(s["pool"], str(s["usage_date"])): s["spike"] for s in costs.daily_cost_spikes(r).collect()}
    assert ("a", "2026-01-03") not in spikes
    assert [k for k, v in spikes.items() if v] == [("a", "2026-01-04")]
    daily = {(d["pool"], str(d["usage_date"])): d["cost"] for d in costs.daily_cost_by_pool(r).collect()}
    assert daily[("(untagged)", "2026-01-05")] == 3.0
    weeks = {str(w["week"]): w for w in costs.weekly_cost_average(r).collect()}
    # 2026-01-01 is a Thursday: its week starts Monday 2025-12-29 and holds Jan 1 to Jan 4.
    week = weeks["2025-12-29"]
    assert (round(week["weekly_total"], 3), week["days"]) == (65.415, 4)


def test_latest_export_wins(spark):
    base = ("sub", "ActualCost", dt.date(2026, 1, 1), "svc", "r1", {"worker-pool-id": "a"})
    rows = spark.createDataFrame([(*base, 5.0, "USD", T0), (*base, 7.0, "USD", T0 + dt.timedelta(days=3)),
                                  (*base, 7.0, "USD", T0 + dt.timedelta(days=3)),
                                  (*base, 1.0, "USD", T0 + dt.timedelta(days=3))], SCHEMAS["cost_usage"])
    merged = costs.merge_cost_exports(rows).collect()
    assert len(merged) == 1 and merged[0]["cost"] == 8.0


def _runs(spark, rows):
    schema = ("task_id string, run_id bigint, state string, reason_created string, reason_resolved string, "
              "scheduled timestamp, started timestamp, resolved timestamp, worker_group string, worker_id string, "
              "submission_date date")
    return spark.createDataFrame(rows, schema)


def _tasks(spark, ids, pool="p/w", platform="linux64/opt", day=dt.date(2026, 1, 10)):
    tags = ("u", "test", "label", "linux", "o", "proj", "td", "wi", "suite", platform, None)
    return spark.createDataFrame([(t, "g", pool, "s", day, tags) for t in ids], SCHEMAS["ci_tasks"])


def test_queue_summary_exact_small(spark):
    start = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    # Made-up runs: waits of 1 to 10 seconds and one run that never started.
    rows = [(f"t{i}", 0, "completed", "scheduled", "completed", start, start + dt.timedelta(seconds=i),
             start + dt.timedelta(seconds=100), "g", "w", start.date()) for i in range(1, 11)]
    rows.append(("t11", 0, "exception", "scheduled", "deadline-exceeded", start, None,
                 start + dt.timedelta(days=1), None, None, start.date()))
    summary = tasks.queue_time_summary(tasks.pool_runs(_runs(spark, rows), _tasks(spark, [f"t{i}" for i in range(1, 12)]),
                                                      "p/w", "2026-01-10", "2026-01-11")).collect()[0]
    assert tuple(summary) == (11, 10, 5000, 9000, 10000, 1)
    empty = tasks.queue_time_summary(tasks.pool_runs(_runs(spark, rows), _tasks(spark, ["x"]),
                                                    "p/w", "2026-01-10", "2026-01-11")).collect()[0]
    assert tuple(empty) == (0, 0, None, None, None, 0)
    # Tasks filed outside the one-day margin around the window drop out with their runs.
    far = tasks.queue_time_summary(tasks.pool_runs(_runs(spark, rows), _tasks(spark, ["t1"], day=dt.date(2026, 1, 1)),
                                                  "p/w", "2026-01-10", "2026-01-11")).collect()[0]
    assert far["total_rows"] == 0


def test_outcome_percentages(spark):
    at = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(f"t{i}", 0, "completed", "scheduled", reason, at, at, at, "g", "w", at.date())
            for i, reason in enumerate(["completed", "completed", "failed", "superseded"])]
    out = tasks.outcome_rates(_runs(spark, rows), _tasks(spark, [f"t{i}" for i in range(4)]), at, 1).collect()[0]
    assert out["worker_key"] == "p/w/linux64/opt" and out["total"] == 4
    assert (out["completed_pct"], out["failed_pct"], out["canceled_pct"]) == (50.0, 25.0, 0.0)


@pytest.mark.parametrize("substring,expected", [
    ("win", {"ci/win11": 3, "ci/darwin": 2, "(all other pools)": 4}),
    ("nothing", {}),
])
def test_windows_pools_remainder(spark, substring, expected):
    ids = [f"w{i}" for i in range(3)] + [f"d{i}" for i in range(2)] + [f"l{i}" for i in range(4)]
    pools = ["ci/win11"] * 3 + ["ci/darwin"] * 2 + ["ci/linux"] * 4
    tags = ("u", "test", "label", "linux", "o", "proj", "td", "wi", "suite", "p", None)
    t = spark.createDataFrame([(i, "G", p, "s", T0.date(), tags) for i, p in zip(ids, pools)], SCHEMAS["ci_tasks"])
    got = {r["pool"]: r["tasks"] for r in pushes.push_windows_pools(t, "G", substring).collect()}
    assert got == expected
    counts = pushes.push_pool_counts(t, "NOPE").collect()
    assert [tuple(r) for r in counts] == [(None, True, 0)]
