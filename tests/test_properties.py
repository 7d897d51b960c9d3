"""Properties that must hold whatever the data: partitioning, totals, quantile order, sizes."""

import os

import pytest

from fleetlens.operators import costs, tasks
from fleetlens.plans import coverage_reports, task_reports
from fleetlens.sources.tables import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("parts", [1, 17])
def test_cost_reports_ignore_partitioning(spark, data_root, parts):
    base = os.path.join(data_root, "odd")
    raw = load(spark, base, "cost_usage")
    sub = "5d1f0c2e-7a41-4e0b-9c55-0a17e3b7c001"
    for report in (costs.monthly_cost_by_pool, costs.monthly_cost_totals, costs.top_cost_movers):
        a = report(costs.cost_rows(raw, sub, "2026-01-01", "2026-03-31"))
        b = report(costs.cost_rows(raw.repartition(parts), sub, "2026-01-01", "2026-03-31"))
        assert _rows(a) == _rows(b)


def test_pool_costs_add_up_to_month_totals(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = costs.cost_rows(load(spark, base, "cost_usage"), None, "2026-01-01", "2026-03-31")
    per_pool = {}
    for r in costs.monthly_cost_by_pool(rows).collect():
        per_pool[r["month"]] = per_pool.get(r["month"], 0.0) + r["cost"]
    totals = {r["month"]: r["total"] for r in costs.monthly_cost_totals(rows).collect()}
    assert per_pool.keys() == totals.keys()
    for month, total in totals.items():
        assert abs(per_pool[month] - total) <= 1e-6 * max(1.0, abs(total))


def test_quantiles_are_ordered(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    runs = tasks.pool_runs(load(spark, base, "task_runs"), load(spark, base, "ci_tasks"), None,
                           "2026-01-01", "2026-04-01")
    for r in tasks.queue_time_by_group(runs, limit=1000).collect():
        assert r["median_queue_ms"] <= r["p90_queue_ms"] <= r["max_queue_ms"]


def test_matrix_is_full_product(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    c = coverage_reports.Checkouts.load(spark, base)
    assert c.matrix.count() == c.catalog.count() * c.platforms.count()
    assert c.matrix.select("revision", "suite", "platform").distinct().count() == c.matrix.count()


def test_run_reports_ignore_partitioning(spark, data_root):
    base = os.path.join(data_root, "odd")
    a = task_reports.retry_summary(spark, base)
    b = tasks.retry_summary(load(spark, base, "task_runs").repartition(13), load(spark, base, "ci_tasks").repartition(5))
    assert _rows(a) == _rows(b)
