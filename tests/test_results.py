"""SQL, stored results, exports, the coverage snapshot and the failure model."""

import datetime as dt
import os
import tempfile

import pytest

from fleetlens.operators import models
from fleetlens.plans import results
from fleetlens.session import work_dir
from fleetlens.sources.writers import save_result, saved_result


def test_run_sql_parameters(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    df = results.run_sql(spark, base, "SELECT count(*) AS n FROM ci_tasks WHERE submission_date >= :d",
                         {"d": dt.date(2026, 3, 1)})
    raw = spark.read.parquet(os.path.join(base, "ci_tasks.parquet")).where("submission_date >= '2026-03-01'").count()
    assert df.collect()[0]["n"] == raw
    default = results.run_sql(spark, base).collect()
    assert default and all(r["runs"] >= r["started_runs"] for r in default)


def test_saved_result_latest_and_missing(spark):
    store = tempfile.mkdtemp()
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    save_result(spark.createDataFrame([(1,)], "v int"), store, "q", t0)
    save_result(spark.createDataFrame([(2,), (3,)], "v int"), store, "q", t0 + dt.timedelta(hours=1))
    assert sorted(r["v"] for r in saved_result(spark, store, "q").collect()) == [2, 3]
    with pytest.raises(LookupError):
        saved_result(spark, store, "never")


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_export_round_trip(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp()
    from fleetlens.plans import task_reports
    want = sorted((tuple(r) for r in task_reports.outcome_rates(spark, base).collect()), key=_key)
    for fmt in ("csv", "json"):
        got = results.export_query_result(spark, base, fmt=fmt, out_dir=out)
        assert sorted((tuple(r) for r in got.collect()), key=_key) == want
    assert results.export_query_result(spark, base, fmt="csv", limit=3, out_dir=out).count() == 3
    with pytest.raises(ValueError):
        results.export_query_result(spark, base, limit=-1, out_dir=out)


def test_cost_map_round_trip(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = {r["pool"]: r["costs"] for r in results.cost_map_export(spark, base, out_dir=tempfile.mkdtemp()).collect()}
    from fleetlens.plans import cost_reports
    monthly = cost_reports.monthly_cost_by_pool(spark, base).collect()
    assert sum(len(v) for v in got.values()) == len(monthly)
    for r in monthly:
        assert abs(got[r["pool"]][r["month"]] - r["cost"]) < 1e-9


def test_snapshot_refresh_replaces_date(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp()
    first = results.coverage_snapshot_refresh(spark, base, "2026-03-30", root).collect()
    results.coverage_snapshot_refresh(spark, base, "2026-03-31", root).collect()
    again = results.coverage_snapshot_refresh(spark, base, "2026-03-31", root).collect()
    assert {(r["table"], r["rows"]) for r in first} == {(r["table"], r["rows"]) for r in again}
    for table in results.SNAPSHOT_TABLES:
        dates = {str(r["snapshot_date"]) for r in results.read_snapshot(spark, root, table).select("snapshot_date").collect()}
        assert dates == {"2026-03-31"}
    latest = results.read_snapshot(spark, root, "tier_matrix")
    assert latest.count() == [r["rows"] for r in again if r["table"] == "tier_matrix"][0]


def test_failure_model_learns_pool_effect(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up runs for the test: pool "flaky" fails 80% of the time, "steady" 5%.
    tasks, runs = [], []
    for i in range(400):
        pool = "p/flaky" if i % 2 else "p/steady"
        fails = (i % 10 < 8) if pool == "p/flaky" else (i % 20 == 0)
        tasks.append((f"t{i}", "g", pool, "s", t0.date(), ("u", "test", "l", "linux", "o", "proj", "td", "wi",
                                                          "xpcshell", "linux64/opt", None)))
        runs.append((f"t{i}", 0, "failed" if fails else "completed", t0 + dt.timedelta(hours=i)))
    tdf = spark.createDataFrame(tasks, "task_id string, task_group_id string, task_queue_id string, "
                                       "scheduler_id string, submission_date date, tags struct<created_for_user:"
                                       "string, kind:string, label:string, os:string, owned_by:string, project:"
                                       "string, trust_domain:string, worker_implementation:string, test_suite:"
                                       "string, test_platform:string, test_variant:string>")
    rdf = spark.createDataFrame(runs, "task_id string, run_id bigint, state string, scheduled timestamp")
    work_dir(spark)
    scored = models.run_failure_model(rdf, tdf, t0 + dt.timedelta(hours=300))
    # The best possible ranking of these made-up runs scores about 0.86 (the pools overlap).
    assert models.ranking_quality(scored) > 0.8
    rows = scored.collect()
    assert len(rows) == 100
    accuracy = sum(r["predicted_failure"] == r["failed"] for r in rows) / len(rows)
    assert accuracy > 0.8


def test_merge_after_a_stopped_replacement_keeps_newer_exports(spark, data_root, monkeypatch):
    from fleetlens.plans import cost_table

    usage = spark.read.parquet(os.path.join(data_root, "sf0.001", "cost_usage.parquet"))
    table = os.path.join(tempfile.mkdtemp(prefix="cost-"), "table")
    early = usage.where("usage_date < '2026-02-01'")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(cost_table, "_publish", stop)
        with pytest.raises(RuntimeError):
            cost_table.apply_batch(spark, early, table, "full-export")
    cost_table.apply_batch(spark, usage, table, "full-export")
    from fleetlens.operators import costs
    expected = sorted(map(str, costs.merge_cost_exports(usage).collect()))
    assert sorted(map(str, cost_table.current_costs(spark, table).collect())) == expected


def test_one_month_has_no_month_over_month_rows(spark, data_root):
    from fleetlens.plans import cost_reports

    base = os.path.join(data_root, "sf0.01")
    assert cost_reports.month_over_month(spark, base, start="2026-01-01", end="2026-01-31").count() == 0


def test_snapshot_dates(spark):
    from fleetlens.sources.documents import snapshot_dates

    tier, skip = "tier_matrix.json", "tier_skip_crossref.json"
    rows = [("a", tier, '\n{"snapshot_date": "2026-01-02"}'), ("a", skip, "{}"), ("b", tier, '{"snapshot_date": null}'),
            ("b", skip, '{"snapshot_'), ("c", "skip_totals.json", "{}"), ("a", skip, "{}")]
    got = {tuple(r) for r in snapshot_dates(spark.createDataFrame(rows, "folder string, name string, content string")).collect()}
    assert got == {("a", "2026-01-02", "unknown"), ("b", None, None), ("c", None, None)}
