"""Push reports agree with their SQL statements on the test tables."""

import os

import pytest

from fleetlens.operators import pushes
from fleetlens.plans import push_reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.select_push, jobs.SELECT_PUSH_SQL),
    (jobs.push_task_groups, jobs.PUSH_TASK_GROUPS_SQL),
    (jobs.push_pool_counts, jobs.PUSH_POOL_COUNTS_SQL),
    (jobs.push_suite_counts, jobs.PUSH_SUITE_COUNTS_SQL),
    (jobs.push_windows_pools, jobs.PUSH_WINDOWS_POOLS_SQL),
    (jobs.push_task_totals, jobs.PUSH_TASK_TOTALS_SQL),
    (jobs.compare_pushes, jobs.COMPARE_PUSHES_SQL),
    (jobs.regression_ranges, jobs.REGRESSION_RANGES_SQL),
    (jobs.push_report, jobs.PUSH_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), base, sql)


def test_cost_volume_review_values(spark):
    """Made-up movers and pushes: a pool that gained, one that is new, one without tasks."""
    movers = spark.createDataFrame([(1, "a", 1.0, 9.0, 8.0), (2, "b", 0.0, 5.0, 5.0), (3, "c", 1.0, 3.0, 2.0)],
                                   "rank int, pool string, first_cost double, last_cost double, delta double")
    tasks = lambda group, **counts: [(f"{group}-{pool}-{suite}-{k}", group, pool, (suite,))
                                     for name, n in counts.items() for pool, suite in [name.split("_")] for k in range(n)]
    rows = (tasks("g1", a_x=3, a_y=1, a_z=2, d_x=1)
            + tasks("g2", a_x=2, a_y=5, a_z=4, a_u=1, a_v=1, b_x=2, d_x=1))
    table = spark.createDataFrame([(t, g, p, {"test_suite": s[0], "kind": "test"}) for t, g, p, s in rows],
                                  "task_id string, task_group_id string, task_queue_id string, tags struct<test_suite string, kind string>")
    found = pushes.cost_volume_review(movers, pushes.compare_pushes(table, "g1", "g2")).collect()
    assert [tuple(r) for r in found] == [(1, "a", 1.0, 9.0, 8.0, 6, 13, 7, False, ["y:+4", "z:+2", "u:+1"]),
                                         (2, "b", 0.0, 5.0, 5.0, 0, 2, 2, True, ["x:+2"]), (3, "c", 1.0, 3.0, 2.0, 0, 0, 0, False, [])]


def test_cost_volume_review_runs(spark, data_root):
    df = jobs.cost_volume_review(spark, os.path.join(data_root, "sf0.01"))
    rows = df.collect()
    assert rows and [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
    for r in rows:
        assert r["task_delta"] == r["tasks_b"] - r["tasks_a"]
