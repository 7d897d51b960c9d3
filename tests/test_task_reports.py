"""Task and run reports agree with their SQL statements on the test tables."""

import os

import pytest

from fleetlens.plans import task_reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.pool_runs, jobs.POOL_RUNS_SQL),
    (jobs.queue_time_summary, jobs.QUEUE_TIME_SUMMARY_SQL),
    (jobs.queue_time_by_group, jobs.QUEUE_TIME_BY_GROUP_SQL),
    (jobs.outcome_rates, jobs.OUTCOME_RATES_SQL),
    (jobs.task_group_cost, jobs.TASK_GROUP_COST_SQL),
    (jobs.run_cost_detail, jobs.RUN_COST_DETAIL_SQL),
    (jobs.task_details, jobs.TASK_DETAILS_SQL),
    (jobs.worker_cost_uptime, jobs.WORKER_COST_UPTIME_SQL),
    (jobs.pending_tasks, jobs.PENDING_TASKS_SQL),
    (jobs.recent_tasks, jobs.RECENT_TASKS_SQL),
    (jobs.task_suite_labels, jobs.TASK_SUITE_LABELS_SQL),
    (jobs.retry_summary, jobs.RETRY_SUMMARY_SQL),
    (jobs.intermittent_by_suite, jobs.INTERMITTENT_BY_SUITE_SQL),
    (jobs.suite_run_cost, jobs.SUITE_RUN_COST_SQL),
    (jobs.approx_pool_workers, jobs.APPROX_POOL_WORKERS_SQL),
    (jobs.frequent_failing_labels, jobs.FREQUENT_FAILING_LABELS_SQL),
    (jobs.daily_queue_percentiles, jobs.DAILY_QUEUE_PERCENTILES_SQL),
    (jobs.failing_workers, jobs.FAILING_WORKERS_SQL),
    (jobs.full_queue_waits, jobs.FULL_QUEUE_WAITS_SQL),
    (jobs.failing_together, jobs.FAILING_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), base, sql)
