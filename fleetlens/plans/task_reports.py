"""Runnable task and run reports: ``job(spark, base_dir, **params) -> DataFrame``.

Each job loads the tables it needs from ``base_dir`` and calls the operator of
the same name in ``fleetlens.operators.tasks``. Defaults describe one worker
pool over February 2026; pass other values for other pools and periods.
The ``*_SQL`` constants state the same results in DuckDB SQL for the default
parameters; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity, failures, waits
from fleetlens.operators import tasks as ops
from fleetlens.session import work_dir
from fleetlens.sources.tables import load

POOL = "ci-t/win11-64-hw"
START = "2026-02-01"
END = "2026-03-01"
AS_OF = "2026-03-31T00:00:00+00:00"
USER = "ci-bot@example.org"


def pool_runs(spark: SparkSession, base_dir: str, pool: str = POOL, start: str = START,
              end: str = END, margin_days: int = 1) -> DataFrame:
    """All runs of one pool scheduled in ``[start, end)``, with task group, project, user and label."""
    return ops.pool_runs(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"),
                         pool, start, end, margin_days)


def queue_time_summary(spark: SparkSession, base_dir: str, pool: str = POOL, start: str = START,
                       end: str = END) -> DataFrame:
    """One-row queue-time summary of a pool: counts, median, p90, max wait, expired runs."""
    return ops.queue_time_summary(pool_runs(spark, base_dir, pool, start, end))


def queue_time_by_group(spark: SparkSession, base_dir: str, pool: str = POOL, start: str = START,
                        end: str = END, limit: int = 50) -> DataFrame:
    """Task groups of a pool with the worst queue waits, top 50 by max wait."""
    return ops.queue_time_by_group(pool_runs(spark, base_dir, pool, start, end), limit)


def outcome_rates(spark: SparkSession, base_dir: str, as_of: str = AS_OF, days: int = 30,
                  limit: int = 10, platform_prefix: str | None = None) -> DataFrame:
    """Outcome percentages of recent runs per worker type and platform, top N by volume."""
    return ops.outcome_rates(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"),
                             as_of, days, limit, platform_prefix)


def task_group_cost(spark: SparkSession, base_dir: str, start_date: str = START,
                    user_email: str = USER) -> DataFrame:
    """Cost per task group of one pusher since a date, retries included."""
    return ops.task_group_cost(load(spark, base_dir, "ci_tasks"), load(spark, base_dir, "run_costs"),
                               start_date, user_email)


def run_cost_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run with its pool, run time and cost."""
    return ops.run_cost_detail(load(spark, base_dir, "task_runs"), load(spark, base_dir, "run_costs"),
                               load(spark, base_dir, "ci_tasks"))


def task_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks with fields of their definitions, read from the JSON and array columns."""
    return ops.task_details(load(spark, base_dir, "ci_tasks"), load(spark, base_dir, "task_defs"))


def worker_cost_uptime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cloud cost beside measured uptime per worker instance."""
    return ops.worker_cost_uptime(load(spark, base_dir, "worker_costs"),
                                  load(spark, base_dir, "worker_metrics"))


def pending_tasks(spark: SparkSession, base_dir: str, as_of: str = "2026-02-15T12:00:00+00:00") -> DataFrame:
    """Runs waiting for a worker at ``as_of``, per pool."""
    return ops.pending_tasks(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"), as_of)


def recent_tasks(spark: SparkSession, base_dir: str, as_of: str = AS_OF, days: int = 7,
                 family: str | None = None) -> DataFrame:
    """Tasks defined in the last ``days`` days up to ``as_of``, optionally of one platform family."""
    return ops.recent_tasks(load(spark, base_dir, "task_defs"), load(spark, base_dir, "ci_tasks"),
                            as_of, days, family)


def task_suite_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task with its pool and test suite."""
    return ops.task_suite_labels(load(spark, base_dir, "ci_tasks"))


def retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retried tasks, runs and rerun reasons per pool and day."""
    return ops.retry_summary(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"))


def intermittent_by_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suites and platforms ranked by their share of intermittent runs."""
    return ops.intermittent_by_suite(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"))


def suite_run_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cloud cost of runs per pool, test suite and day."""
    return ops.suite_run_cost(load(spark, base_dir, "run_costs"), load(spark, base_dir, "ci_tasks"))


def approx_pool_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs and distinct workers per pool and day."""
    return ops.pool_workers(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"))


def frequent_failing_labels(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Task labels with the most failed runs."""
    return ops.frequent_failing_labels(load(spark, base_dir, "task_runs"),
                                       load(spark, base_dir, "ci_tasks"), k)


DAILY_QUEUE_PERCENTILES_SQL = """
WITH r AS (
  SELECT DISTINCT task_id, run_id, scheduled, started FROM task_runs
  WHERE submission_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-02'
    AND scheduled >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND scheduled < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
t AS (SELECT DISTINCT task_id, task_queue_id FROM ci_tasks
      WHERE submission_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-02'),
b AS (SELECT t.task_queue_id AS pool, CAST(r.scheduled AS DATE) AS day, r.started,
             (epoch_us(r.started) - epoch_us(r.scheduled)) // 1000 AS wait_ms
      FROM r JOIN t ON r.task_id = t.task_id)
SELECT pool, day, count(*) AS runs, count(started) AS started_runs,
       quantile_disc(wait_ms, 0.5) AS median_queue_ms, quantile_disc(wait_ms, 0.9) AS p90_queue_ms,
       max(wait_ms) AS max_queue_ms
FROM b GROUP BY ALL
"""

_POOL_RUNS_BASE = """
WITH r AS (
  SELECT DISTINCT * FROM task_runs
  WHERE submission_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-02'
    AND scheduled >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
    AND scheduled < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
t AS (
  SELECT DISTINCT * FROM ci_tasks
  WHERE submission_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-02'
    AND task_queue_id = 'ci-t/win11-64-hw'),
base AS (
  SELECT r.task_id, r.run_id, t.task_group_id, t.tags.project AS project,
         t.tags.created_for_user AS created_for_user, t.tags.label AS label,
         r.state, r.reason_resolved, r.scheduled, r.started,
         (epoch_us(r.started) - epoch_us(r.scheduled)) // 1000 AS wait_ms
  FROM r JOIN t ON r.task_id = t.task_id)
"""


def failing_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workers' share of bad runs beside their pool's, to find broken machines."""
    return capacity.failing_workers(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"))


def pool_hourly_load(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Runs running and waiting at the peak of each hour, and running time, per pool."""
    return capacity.pool_hourly_load(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"), as_of)


POOL_RUNS_SQL = _POOL_RUNS_BASE + "SELECT * FROM base"

QUEUE_TIME_SUMMARY_SQL = _POOL_RUNS_BASE + """
SELECT count(*) AS total_rows, count(started) AS started_rows,
       quantile_disc(wait_ms, 0.5) AS median_queue_ms, quantile_disc(wait_ms, 0.9) AS p90_queue_ms,
       max(wait_ms) AS max_queue_ms,
       count(*) FILTER (WHERE state = 'exception' AND reason_resolved = 'deadline-exceeded') AS expired_rows
FROM base
"""

QUEUE_TIME_BY_GROUP_SQL = _POOL_RUNS_BASE + """
SELECT project, task_group_id, created_for_user, count(*) AS runs,
       quantile_disc(wait_ms, 0.5) AS median_queue_ms, quantile_disc(wait_ms, 0.9) AS p90_queue_ms,
       max(wait_ms) AS max_queue_ms
FROM base WHERE started IS NOT NULL
GROUP BY ALL
ORDER BY max_queue_ms DESC, runs DESC, project NULLS FIRST, task_group_id NULLS FIRST,
         created_for_user NULLS FIRST
LIMIT 50
"""

OUTCOME_RATES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM task_runs
  WHERE scheduled BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00'),
t AS (SELECT DISTINCT * FROM ci_tasks),
j AS (
  SELECT CASE WHEN strpos(t.task_queue_id, '/') > 0 THEN
           split_part(t.task_queue_id, '/', 1) || '/' ||
           substr(t.task_queue_id, strpos(t.task_queue_id, '/') + 1) || '/' || t.tags.test_platform
         END AS worker_key,
         r.reason_resolved AS rr
  FROM r JOIN t ON r.task_id = t.task_id),
a AS (
  SELECT worker_key, count(*) AS total,
    count(*) FILTER (WHERE rr = 'completed') AS c1, count(*) FILTER (WHERE rr = 'failed') AS c2,
    count(*) FILTER (WHERE rr = 'deadline-exceeded') AS c3, count(*) FILTER (WHERE rr = 'canceled') AS c4,
    count(*) FILTER (WHERE rr = 'intermittent-task') AS c5, count(*) FILTER (WHERE rr = 'claim-expired') AS c6,
    count(*) FILTER (WHERE rr = 'worker-shutdown') AS c7, count(*) FILTER (WHERE rr = 'malformed-payload') AS c8,
    count(*) FILTER (WHERE rr = 'resource-unavailable') AS c9, count(*) FILTER (WHERE rr = 'internal-error') AS c10
  FROM j GROUP BY worker_key)
SELECT worker_key, total,
  c1 * 100.0 / total AS completed_pct, c2 * 100.0 / total AS failed_pct,
  c3 * 100.0 / total AS deadline_exceeded_pct, c4 * 100.0 / total AS canceled_pct,
  c5 * 100.0 / total AS intermittent_task_pct, c6 * 100.0 / total AS claim_expired_pct,
  c7 * 100.0 / total AS worker_shutdown_pct, c8 * 100.0 / total AS malformed_payload_pct,
  c9 * 100.0 / total AS resource_unavailable_pct, c10 * 100.0 / total AS internal_error_pct
FROM a ORDER BY total DESC, worker_key NULLS FIRST LIMIT 10
"""

TASK_GROUP_COST_SQL = """
WITH t AS (SELECT DISTINCT * FROM ci_tasks
           WHERE submission_date >= DATE '2026-02-01' AND tags.created_for_user = 'ci-bot@example.org'),
c AS (SELECT DISTINCT * FROM run_costs WHERE submission_date >= DATE '2026-02-01')
SELECT t.tags.created_for_user AS pusher, t.task_group_id,
       CAST(sum(CAST(c.run_cost AS DECIMAL(38,12))) AS DOUBLE) AS cost
FROM t JOIN c ON t.task_id = c.task_id
GROUP BY ALL
"""

RUN_COST_DETAIL_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs),
t AS (SELECT DISTINCT task_id, task_queue_id FROM ci_tasks),
c AS (SELECT DISTINCT task_id, run_id, run_cost FROM run_costs)
SELECT r.task_id, r.run_id, t.task_queue_id AS pool, r.state,
       (epoch_us(r.resolved) - epoch_us(r.started)) // 1000 AS run_ms, c.run_cost
FROM r LEFT JOIN t ON r.task_id = t.task_id
LEFT JOIN c ON r.task_id = c.task_id AND r.run_id = c.run_id
"""

WORKER_COST_UPTIME_SQL = """
WITH c AS (SELECT instance_id, CAST(sum(CAST(total_cost AS DECIMAL(38,12))) AS DOUBLE) AS total_cost
           FROM (SELECT DISTINCT * FROM worker_costs WHERE instance_id IS NOT NULL) GROUP BY instance_id),
m AS (SELECT instance_id, sum(uptime) AS uptime_seconds
      FROM (SELECT DISTINCT * FROM worker_metrics WHERE instance_id IS NOT NULL) GROUP BY instance_id)
SELECT c.instance_id, c.total_cost, m.uptime_seconds,
       CASE WHEN m.uptime_seconds <> 0 THEN c.total_cost / (m.uptime_seconds / 3600.0) END AS cost_per_uptime_hour
FROM c JOIN m ON c.instance_id = m.instance_id
"""

PENDING_TASKS_SQL = """
WITH r AS (SELECT DISTINCT task_id, run_id FROM task_runs
           WHERE scheduled <= TIMESTAMPTZ '2026-02-15 12:00:00+00'
             AND (started IS NULL OR started > TIMESTAMPTZ '2026-02-15 12:00:00+00')
             AND (resolved IS NULL OR resolved > TIMESTAMPTZ '2026-02-15 12:00:00+00')),
t AS (SELECT DISTINCT task_id, task_queue_id FROM ci_tasks)
SELECT t.task_queue_id AS pool, count(*) AS pending
FROM r LEFT JOIN t ON r.task_id = t.task_id GROUP BY 1
"""

RECENT_TASKS_SQL = """
WITH d AS (SELECT * FROM task_defs
           WHERE created BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00'),
t AS (SELECT DISTINCT task_id, tags.test_platform AS test_platform FROM ci_tasks)
SELECT d.taskId AS task_id, d.taskGroupId AS task_group_id, d.taskQueueId AS task_queue_id,
       d.schedulerId AS scheduler_id, d.projectId AS project_id, d.priority, t.test_platform, d.created
FROM d LEFT JOIN t ON d.taskId = t.task_id
"""

TASK_SUITE_LABELS_SQL = """
SELECT DISTINCT task_id, task_group_id, coalesce(task_queue_id, 'unknown') AS pool,
       coalesce(tags.test_suite, tags.kind, 'other') AS suite
FROM ci_tasks
"""

RETRY_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_queue_id AS pool, submission_date AS day FROM ci_tasks),
r AS (SELECT DISTINCT r.task_id, r.run_id, r.reason_created, t.pool, t.day
      FROM task_runs r JOIN t ON r.task_id = t.task_id),
pt AS (SELECT pool, day, task_id, count(*) AS n FROM r GROUP BY ALL),
s AS (SELECT pool, day, count(*) AS tasks, count(*) FILTER (WHERE n > 1) AS tasks_retried,
             CAST(sum(n) AS BIGINT) AS runs FROM pt GROUP BY ALL),
rc AS (SELECT pool, day, reason_created, count(*) AS n FROM r WHERE run_id > 0 GROUP BY ALL),
m AS (SELECT pool, day, map(list(reason_created ORDER BY reason_created), list(n ORDER BY reason_created)) AS retry_reasons
      FROM rc GROUP BY ALL)
SELECT s.pool, s.day, s.tasks, s.tasks_retried, s.runs,
       coalesce(m.retry_reasons, MAP {}::MAP(VARCHAR, BIGINT)) AS retry_reasons
FROM s LEFT JOIN m ON s.pool IS NOT DISTINCT FROM m.pool AND s.day = m.day
"""

INTERMITTENT_BY_SUITE_SQL = """
WITH t AS (SELECT DISTINCT task_id, tags.test_suite AS test_suite, tags.test_platform AS test_platform
           FROM ci_tasks WHERE tags.kind = 'test'),
r AS (SELECT DISTINCT task_id, run_id, reason_resolved FROM task_runs)
SELECT test_suite, test_platform, count(reason_resolved) AS resolved_runs,
       count(*) FILTER (WHERE reason_resolved = 'intermittent-task') AS intermittent_runs,
       CASE WHEN count(reason_resolved) > 0
            THEN count(*) FILTER (WHERE reason_resolved = 'intermittent-task') / count(reason_resolved) END AS rate
FROM r JOIN t ON r.task_id = t.task_id
GROUP BY ALL
ORDER BY rate DESC NULLS LAST, test_suite NULLS FIRST, test_platform NULLS FIRST
"""

SUITE_RUN_COST_SQL = """
WITH c AS (SELECT DISTINCT * FROM run_costs),
t AS (SELECT DISTINCT task_id, task_queue_id AS pool, tags.test_suite AS test_suite FROM ci_tasks)
SELECT t.pool, t.test_suite, c.submission_date AS day, count(*) AS runs,
       CAST(sum(CAST(c.run_cost AS DECIMAL(38,12))) AS DOUBLE) AS cost
FROM c JOIN t ON c.task_id = t.task_id
WHERE c.run_cost IS NOT NULL
GROUP BY ALL
"""

APPROX_POOL_WORKERS_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_queue_id AS pool FROM ci_tasks),
r AS (SELECT DISTINCT task_id, run_id, submission_date, worker_group, worker_id FROM task_runs)
SELECT t.pool, r.submission_date AS day, count(*) AS runs,
       count(DISTINCT CASE WHEN r.worker_id IS NOT NULL
                      THEN coalesce(r.worker_group, '') || chr(0) || (r.worker_group IS NULL)::VARCHAR || chr(0) || r.worker_id END)
         AS approx_workers
FROM r JOIN t ON r.task_id = t.task_id
GROUP BY ALL
"""

FREQUENT_FAILING_LABELS_SQL = """
WITH t AS (SELECT DISTINCT task_id, tags.label AS label FROM ci_tasks),
r AS (SELECT DISTINCT task_id, run_id FROM task_runs WHERE state = 'failed')
SELECT t.label, count(*) AS failed_runs
FROM r JOIN t ON r.task_id = t.task_id
GROUP BY ALL ORDER BY failed_runs DESC, label NULLS FIRST LIMIT 100
"""

TASK_DETAILS_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_queue_id AS pool, tags.label AS label FROM ci_tasks),
d AS (SELECT *,
        CASE WHEN ltrim(payload) LIKE '{%' AND json_valid(payload) THEN payload END AS p,
        CASE WHEN ltrim(tags) LIKE '{%' AND json_valid(tags) THEN tags END AS g,
        CASE WHEN ltrim(metadata) LIKE '{%' AND json_valid(metadata) THEN metadata END AS m
      FROM task_defs)
SELECT t.task_id, t.pool, t.label, d.priority, d.retries,
       CAST(len(d.dependencies) AS INTEGER) AS dependency_count,
       CAST(len(d.routes) AS INTEGER) AS route_count,
       CASE WHEN json_type(d.p, '$.maxRunTime') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(d.p, '$.maxRunTime') AS BIGINT) END AS max_run_time,
       CASE WHEN json_type(d.g, '$."test-type"') = 'VARCHAR' THEN json_extract_string(d.g, '$."test-type"') END AS test_type,
       CASE WHEN json_type(d.m, '$.owner') = 'VARCHAR' THEN json_extract_string(d.m, '$.owner') END AS owner,
       d.created, d.deadline
FROM t JOIN d ON t.task_id = d.taskId
"""


def daily_queue_percentiles(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Daily queue-wait quantiles of every pool over ``[start, end)``."""
    return ops.daily_queue_percentiles(ops.pool_runs(load(spark, base_dir, "task_runs"),
                                                     load(spark, base_dir, "ci_tasks"), None, start, end))


def dependency_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth of each task in the dependency graph of the task definitions."""
    from fleetlens.operators import graph
    return graph.dependency_depth(load(spark, base_dir, "task_defs"))


def dependency_depth_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth of each task along prerequisites inside its own task group."""
    from fleetlens.operators import graph
    return graph.group_dependency_depth(load(spark, base_dir, "task_defs"))


def group_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest chain of dependent run time per task group."""
    from fleetlens.operators import graph
    return graph.group_critical_path(load(spark, base_dir, "task_defs"), load(spark, base_dir, "task_runs"))


def full_queue_waits(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Typical queue wait per pool with the runs counted in that never started."""
    return waits.full_queue_waits(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"), as_of)


def _verdicts(spark: SparkSession, base_dir: str, *by: Column) -> DataFrame:
    work_dir(spark)
    return failures.label_verdicts(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"), *by).checkpoint()


def failing_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of labels that fail in the same pushes, and how much more often than by chance."""
    return failures.failing_together(_verdicts(spark, base_dir))


def failure_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project, a short list of labels that would have caught every broken push."""
    return failures.failure_screen(_verdicts(spark, base_dir, F.col("tags.project").alias("project")))


FAILING_WORKERS_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_queue_id AS pool FROM ci_tasks),
r AS (SELECT DISTINCT task_id, run_id, state, worker_group, worker_id FROM task_runs
      WHERE worker_id IS NOT NULL AND reason_resolved IS NOT NULL),
w AS (SELECT pool, worker_group, worker_id, count(*) AS runs,
             count(*) FILTER (state IN ('failed', 'exception')) AS bad_runs
      FROM r JOIN t USING (task_id) GROUP BY ALL),
p AS (SELECT pool, sum(bad_runs) / sum(runs) AS pool_rate FROM w GROUP BY pool)
SELECT w.*, bad_runs / runs AS bad_rate, pool_rate,
       CASE WHEN pool_rate > 0 AND pool_rate < 1
            THEN (bad_runs - runs * pool_rate) / sqrt(runs * pool_rate * (1 - pool_rate)) END AS excess
FROM w JOIN p ON w.pool IS NOT DISTINCT FROM p.pool
"""

FULL_QUEUE_WAITS_SQL = """
WITH now AS (SELECT TIMESTAMPTZ '2026-03-31 00:00:00+00' AS now),
t AS (SELECT DISTINCT task_id, task_queue_id AS pool FROM ci_tasks),
r AS (SELECT DISTINCT task_id, run_id, scheduled, started, resolved FROM task_runs, now WHERE scheduled <= now),
w AS (SELECT pool, coalesce(started <= now, false) AS started,
             greatest(0, (epoch_us(CASE WHEN started <= now THEN started WHEN resolved <= now THEN resolved ELSE now END)
                          - epoch_us(scheduled)) // 1000) AS wait
      FROM r JOIN t USING (task_id), now),
steps AS (SELECT pool, wait, count(*) AS runs, count(*) FILTER (started) AS started FROM w GROUP BY ALL),
risk AS (SELECT *, sum(runs) OVER (PARTITION BY pool ORDER BY wait DESC) AS at_risk FROM steps),
s AS (SELECT *, product(1 - started / at_risk) OVER (PARTITION BY pool ORDER BY wait) AS waiting FROM risk)
SELECT pool, sum(runs)::BIGINT AS runs, sum(started)::BIGINT AS started_runs,
       min(wait) FILTER (waiting <= 0.5 + 1e-9) AS median_wait_ms, min(wait) FILTER (waiting <= 0.1 + 1e-9) AS p90_wait_ms
FROM s GROUP BY pool
"""

FAILING_TOGETHER_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_group_id AS g, tags.label AS label FROM ci_tasks WHERE tags.label IS NOT NULL),
v AS (SELECT g, label, NOT bool_or(state = 'completed') AS failed FROM t JOIN task_runs USING (task_id)
      WHERE state IN ('completed', 'failed') GROUP BY ALL),
both_failed AS (SELECT a.label AS label_a, b.label AS label_b FROM v a JOIN v b ON a.g = b.g AND a.label < b.label
                WHERE a.failed AND b.failed GROUP BY ALL HAVING count(*) >= 2),
c AS (SELECT label_a, label_b, count(*) AS both_ran, count(*) FILTER (a.failed) AS a_failed,
             count(*) FILTER (b.failed) AS b_failed, count(*) FILTER (a.failed AND b.failed) AS both_failed
      FROM both_failed JOIN v a ON a.label = label_a JOIN v b ON b.label = label_b AND a.g = b.g GROUP BY ALL)
SELECT *, both_failed * both_ran / (a_failed * b_failed) AS lift FROM c
"""
