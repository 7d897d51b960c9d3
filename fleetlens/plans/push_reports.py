"""Runnable push reports: ``job(spark, base_dir, **params) -> DataFrame``.

A push is named by its task group. When no group is given, the jobs use the
latest resolved push of the index (and, to compare, the one before it), so the
default reports describe the most recent activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import costs
from fleetlens.operators import pushes as ops
from fleetlens.session import work_dir
from fleetlens.sources.tables import load


def _group(spark: SparkSession, base_dir: str, group: str | None, age: int = 0):
    if group is not None:
        return group
    latest = ops.recent_groups(load(spark, base_dir, "push_index"), load(spark, base_dir, "ci_tasks"), age + 1)
    return latest.where(F.col("age") == age).select("task_group_id")


def select_push(spark: SparkSession, base_dir: str, push_date: str | None = None, n: int = 0) -> DataFrame:
    """The n-th push (0 first, -1 last) of a date, or of every date when no date is given."""
    return ops.select_push(load(spark, base_dir, "push_index"), push_date, n)


def push_task_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every push resolved to its task group through its linux64-opt build task."""
    return ops.push_task_groups(load(spark, base_dir, "push_index"), load(spark, base_dir, "ci_tasks"))


def push_pool_counts(spark: SparkSession, base_dir: str, task_group_id: str | None = None) -> DataFrame:
    """Tasks per pool of one push's task group, with a total line."""
    return ops.push_pool_counts(load(spark, base_dir, "ci_tasks"), _group(spark, base_dir, task_group_id))


def push_suite_counts(spark: SparkSession, base_dir: str, task_group_id: str | None = None,
                      pool_filter: str = "win") -> DataFrame:
    """Tasks per pool and suite of one push, for pools containing a substring."""
    return ops.suite_counts(load(spark, base_dir, "ci_tasks"), _group(spark, base_dir, task_group_id), pool_filter)


def push_windows_pools(spark: SparkSession, base_dir: str, task_group_id: str | None = None,
                       substring: str = "win") -> DataFrame:
    """One push's Windows pools and a remainder line for all other pools."""
    return ops.push_windows_pools(load(spark, base_dir, "ci_tasks"), _group(spark, base_dir, task_group_id),
                                  substring)


def push_task_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks per pool for every resolved push."""
    return ops.push_task_totals(load(spark, base_dir, "push_index"), load(spark, base_dir, "ci_tasks"))


def compare_pushes(spark: SparkSession, base_dir: str, task_group_a: str | None = None,
                   task_group_b: str | None = None) -> DataFrame:
    """Change in tasks per pool and suite between two pushes (default: the two latest)."""
    return ops.compare_pushes(load(spark, base_dir, "ci_tasks"), _group(spark, base_dir, task_group_a, 1),
                              _group(spark, base_dir, task_group_b, 0))


def cost_volume_review(spark: SparkSession, base_dir: str, subscription: str | None = None,
                       start: str = "2026-01-01", end: str = "2026-03-31", n: int = 25,
                       task_group_a: str | None = None, task_group_b: str | None = None) -> DataFrame:
    """Monthly review: top cost movers beside the change in their task counts between two pushes."""
    work_dir(spark)
    rows = costs.cost_rows(load(spark, base_dir, "cost_usage"), subscription, start, end)
    movers = costs.top_cost_movers(costs.pool_days(rows).checkpoint(), n)
    changes = compare_pushes(spark, base_dir, task_group_a, task_group_b)
    return ops.cost_volume_review(movers, changes)


def push_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every resolved push on one line: when its results were in, what failed, how long runs queued, what they cost."""
    return ops.push_report(load(spark, base_dir, "push_index"), load(spark, base_dir, "ci_tasks"),
                           load(spark, base_dir, "task_runs"), load(spark, base_dir, "run_costs"))


_PUSHES = """
WITH p AS (SELECT DISTINCT push_date, push_time FROM push_index WHERE push_time <> 'latest'),
ix AS (SELECT DISTINCT push_date, push_time, task_id FROM push_index
       WHERE index_name = 'linux64-opt' AND push_time <> 'latest'),
g AS (SELECT DISTINCT task_id, task_group_id FROM ci_tasks),
ptg AS (SELECT p.push_date, p.push_time, ix.task_id, g.task_group_id
        FROM p LEFT JOIN ix ON p.push_date = ix.push_date AND p.push_time = ix.push_time
        LEFT JOIN g ON ix.task_id = g.task_id),
recent AS (SELECT task_group_id, row_number() OVER (ORDER BY push_date DESC, push_time DESC) - 1 AS age
           FROM ptg WHERE task_group_id IS NOT NULL),
tl AS (SELECT DISTINCT task_id, task_group_id, coalesce(task_queue_id, 'unknown') AS pool,
              coalesce(tags.test_suite, tags.kind, 'other') AS suite FROM ci_tasks)
"""


def regression_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series of failing pushes per task label with the last pass before and the next one after."""
    return ops.regression_ranges(load(spark, base_dir, "push_index"), load(spark, base_dir, "ci_tasks"),
                                 load(spark, base_dir, "task_runs"))


SELECT_PUSH_SQL = """
WITH p AS (SELECT DISTINCT push_date, push_time FROM push_index WHERE push_time <> 'latest')
SELECT push_date, push_time FROM p
QUALIFY row_number() OVER (PARTITION BY push_date ORDER BY push_time) = 1
"""

PUSH_TASK_GROUPS_SQL = _PUSHES + "SELECT * FROM ptg"

PUSH_POOL_COUNTS_SQL = _PUSHES + """,
t AS (SELECT * FROM tl WHERE task_group_id IN (SELECT task_group_id FROM recent WHERE age = 0))
SELECT pool, false AS is_total, count(*) AS tasks FROM t GROUP BY pool
UNION ALL SELECT NULL, true, count(*) FROM t
"""

PUSH_SUITE_COUNTS_SQL = _PUSHES + """,
t AS (SELECT * FROM tl WHERE task_group_id IN (SELECT task_group_id FROM recent WHERE age = 0)
      AND strpos(pool, 'win') > 0),
c AS (SELECT pool, suite, count(*) AS tasks FROM t GROUP BY ALL)
SELECT pool, suite, tasks, CAST(sum(tasks) OVER (PARTITION BY pool) AS BIGINT) AS pool_tasks FROM c
"""

PUSH_WINDOWS_POOLS_SQL = _PUSHES + """,
t AS (SELECT * FROM tl WHERE task_group_id IN (SELECT task_group_id FROM recent WHERE age = 0)),
c AS (SELECT pool, count(*) AS tasks, strpos(lower(pool), 'win') > 0 AS m FROM t GROUP BY pool)
SELECT pool, tasks FROM c WHERE m
UNION ALL
SELECT '(all other pools)', CAST(coalesce(sum(tasks) FILTER (WHERE NOT m), 0) AS BIGINT) FROM c
HAVING count(*) FILTER (WHERE m) > 0
"""

PUSH_TASK_TOTALS_SQL = _PUSHES + """
SELECT r.push_date, r.push_time, r.task_group_id, t.pool, count(*) AS tasks
FROM (SELECT * FROM ptg WHERE task_group_id IS NOT NULL) r
JOIN (SELECT DISTINCT task_id, task_group_id, pool FROM tl) t ON r.task_group_id = t.task_group_id
GROUP BY ALL
"""

COMPARE_PUSHES_SQL = _PUSHES + """,
a AS (SELECT pool, suite, count(*) AS n FROM tl
      WHERE task_group_id IN (SELECT task_group_id FROM recent WHERE age = 1) GROUP BY ALL),
b AS (SELECT pool, suite, count(*) AS n FROM tl
      WHERE task_group_id IN (SELECT task_group_id FROM recent WHERE age = 0) GROUP BY ALL),
j AS (SELECT coalesce(a.pool, b.pool) AS pool, coalesce(a.suite, b.suite) AS suite,
             coalesce(a.n, 0) AS tasks_a, coalesce(b.n, 0) AS tasks_b
      FROM a FULL JOIN b ON a.pool = b.pool AND a.suite IS NOT DISTINCT FROM b.suite)
SELECT pool, suite, tasks_a, tasks_b, tasks_b - tasks_a AS delta,
       sum(tasks_a) OVER (PARTITION BY pool) = 0 AND sum(tasks_b) OVER (PARTITION BY pool) > 0 AS new_pool
FROM j
"""

REGRESSION_RANGES_SQL = """
WITH t AS (SELECT DISTINCT task_id, task_group_id, tags.project AS project, tags.label AS label FROM ci_tasks),
g AS (SELECT task_group_id, min(push_date::VARCHAR || ' ' || push_time) AS push
      FROM push_index JOIN t USING (task_id)
      WHERE index_name = 'linux64-opt' AND push_time <> 'latest' GROUP BY task_group_id),
v AS (SELECT project, label, push, bool_or(state = 'completed') AS passed
      FROM task_runs JOIN t USING (task_id) JOIN g USING (task_group_id)
      WHERE label IS NOT NULL AND state IN ('completed', 'failed') GROUP BY ALL),
s AS (SELECT f.project, f.label, f.push,
             max(p.push) FILTER (p.push < f.push) AS last_pass, min(p.push) FILTER (p.push > f.push) AS next_pass
      FROM v f LEFT JOIN v p ON p.passed AND p.label = f.label AND p.project IS NOT DISTINCT FROM f.project
      WHERE NOT f.passed GROUP BY ALL)
SELECT project, label, split_part(last_pass, ' ', 2) AS last_pass, split_part(min(push), ' ', 2) AS first_fail,
       split_part(max(push), ' ', 2) AS last_fail, split_part(next_pass, ' ', 2) AS next_pass,
       count(*) AS failed_pushes
FROM s GROUP BY project, label, s.last_pass, s.next_pass
"""

PUSH_REPORT_SQL = _PUSHES + """,
r AS (SELECT DISTINCT task_id, run_id, state, scheduled, started, resolved FROM task_runs),
rt AS (SELECT task_id, count(*) AS runs, bool_or(state = 'completed') AS passed, bool_or(state = 'failed') AS failed,
              count(*) FILTER (state IN ('running', 'pending')) AS open_runs, min(scheduled) AS first, max(resolved) AS last,
              coalesce(sum((epoch_us(started) - epoch_us(scheduled)) // 1000), 0) AS queue_ms
       FROM r GROUP BY task_id),
c AS (SELECT task_id, sum(CAST(run_cost AS DECIMAL(38,12))) AS cost
      FROM (SELECT DISTINCT task_id, run_id, run_cost FROM run_costs) GROUP BY task_id),
gr AS (SELECT task_group_id, count(*) AS tasks, coalesce(sum(runs), 0)::BIGINT AS runs,
              count(*) FILTER (passed) AS passed_tasks, count(*) FILTER (failed AND NOT passed) AS failed_tasks,
              coalesce(sum(open_runs), 0)::BIGINT AS open_runs,
              CASE WHEN coalesce(sum(open_runs), 0) = 0 THEN (epoch_us(max(last)) - epoch_us(min(first))) // 1000 END
                AS turnaround_ms,
              coalesce(sum(queue_ms), 0)::BIGINT AS queue_ms, CAST(sum(cost) AS DOUBLE) AS run_cost
       FROM g LEFT JOIN rt USING (task_id) LEFT JOIN c USING (task_id) GROUP BY task_group_id)
SELECT push_date, push_time, gr.* FROM ptg JOIN gr USING (task_group_id)
"""
