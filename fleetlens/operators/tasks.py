"""Task and run analytics: queue waits, outcomes, retries, costs per run.

Inputs are the warehouse tables ``ci_tasks`` (one row per task, with a tag
struct) and ``task_runs`` (one row per run), plus ``run_costs``,
``task_defs``, ``worker_costs`` and ``worker_metrics``. Exact repeated rows
are counted once everywhere. Operators never read the clock; instants and
dates are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import json_object, money_sum, provisioner, whole_ms, worker_type
from fleetlens.sources.tables import distinct_rows

# Outcomes reported by ``outcome_rates``: (reason_resolved value, column prefix).
OUTCOMES = (
    ("completed", "completed"),
    ("failed", "failed"),
    ("deadline-exceeded", "deadline_exceeded"),
    ("canceled", "canceled"),
    ("intermittent-task", "intermittent_task"),
    ("claim-expired", "claim_expired"),
    ("worker-shutdown", "worker_shutdown"),
    ("malformed-payload", "malformed_payload"),
    ("resource-unavailable", "resource_unavailable"),
    ("internal-error", "internal_error"),
)

# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10000


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) \
        else dt.date.fromisoformat(str(value)[:10])


def as_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC instant from a date, ISO text or datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def day_start(value: str | dt.date) -> dt.datetime:
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def distinct_tasks(tasks: DataFrame, *cols) -> DataFrame:
    """Distinct tasks, projected to ``cols`` first (which must keep ``task_id``)."""
    return distinct_rows(tasks.select(*cols) if cols else tasks, "ci_tasks")


def distinct_runs(runs: DataFrame, *cols) -> DataFrame:
    """Distinct runs, projected to ``cols`` first (which must keep ``task_id`` and ``run_id``)."""
    return distinct_rows(runs.select(*cols) if cols else runs, "task_runs")


def by_task(rows: DataFrame, name: str, *cols) -> DataFrame:
    """One row per task with the distinct values of ``cols`` as an array ``name`` of structs.

    Copies combine before the shuffle, and rows dealt by ``task_id`` alone stay
    where they are for joins on it. A task has few runs, so the arrays are short.
    """
    return rows.groupBy("task_id").agg(F.collect_set(F.struct(*cols)).alias(name))


def pool_runs(runs: DataFrame, tasks: DataFrame, pool: str | None, start, end,
              margin_days: int = 1) -> DataFrame:
    """Runs of one worker pool scheduled in ``[start 00:00, end 00:00)`` UTC.

    Both tables are first limited to ``submission_date`` in
    ``[start - margin_days, end + margin_days]``: a run or task filed outside
    that margin drops out even when scheduled inside the window. This is the
    partition filter that keeps the scan to a few days of a date-partitioned
    fact table. ``pool=None`` keeps every pool (the pool is then a column to
    group by).
    """
    lo = as_date(start) - dt.timedelta(days=margin_days)
    hi = as_date(end) + dt.timedelta(days=margin_days)
    r = (runs.where(F.col("submission_date").between(F.lit(lo), F.lit(hi)))
         .where((F.col("scheduled") >= F.lit(day_start(start))) & (F.col("scheduled") < F.lit(day_start(end)))))
    t = tasks.where(F.col("submission_date").between(F.lit(lo), F.lit(hi)))
    if pool is not None:
        t = t.where(F.col("task_queue_id") == F.lit(pool))
    t = distinct_tasks(t, 
        "task_id", "task_group_id", "task_queue_id",
        F.col("tags.project").alias("project"),
        F.col("tags.created_for_user").alias("created_for_user"),
        F.col("tags.label").alias("label"))
    r = distinct_runs(r, "task_id", "run_id", "state", "reason_resolved", "scheduled", "started")
    joined = r.join(t, "task_id")
    cols = ["task_id", "run_id", "task_group_id", "project", "created_for_user", "label", "state",
            "reason_resolved", "scheduled", "started",
            whole_ms("scheduled", "started").alias("wait_ms")]
    if pool is None:
        cols.insert(2, "task_queue_id")
    return joined.select(*cols)


def _quantiles(c: str) -> tuple[Column, Column]:
    q = F.percentile_approx(F.col(c), [0.5, 0.9], QUANTILE_ACCURACY)
    return q.getItem(0), q.getItem(1)


def queue_time_summary(pool_run_rows: DataFrame) -> DataFrame:
    """One row: run counts, median / p90 / max wait and expired runs.

    Quantiles come from a mergeable sketch (rank error 1/10000), so a pool
    with most of the runs is summarised with bounded memory per task.
    Always one row, with counts 0 and NULL waits for no runs.
    """
    median, p90 = _quantiles("wait_ms")
    return pool_run_rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("started").alias("started_rows"),
        median.alias("median_queue_ms"),
        p90.alias("p90_queue_ms"),
        F.max("wait_ms").alias("max_queue_ms"),
        F.count_if((F.col("state") == "exception") & (F.col("reason_resolved") == "deadline-exceeded"))
        .alias("expired_rows"),
    )


def queue_time_by_group(pool_run_rows: DataFrame, limit: int = 50) -> DataFrame:
    """Worst-waiting task groups: started runs per (project, group, user), top N by max wait."""
    median, p90 = _quantiles("wait_ms")
    keys = ["project", "task_group_id", "created_for_user"]
    return (pool_run_rows.where(F.col("started").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("runs"), median.alias("median_queue_ms"),
                 p90.alias("p90_queue_ms"), F.max("wait_ms").alias("max_queue_ms"))
            .orderBy(F.col("max_queue_ms").desc(), F.col("runs").desc(),
                     *[F.col(k).asc_nulls_first() for k in keys])
            .limit(limit))


def outcome_rates(runs: DataFrame, tasks: DataFrame, as_of, days: int = 30, limit: int = 10,
                  platform_prefix: str | None = None) -> DataFrame:
    """Outcome mix per ``provisioner/workerType/platform`` over ``[as_of - days, as_of]``.

    ``total`` counts every run, including unresolved and unlisted outcomes, so
    the ten percentages may add up to less than 100. A NULL part makes the
    whole key NULL; such runs form one group.
    """
    end = as_instant(as_of)
    begin = end - dt.timedelta(days=days)
    r = distinct_runs(runs.where((F.col("submission_date") >= F.lit(begin.date()))  # a run is never filed before it is scheduled
                                 & F.col("scheduled").between(F.lit(begin), F.lit(end))), "task_id", "run_id",
                      "reason_resolved")
    t = distinct_tasks(tasks, "task_id", "task_queue_id",
                                     F.col("tags.test_platform").alias("platform"))
    if platform_prefix:
        t = t.where(F.col("platform").startswith(platform_prefix))
    key = F.concat(provisioner("task_queue_id"), F.lit("/"), worker_type("task_queue_id"),
                   F.lit("/"), F.col("platform"))
    counts = [F.count_if(F.col("reason_resolved") == value).alias(name) for value, name in OUTCOMES]
    agg = (r.join(t, "task_id").groupBy(key.alias("worker_key"))
           .agg(F.count(F.lit(1)).alias("total"), *counts))
    pct = [(F.col(name) * 100.0 / F.col("total")).alias(f"{name}_pct") for _, name in OUTCOMES]
    return (agg.select("worker_key", "total", *pct)
            .orderBy(F.col("total").desc(), F.col("worker_key").asc_nulls_first())
            .limit(limit))


def task_group_cost(tasks: DataFrame, run_costs: DataFrame, start_date, user_email: str) -> DataFrame:
    """Cost per task group of one pusher since ``start_date``, counting every run.

    The join is on ``task_id`` alone, so retries add their cost.
    """
    d = as_date(start_date)
    t = distinct_tasks(tasks.where((F.col("submission_date") >= F.lit(d))
                                   & (F.col("tags.created_for_user") == F.lit(user_email))),
                       "task_id", "task_group_id", F.col("tags.created_for_user").alias("pusher"))
    c = distinct_rows(run_costs.where(F.col("submission_date") >= F.lit(d)), "run_costs")
    return (t.join(c.select("task_id", "run_cost"), "task_id")
            .groupBy("pusher", "task_group_id")
            .agg(money_sum("run_cost").alias("cost")))


def run_cost_detail(runs: DataFrame, run_costs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every distinct run with its pool, state, run time and cost (NULL when unknown)."""
    r = by_task(runs, "runs", "run_id", "state", whole_ms("started", "resolved").alias("run_ms"))
    t = by_task(tasks, "task", F.col("task_queue_id").alias("pool"))
    c = by_task(run_costs, "costs", "run_id", "run_cost")
    cost = F.get(F.filter("costs", lambda c: c["run_id"] == F.col("run.run_id")), F.lit(0))["run_cost"]
    return (r.join(t, "task_id", "left").join(c, "task_id", "left")
            .select("task_id", F.get("task", F.lit(0))["pool"].alias("pool"), "costs", F.explode("runs").alias("run"))
            .select("task_id", "run.run_id", "pool", "run.state", "run.run_ms", cost.alias("run_cost")))


def _array_size(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.size(c))


def task_details(tasks: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Tasks joined to their definitions, with fields read from JSON and arrays."""
    t = distinct_tasks(tasks, "task_id", F.col("task_queue_id").alias("pool"),
                                     F.col("tags.label").alias("label"))
    d = distinct_rows(task_defs, "task_defs").select(
        F.col("taskId").alias("task_id"), "priority", "retries",
        _array_size("dependencies").cast("int").alias("dependency_count"),
        _array_size("routes").cast("int").alias("route_count"),
        F.try_variant_get(json_object("payload"), "$.maxRunTime", "bigint").alias("max_run_time"),
        F.try_variant_get(json_object("tags"), "$['test-type']", "string").alias("test_type"),
        F.try_variant_get(json_object("metadata"), "$.owner", "string").alias("owner"),
        "created", "deadline")
    return t.join(d, "task_id").select(
        "task_id", "pool", "label", "priority", "retries", "dependency_count", "route_count",
        "max_run_time", "test_type", "owner", "created", "deadline")


def worker_cost_uptime(worker_costs: DataFrame, worker_metrics: DataFrame) -> DataFrame:
    """Cost beside uptime per cloud instance, and cost per uptime hour.

    Each side is summed per instance first, so several cost lines and several
    metric intervals of one instance never multiply each other.
    """
    costs = (distinct_rows(worker_costs.where(F.col("instance_id").isNotNull()), "worker_costs")
             .groupBy("instance_id").agg(money_sum("total_cost").alias("total_cost")))
    uptime = (distinct_rows(worker_metrics.where(F.col("instance_id").isNotNull()), "worker_metrics")
              .groupBy("instance_id").agg(F.sum("uptime").alias("uptime_seconds")))
    return (costs.join(uptime, "instance_id")
            .select("instance_id", "total_cost", "uptime_seconds",
                    F.when(F.col("uptime_seconds") != 0,
                           F.col("total_cost") / (F.col("uptime_seconds") / 3600.0))
                    .alias("cost_per_uptime_hour")))


def pending_tasks(runs: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Runs waiting for a worker at ``as_of``, per pool (NULL pool for unknown tasks)."""
    at = F.lit(as_instant(as_of))
    pending = distinct_runs(
        runs.where((F.col("scheduled") <= at)
                   & (F.col("started").isNull() | (F.col("started") > at))
                   & (F.col("resolved").isNull() | (F.col("resolved") > at))),
        "task_id", "run_id")
    known = tasks.join(pending.select("task_id").distinct(), "task_id", "left_semi")
    t = distinct_tasks(known, "task_id", F.col("task_queue_id").alias("pool"))
    return pending.join(t, "task_id", "left").groupBy("pool").agg(F.count(F.lit(1)).alias("pending"))


def recent_tasks(task_defs: DataFrame, tasks: DataFrame, as_of, days: int = 7,
                 family: str | None = None) -> DataFrame:
    """Task definitions created in ``[as_of - days, as_of]`` with their test platform."""
    end = as_instant(as_of)
    begin = end - dt.timedelta(days=days)
    d = distinct_rows(task_defs.where((F.col("submission_date") >= F.lit(begin.date()))  # nor a task before it is created
                                      & F.col("created").between(F.lit(begin), F.lit(end))), "task_defs")
    t = distinct_tasks(tasks, "task_id", F.col("tags.test_platform").alias("test_platform"))
    out = d.select(F.col("taskId").alias("task_id"), F.col("taskGroupId").alias("task_group_id"),
                   F.col("taskQueueId").alias("task_queue_id"), F.col("schedulerId").alias("scheduler_id"),
                   F.col("projectId").alias("project_id"), "priority", "created") \
        .join(t, "task_id", "left")
    if family:
        out = out.where(F.col("test_platform").startswith(family))
    return out.select("task_id", "task_group_id", "task_queue_id", "scheduler_id", "project_id",
                      "priority", "test_platform", "created")


def retry_summary(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per pool and task day: tasks, tasks with more than one run, runs, and
    the ``reason_created`` counts of reruns (``run_id > 0``)."""
    t = by_task(tasks, "task", F.col("task_queue_id").alias("pool"), F.col("submission_date").alias("day"))
    r = by_task(runs, "runs", "run_id", "reason_created").join(t, "task_id")
    # One row for the task itself, without a reason, and one for each rerun.
    n_runs = F.size("runs")
    task = F.struct(F.lit(None).cast("string").alias("reason"), F.lit(1).alias("tasks"),
                    (n_runs > 1).cast("int").alias("retried"), n_runs.alias("runs"))
    rerun = lambda run: F.struct(run["reason_created"].alias("reason"), F.lit(0).alias("tasks"), F.lit(0).alias("retried"),
                                 F.lit(0).alias("runs"))
    reruns = F.transform(F.filter("runs", lambda run: run["run_id"] > 0), rerun)
    kind = "array<struct<reason string, tasks int, retried int, runs int>>"
    per_reason = (r.select(F.inline("task"), F.concat(F.array(task).cast(kind), reruns.cast(kind)).alias("rows")).select("pool", "day", F.inline("rows"))
                  .groupBy("pool", "day", "reason")
                  .agg(F.sum("tasks").alias("tasks"), F.sum("retried").alias("retried"), F.sum("runs").alias("runs"),
                       F.count(F.lit(1)).alias("n")))
    reason = F.when(F.col("reason").isNotNull(), F.struct("reason", "n"))
    return (per_reason.groupBy("pool", "day")
            .agg(F.sum("tasks").alias("tasks"), F.sum("retried").alias("tasks_retried"), F.sum("runs").alias("runs"),
                 F.map_from_entries(F.array_sort(F.collect_list(reason))).alias("retry_reasons")))


def intermittent_by_suite(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Share of resolved runs marked intermittent, per test suite and platform."""
    t = distinct_tasks(tasks.where(F.col("tags.kind") == "test"), 
        "task_id", F.col("tags.test_suite").alias("test_suite"),
        F.col("tags.test_platform").alias("test_platform"))
    r = distinct_runs(runs, "task_id", "run_id", "reason_resolved")
    return (r.join(t, "task_id").groupBy("test_suite", "test_platform")
            .agg(F.count("reason_resolved").alias("resolved_runs"),
                 F.count_if(F.col("reason_resolved") == "intermittent-task").alias("intermittent_runs"))
            .withColumn("rate", F.when(F.col("resolved_runs") > 0,
                                       F.col("intermittent_runs") / F.col("resolved_runs")))
            .orderBy(F.col("rate").desc_nulls_last(), F.col("test_suite").asc_nulls_first(),
                     F.col("test_platform").asc_nulls_first()))


def suite_run_cost(run_costs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Runs with a cost and their summed cost per (pool, test suite, cost day)."""
    c = distinct_rows(run_costs, "run_costs").where(F.col("run_cost").isNotNull()) \
        .select("task_id", "run_cost", F.col("submission_date").alias("day"))
    t = distinct_tasks(tasks, "task_id", F.col("task_queue_id").alias("pool"),
                                     F.col("tags.test_suite").alias("test_suite"))
    return (c.join(t, "task_id").groupBy("pool", "test_suite", "day")
            .agg(F.count(F.lit(1)).alias("runs"), money_sum("run_cost").alias("cost")))


def pool_workers(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Runs and distinct workers per (pool, run filing day).

    Runs are counted per worker first, then runs and workers per pool and day,
    each with map-side combining, so the count is exact and no group is ever held
    whole in one task; the exact count satisfies any approximate-count error bound.
    """
    t = distinct_tasks(tasks, "task_id", F.col("task_queue_id").alias("pool"))
    r = distinct_runs(runs, "task_id", "run_id", F.col("submission_date").alias("day"),
                                   "worker_group", "worker_id").join(t, "task_id")
    return (r.groupBy("pool", "day", "worker_group", "worker_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("pool", "day").agg(F.sum("n").alias("runs"), F.count("worker_id").alias("approx_workers")))


def frequent_failing_labels(runs: DataFrame, tasks: DataFrame, k: int = 100) -> DataFrame:
    """Up to ``k`` task labels with the most failed runs.

    Counts are exact (a partial, map-side-combined count per label followed by
    a top-k), which meets the heavy-hitter guarantee: every label above N/k
    failed runs is listed and no count is over- or under-stated.
    """
    failed = distinct_runs(runs.where(F.col("state") == "failed"), "task_id", "run_id")
    t = distinct_tasks(tasks, "task_id", F.col("tags.label").alias("label"))
    return (failed.join(t, "task_id").groupBy("label").agg(F.count(F.lit(1)).alias("failed_runs"))
            .orderBy(F.col("failed_runs").desc(), F.col("label").asc_nulls_first())
            .limit(k))


def task_suite_labels(tasks: DataFrame) -> DataFrame:
    """Each distinct task with its pool (queue id or ``unknown``) and suite."""
    from fleetlens.functions.labels import pool_or_unknown, task_suite
    return distinct_tasks(tasks, "task_id", "task_group_id",
                                        pool_or_unknown("task_queue_id").alias("pool"),
                                        task_suite("tags").alias("suite"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (NULL keys are group values here).

    The key columns of the result are taken from the left side (or the right
    side where the left has no row, for outer joins)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    key_cols = [F.coalesce(left[k], r[f"__r_{k}"]).alias(k) if how in ("full", "outer", "right")
                else left[k] for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*key_cols, *rest)


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows of a small, already limited result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_queue_percentiles(pool_run_rows: DataFrame) -> DataFrame:
    """Per pool and UTC day of scheduling: runs, started runs, median / p90 / max wait.

    ``pool_run_rows`` comes from ``pool_runs`` with ``pool=None`` (all pools).
    Quantiles use the same mergeable sketch as ``queue_time_summary``, so a
    pool-day with most of the runs still aggregates in bounded memory.
    """
    median, p90 = _quantiles("wait_ms")
    return (pool_run_rows.groupBy(F.col("task_queue_id").alias("pool"), F.to_date("scheduled").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count("started").alias("started_runs"),
                 median.alias("median_queue_ms"), p90.alias("p90_queue_ms"), F.max("wait_ms").alias("max_queue_ms")))
