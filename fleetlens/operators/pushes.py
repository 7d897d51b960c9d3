"""Push analytics: resolve pushes to task groups and count their tasks.

``push_index`` lists pushes by date (``push_time`` is ``yyyyMMddHHmmss``, or
the alias ``latest``, which repeats a real push) and up to four indexed build
tasks per push. A push resolves to its task group through its
``linux64-opt`` build task. Task counts are of distinct tasks; a task's pool
is its queue id, ``unknown`` when NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import MONEY, money_sum, pool_or_unknown, task_suite, whole_ms
from fleetlens.operators.tasks import as_date, by_task, distinct_tasks

RESOLVING_INDEX = "linux64-opt"
OTHER_POOLS = "(all other pools)"


def pushes(push_index: DataFrame) -> DataFrame:
    """Distinct real pushes ``(push_date, push_time)``; the ``latest`` alias is dropped."""
    return push_index.where(F.col("push_time") != "latest").select("push_date", "push_time").distinct()


def select_push(push_index: DataFrame, push_date=None, n: int = 0) -> DataFrame:
    """The ``n``-th push of a date in push-time order (0 first, -1 last).

    Out-of-range ``n`` gives no row. ``push_date=None`` picks the ``n``-th push
    of every date.
    """
    p = pushes(push_index)
    if push_date is not None:
        p = p.where(F.col("push_date") == F.lit(as_date(push_date)))
    w = Window.partitionBy("push_date")
    ranked = (p.withColumn("_i", F.row_number().over(w.orderBy("push_time")) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(w)))
    target = F.lit(n) if n >= 0 else F.col("_n") + n
    return ranked.where(F.col("_i") == target).select("push_date", "push_time")


def push_task_groups(push_index: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every push with its ``linux64-opt`` task and that task's group (NULL if unresolved)."""
    indexed = (push_index.where((F.col("index_name") == RESOLVING_INDEX) & (F.col("push_time") != "latest"))
               .select("push_date", "push_time", "task_id").distinct())
    groups = distinct_tasks(tasks, "task_id", "task_group_id")
    return (pushes(push_index).join(indexed, ["push_date", "push_time"], "left")
            .join(groups, "task_id", "left")
            .select("push_date", "push_time", "task_id", "task_group_id"))


def recent_groups(push_index: DataFrame, tasks: DataFrame, count: int = 1) -> DataFrame:
    """Task groups of the ``count`` latest resolved pushes, with ``age`` 0 for the latest."""
    resolved = push_task_groups(push_index, tasks).where(F.col("task_group_id").isNotNull())
    order = [F.col("push_date").desc(), F.col("push_time").desc()]
    return (resolved.orderBy(*order).limit(count)
            .withColumn("age", F.row_number().over(Window.orderBy(*order)) - 1)
            .select("task_group_id", "age"))


def _group_filter(group) -> tuple[DataFrame | None, Column | None]:
    if isinstance(group, DataFrame):
        return group.select("task_group_id").distinct(), None
    return None, F.col("task_group_id") == F.lit(group)


def group_tasks(tasks: DataFrame, group) -> DataFrame:
    """Distinct tasks of one task group (a group id, or a one-column frame of ids)."""
    frame, cond = _group_filter(group)
    source = tasks if frame is not None else tasks.where(cond)
    t = distinct_tasks(source, "task_id", "task_group_id", pool_or_unknown("task_queue_id").alias("pool"),
                       task_suite("tags").alias("suite"))
    if frame is not None:
        t = t.join(F.broadcast(frame), "task_group_id", "left_semi")
    return t


def push_pool_counts(tasks: DataFrame, group) -> DataFrame:
    """Tasks per pool of one task group, plus a total row (pool NULL, is_total true).

    The total row exists, with 0, even when the group has no tasks.
    """
    t = group_tasks(tasks, group)
    per_pool = t.groupBy("pool").agg(F.count(F.lit(1)).alias("tasks")) \
        .select("pool", F.lit(False).alias("is_total"), "tasks")
    total = t.agg(F.count(F.lit(1)).alias("tasks")) \
        .select(F.lit(None).cast("string").alias("pool"), F.lit(True).alias("is_total"), "tasks")
    return per_pool.unionByName(total)


def suite_counts(tasks: DataFrame, group, pool_filter: str | None = None) -> DataFrame:
    """Tasks per (pool, suite) of one group, with the pool's total; pools optionally
    limited to those containing ``pool_filter`` (case-sensitive)."""
    t = group_tasks(tasks, group)
    if pool_filter is not None:
        t = t.where(F.col("pool").contains(pool_filter))
    counts = t.groupBy("pool", "suite").agg(F.count(F.lit(1)).alias("tasks"))
    return counts.withColumn("pool_tasks", F.sum("tasks").over(Window.partitionBy("pool")))


def push_windows_pools(tasks: DataFrame, group, substring: str = "win") -> DataFrame:
    """Counts of pools containing ``substring`` (any case) and one remainder row.

    The remainder row appears, even at 0, only when some pool matches.
    """
    per_pool = (group_tasks(tasks, group).groupBy("pool").agg(F.count(F.lit(1)).alias("tasks"))
                .withColumn("_match", F.lower("pool").contains(substring.lower())))
    matched = per_pool.where("_match").select("pool", "tasks")
    rest = (per_pool.agg(F.coalesce(F.sum(F.when(~F.col("_match"), F.col("tasks"))), F.lit(0)).alias("tasks"),
                         F.count_if("_match").alias("_matches"))
            .where(F.col("_matches") > 0)
            .select(F.lit(OTHER_POOLS).alias("pool"), F.col("tasks").cast("bigint").alias("tasks")))
    return matched.unionByName(rest)


def push_task_totals(push_index: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks per pool for every resolved push."""
    resolved = push_task_groups(push_index, tasks).where(F.col("task_group_id").isNotNull()) \
        .select("push_date", "push_time", "task_group_id")
    t = distinct_tasks(tasks, "task_id", "task_group_id", pool_or_unknown("task_queue_id").alias("pool"))
    return (resolved.join(t, "task_group_id")
            .groupBy("push_date", "push_time", "task_group_id", "pool")
            .agg(F.count(F.lit(1)).alias("tasks"))
            .select("push_date", "push_time", "task_group_id", "pool", "tasks"))


def compare_pushes(tasks: DataFrame, group_a, group_b) -> DataFrame:
    """Change in tasks per (pool, suite) from group ``a`` (earlier) to ``b``.

    ``new_pool`` marks pools with no task in ``a`` and some in ``b``.
    """
    a = suite_counts(tasks, group_a).select("pool", "suite", F.col("tasks").alias("tasks_a"))
    b = suite_counts(tasks, group_b).select("pool", "suite", F.col("tasks").alias("tasks_b"))
    out = (a.join(b, ["pool", "suite"], "full")
           .select("pool", "suite", F.coalesce("tasks_a", F.lit(0)).alias("tasks_a"),
                   F.coalesce("tasks_b", F.lit(0)).alias("tasks_b")))
    w = Window.partitionBy("pool")
    return out.select("pool", "suite", "tasks_a", "tasks_b",
                      (F.col("tasks_b") - F.col("tasks_a")).alias("delta"),
                      ((F.sum("tasks_a").over(w) == 0) & (F.sum("tasks_b").over(w) > 0)).alias("new_pool"))


def cost_volume_review(movers: DataFrame, changes: DataFrame, top_suites: int = 3) -> DataFrame:
    """Each top cost mover beside its task-count change between two pushes.

    ``movers`` has ``rank, pool, first_cost, last_cost, delta`` (see
    ``costs.top_cost_movers``); ``changes`` is the output of
    ``compare_pushes``. Adds the pool's tasks in both pushes, their change, and
    the suites that gained most tasks (``suite:+n``, largest gain first).
    """
    per_pool = changes.groupBy("pool").agg(F.sum("tasks_a").alias("tasks_a"),
                                           F.sum("tasks_b").alias("tasks_b"),
                                           F.max("new_pool").alias("new_pool"))
    order = Window.partitionBy("pool").orderBy(F.col("delta").desc(), F.col("suite").asc())
    gains = (changes.where(F.col("delta") > 0)
             .withColumn("_r", F.row_number().over(order))
             .where(F.col("_r") <= top_suites)
             .groupBy("pool")
             .agg(F.array_sort(F.collect_list(F.struct("_r", F.concat("suite", F.lit(":+"),
                                                                       F.col("delta").cast("string"))
                                                        .alias("s")))).alias("_g"))
             .select("pool", F.transform("_g", lambda x: x["s"]).alias("top_suites")))
    return (movers.join(per_pool, "pool", "left").join(gains, "pool", "left")
            .select("rank", "pool", "first_cost", "last_cost", F.col("delta").alias("cost_delta"),
                    F.coalesce("tasks_a", F.lit(0)).alias("tasks_a"),
                    F.coalesce("tasks_b", F.lit(0)).alias("tasks_b"),
                    (F.coalesce("tasks_b", F.lit(0)) - F.coalesce("tasks_a", F.lit(0))).alias("task_delta"),
                    F.coalesce("new_pool", F.lit(False)).alias("new_pool"),
                    F.coalesce("top_suites", F.array().cast("array<string>")).alias("top_suites"))
            .orderBy("rank"))


def regression_ranges(push_index: DataFrame, tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Each series of failing pushes of a task label, with the passing pushes around it.

    A label passes in a push if any of its runs completed, and fails if none did and
    one failed; pushes without either are passed over. A task group counts at its first push.
    """
    first = (push_task_groups(push_index, tasks).where("task_group_id IS NOT NULL")
             .groupBy("task_group_id").agg(F.min(F.struct("push_date", "push_time")).alias("push")))
    labelled = distinct_tasks(tasks, "task_id", "task_group_id", F.col("tags.project").alias("project"),
                              F.col("tags.label").alias("label")).where("label IS NOT NULL")
    verdicts = (runs.where(F.col("state").isin("completed", "failed")).select("task_id", "state")
                .join(labelled.join(first, "task_group_id"), "task_id")
                .groupBy("project", "label", "push").agg(F.bool_or(F.col("state") == "completed").alias("passed")))
    order = Window.partitionBy("project", "label").orderBy("push")
    passed = F.when(F.col("passed"), F.col("push.push_time"))
    around = (verdicts.withColumn("series", F.count_if("passed").over(order))
              .withColumn("last_pass", F.last(passed, ignorenulls=True).over(order))
              .withColumn("next_pass", F.first(passed, ignorenulls=True).over(
                  order.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    return (around.where("NOT passed").groupBy("project", "label", "series", "last_pass", "next_pass")
            .agg(F.min("push").alias("first"), F.max("push").alias("last"), F.count(F.lit(1)).alias("failed_pushes"))
            .select("project", "label", "last_pass", F.col("first.push_time").alias("first_fail"),
                    F.col("last.push_time").alias("last_fail"), "next_pass", "failed_pushes"))


def push_report(push_index: DataFrame, tasks: DataFrame, runs: DataFrame, run_costs: DataFrame) -> DataFrame:
    """One row per resolved push over all tasks of its group, their runs and run costs.

    Runs and costs are first gathered per task, so the three tables are each
    shuffled once, by ``task_id``. ``turnaround_ms`` is NULL while runs are open.
    """
    queue = whole_ms("scheduled", "started").alias("queue_ms")
    count = lambda condition: F.size(F.filter("runs", condition))
    has = lambda state: F.coalesce(F.exists("runs", lambda r: r["state"] == state), F.lit(False))
    per_task = (by_task(tasks, "task", "task_group_id")
                .join(by_task(runs, "runs", "run_id", "state", "scheduled", "resolved", queue), "task_id", "left")
                .join(by_task(run_costs, "costs", "run_id", "run_cost"), "task_id", "left")
                .select(F.get("task", F.lit(0))["task_group_id"].alias("task_group_id"),
                        F.coalesce(F.array_size("runs"), F.lit(0)).alias("runs"), has("completed").alias("passed"),
                        has("failed").alias("failed"),
                        F.when(F.col("runs").isNull(), 0).otherwise(count(lambda r: r["state"].isin("running", "pending")))
                        .alias("open_runs"),
                        F.array_min("runs.scheduled").alias("first"), F.array_max("runs.resolved").alias("last"),
                        F.aggregate("runs", F.lit(0).cast("long"), lambda s, r: s + F.coalesce(r["queue_ms"], F.lit(0)))
                        .alias("queue_ms"),
                        F.aggregate(F.filter("costs", lambda c: c["run_cost"].isNotNull()), F.lit(0).cast(MONEY),
                                    lambda s, c: (s + c["run_cost"].cast(MONEY)).cast(MONEY),
                                    lambda s: F.when(F.exists("costs", lambda c: c["run_cost"].isNotNull()), s)).alias("cost")))
    groups = (per_task.groupBy("task_group_id")
              .agg(F.count(F.lit(1)).alias("tasks"), F.sum("runs").alias("runs"), F.count_if("passed").alias("passed_tasks"),
                   F.count_if(F.col("failed") & ~F.col("passed")).alias("failed_tasks"), F.sum("open_runs").alias("open_runs"),
                   F.when(F.sum("open_runs") == 0, whole_ms(F.min("first"), F.max("last"))).alias("turnaround_ms"),
                   F.coalesce(F.sum("queue_ms"), F.lit(0)).alias("queue_ms"), money_sum("cost").alias("run_cost")))
    return (push_task_groups(push_index, tasks).select("push_date", "push_time", "task_group_id").join(groups, "task_group_id")
            .select("push_date", "push_time", *groups.columns))
