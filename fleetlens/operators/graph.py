"""Longest paths through the task dependency graph.

Tasks list their prerequisites (``dependencies`` of the task definitions). Chains
can be as long as the history, each push building on earlier ones, so neither one
Spark round per step nor one task for everything would do. Instead each task group
is solved by itself, in terms of the few tasks of other groups that it builds on;
these are then solved in stretches of time, level by level.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import work_dir
from fleetlens.sources.tables import distinct_rows


def dependency_edges(task_defs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the definitions: nodes ``(id, group, missing_deps)`` and
    edges ``(id, dep)`` to known prerequisites (self-references and repeats ignored)."""
    d = distinct_rows(task_defs, "task_defs").select(F.col("taskId").alias("id"),
                                                    F.col("taskGroupId").alias("group"), "created", "dependencies")
    ids = d.select(F.col("id").alias("dep"))
    raw = (d.select("id", F.explode(F.array_distinct("dependencies")).alias("dep"))
           .where((F.col("dep") != F.col("id")) & F.col("dep").isNotNull()))
    edges = raw.join(ids, "dep", "left_semi").select("id", "dep")
    missing = (raw.join(ids, "dep", "left_anti").groupBy("id").agg(F.count(F.lit(1)).alias("missing_deps")))
    nodes = (d.select("id", "group", "created").join(missing, "id", "left")
             .select("id", "group", "created", F.coalesce("missing_deps", F.lit(0)).cast("int").alias("missing_deps")))
    return nodes, edges


# Link tasks that are folded together in one task, about.
LINKS_AT_ONCE = 10_000
# From one level to the next, blocks get at least so many times fewer.
FOLD = 32

_FOLDED = "id string, when double, base double, deps array<string>, adds array<double>"


def fold_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Express the depths of a block's tasks by the depths of tasks outside it.

    A row says that the depth of ``id`` is at least ``base`` and at least ``adds[k]``
    more than that of ``deps[k]``; in the result, no ``deps`` are in the block. Tasks
    on or above a cycle in the block get an infinite ``base``.
    """
    base = dict(zip(rows["id"], rows["base"]))
    links = {i: dict(zip(deps, adds)) for i, deps, adds in zip(rows["id"], rows["deps"], rows["adds"])}
    children: dict[str, list[str]] = {}
    for i, found in links.items():
        for dep in found.keys() & base.keys():
            children.setdefault(dep, []).append(i)
    left = {i: len(found.keys() & base.keys()) for i, found in links.items()}
    ready, done = [i for i, n in left.items() if not n], {}
    while ready:
        i = ready.pop()
        least, outside = base[i], {}
        for dep, add in links[i].items():
            below, reached = done.get(dep, (-math.inf, {dep: 0.0}))
            least = max(least, below + add)
            for other, more in reached.items():
                outside[other] = max(outside.get(other, 0.0), more + add)
        done[i] = least, outside
        for child in children.get(i, ()):
            left[child] -= 1
            if not left[child]:
                ready.append(child)
    folded = [done.get(i, (math.inf, {})) for i in rows["id"]]
    return pd.DataFrame({"id": rows["id"], "when": rows["when"], "base": [least for least, _ in folded],
                         "deps": [list(outside) for _, outside in folded],
                         "adds": [list(outside.values()) for _, outside in folded]})


def depths(tasks: DataFrame) -> DataFrame:
    """``id, depth`` of tasks with ``id, block, when`` and their known prerequisites ``deps``; infinite on or above a cycle.

    Each block is folded on its own first. Only tasks that other blocks build on go
    to the next level, where blocks are stretches of time ``when``, longer from level
    to level, until one is left and its depths are known. These settle the level
    below, and so on down to all tasks. The levels grow with the logarithm of the
    history, however long its chains are, and each is checkpointed.
    """
    level = tasks.select("id", "when", "block", F.lit(0.0).alias("base"), "deps",
                         F.transform("deps", lambda _: F.lit(1.0)).alias("adds"))
    levels, blocks = [], None
    while True:
        levels.append(level.groupBy("block").applyInPandas(fold_block, _FOLDED).checkpoint())
        if blocks == 1:
            break
        asked = levels[-1].select(F.explode("deps").alias("id")).distinct()
        links = levels[-1].join(asked, "id", "left_semi")
        count, first, last = links.agg(F.count(F.lit(1)), F.min("when"), F.max("when")).first()
        if not count:
            break
        blocks = min(-(-count // LINKS_AT_ONCE), -(-blocks // FOLD) if blocks else count)
        stretch = (last - first) / blocks or 1.0
        level = links.withColumn("block", F.least(F.floor((F.col("when") - first) / stretch), F.lit(blocks - 1)))
    known = levels.pop().select("id", F.col("base").alias("depth"))
    for folded in reversed(levels):
        link = F.explode(F.arrays_zip("deps", "adds")).alias("link")
        reached = (folded.select("id", link).join(known.select(F.col("id").alias("dep"), "depth"), F.col("link.deps") == F.col("dep"))
                   .groupBy("id").agg(F.max(F.col("depth") + F.col("link.adds")).alias("reached")))
        known = folded.join(reached, "id", "left").select("id", F.greatest("base", "reached").alias("depth"))
    return known


def dependency_depth(task_defs: DataFrame) -> DataFrame:
    """Depth of each task: 0 without known prerequisites, else 1 + the deepest prerequisite; NULL on or above a cycle."""
    work_dir(task_defs.sparkSession)
    nodes, edges = dependency_edges(task_defs)
    tasks = (nodes.join(edges.groupBy("id").agg(F.collect_list("dep").alias("deps")), "id", "left")
             .withColumn("deps", F.coalesce("deps", F.array().cast("array<string>")))).checkpoint()
    block = F.coalesce(F.concat(F.lit("group "), "group"), F.concat(F.lit("task "), "id"))
    found = depths(tasks.select("id", block.alias("block"), F.coalesce(F.col("created").cast("double"), F.lit(0.0)).alias("when"),
                                "deps"))
    return (tasks.join(found, "id")
            .select(F.col("id").alias("task_id"), F.col("group").alias("task_group_id"),
                    F.when(F.col("depth") < math.inf, F.col("depth")).cast("int").alias("depth"),
                    F.size("deps").alias("known_deps"), "missing_deps"))


def paths_in_groups(nodes: DataFrame) -> DataFrame:
    """``id, group, value, hops, group_deps``: longest paths along prerequisites in a task's own group.

    ``nodes`` has ``id, group, w`` and ``dependencies``. A group is one push, at
    most a few thousand tasks, and is solved in one task. A task without a group
    stands alone; tasks on or above a cycle have NULL values.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        weight = dict(zip(rows["id"], rows["w"]))
        needs = {i: {d for d in (deps if deps is not None else ()) if d in weight and d != i}
                 for i, deps in zip(rows["id"], rows["dependencies"])}
        children: dict[str, list[str]] = {}
        for i, deps in needs.items():
            for d in deps:
                children.setdefault(d, []).append(i)
        left = {i: len(deps) for i, deps in needs.items()}
        ready, best = [i for i, n in left.items() if not n], {}
        while ready:
            i = ready.pop()
            value, hops = max((best[d] for d in needs[i]), default=(0.0, 0))
            best[i] = (value + weight[i], hops + 1)
            for child in children.get(i, ()):
                left[child] -= 1
                if not left[child]:
                    ready.append(child)
        found = [(i, rows["group"].iloc[0], *best.get(i, (None, None)), len(needs[i])) for i in weight]
        return pd.DataFrame(found, columns=["id", "group", "value", "hops", "group_deps"]).astype({"hops": "Int32"})

    rows = nodes.select("id", "group", F.col("w").cast("double").alias("w"), "dependencies")
    alone = rows.where(F.col("group").isNull()).select("id", "group", F.col("w").alias("value"), F.lit(1).alias("hops"),
                                                       F.lit(0).alias("group_deps"))
    return (rows.where(F.col("group").isNotNull()).groupBy("group")
            .applyInPandas(solve, "id string, group string, value double, hops int, group_deps int").unionByName(alone))


def group_dependency_depth(task_defs: DataFrame) -> DataFrame:
    """Depth of each task counted only along prerequisites in its own task group.

    Tasks often build on tasks of earlier groups (a push on the pushes before
    it), so the plain depth grows with the history; this one measures how deep
    the graph of each group is. ``group_deps`` counts the known prerequisites
    in the same group, ``outside_deps`` those in other groups (a task without
    a group has only outside prerequisites). NULL on or above a cycle.
    """
    _, edges = dependency_edges(task_defs)
    known = edges.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("known"))
    paths = paths_in_groups(_group_nodes(task_defs).withColumn("w", F.lit(1)))
    return (paths.join(known, "id", "left")
            .select(F.col("id").alias("task_id"), F.col("group").alias("task_group_id"),
                    (F.col("value") - 1).cast("int").alias("group_depth"), "group_deps",
                    (F.coalesce("known", F.lit(0)) - F.col("group_deps")).alias("outside_deps")))


def _group_nodes(task_defs: DataFrame) -> DataFrame:
    return distinct_rows(task_defs, "task_defs").select(F.col("taskId").alias("id"), F.col("taskGroupId").alias("group"),
                                                        "dependencies")


def task_run_time(runs: DataFrame) -> DataFrame:
    """Run time of each task: the summed ``resolved - started`` of its runs, in ms."""
    from fleetlens.operators.tasks import distinct_runs
    r = distinct_runs(runs, "task_id", "run_id", "started", "resolved")
    ms = F.timestamp_diff("MILLISECOND", F.col("started"), F.col("resolved"))
    return r.groupBy(F.col("task_id").alias("id")).agg(F.coalesce(F.sum(ms), F.lit(0)).alias("run_ms"))


def group_critical_path(task_defs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per task group, the longest chain of dependent run time among its own tasks.

    A task's finish is its own run time (0 without runs) plus the latest
    finish among its prerequisites in the group. The group's critical path ends at its task
    with the greatest finish; ``tasks_on_path`` counts the tasks on that chain.
    Tasks on or above a dependency cycle are left out (``cyclic_tasks``).
    """
    nodes = _group_nodes(task_defs).join(task_run_time(runs), "id", "left")
    paths = paths_in_groups(nodes.withColumn("w", F.coalesce("run_ms", F.lit(0))))
    return (paths.groupBy(F.col("group").alias("task_group_id"))
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.max("value").cast("bigint").alias("critical_path_ms"),
                 F.max_by("hops", "value").cast("int").alias("tasks_on_path"),
                 F.max_by("id", "value").alias("end_task_id"),
                 F.count_if(F.col("value").isNull()).alias("cyclic_tasks")))
