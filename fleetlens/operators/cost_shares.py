"""Share what a worker pool costs among the projects that used it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.tasks import by_task


def running_time(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """``pool, day, project, micros``: how long runs of each project ran on each UTC day.

    A run counts once, from start to end, divided at midnight. Runs that lack
    either time or end before they start, and those of unknown tasks, add nothing.
    """
    spans = by_task(runs.where("started < resolved"), "runs", "run_id", "started", "resolved")
    owners = by_task(tasks, "task", F.col("task_queue_id").alias("pool"), F.col("tags.project").alias("project"))
    day = F.explode(F.sequence(F.to_date("started"), F.to_date("resolved")))
    begin = F.greatest("started", F.col("day").cast("timestamp"))
    end = F.least("resolved", F.date_add("day", 1).cast("timestamp"))
    return (spans.join(owners, "task_id").select(F.inline("runs"), F.get("task", F.lit(0)).alias("task"))
            .select("task.pool", "task.project", "started", "resolved", day.alias("day"))
            .select("pool", "day", "project", (F.unix_micros(end) - F.unix_micros(begin)).alias("micros")).where("micros > 0")
            .groupBy("pool", "day", "project").agg(F.sum("micros").alias("micros")))


def project_cost_share(bills: DataFrame, usage: DataFrame) -> DataFrame:
    """Each pool's daily bill shared by running time: ``pool, day, project, running_seconds, cost``.

    ``bills`` has one row per pool and day, ``usage`` comes from ``running_time``.
    A bill without running time stays whole, with a NULL project.
    """
    shares = usage.withColumn("whole", F.sum("micros").over(Window.partitionBy("pool", "day")))
    share = F.coalesce(F.col("micros") / F.col("whole"), F.lit(1.0))
    return (bills.select("pool", F.col("usage_date").alias("day"), "cost").join(shares, ["pool", "day"], "left")
            .select("pool", "day", "project", F.coalesce(F.col("micros") / 1e6, F.lit(0.0)).alias("running_seconds"),
                    (F.col("cost") * share).alias("cost")))
