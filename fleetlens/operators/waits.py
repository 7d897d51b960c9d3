"""Queue waits with the runs that never started counted in.

A run that was cancelled or still waits has waited at least so long; leaving it
out makes a pool look faster than it is. The product-limit estimate (Kaplan and
Meier) uses such runs up to the moment they left the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import whole_ms
from fleetlens.operators.tasks import as_instant, distinct_runs, distinct_tasks

RANGE_MS = 60_000  # waits are ranked within a minute, so no task gets more than so many different waits
ROUNDING = 1e-9


def full_queue_waits(runs: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Runs, started runs, median and p90 wait per pool, as known at ``as_of``.

    The share of runs that wait longer than w is the product, over all waits up to
    w after which runs started, of the share of runs waiting so long that did not
    start then. A quantile is NULL where too few runs started to reach it.
    """
    now = F.lit(as_instant(as_of))
    known = distinct_runs(runs.where(F.col("scheduled") <= now), "task_id", "run_id", "scheduled", "started", "resolved")
    started = F.col("started") <= now
    end = F.when(started, F.col("started")).when(F.col("resolved") <= now, F.col("resolved")).otherwise(now)
    waits = (known.join(distinct_tasks(tasks, "task_id", F.col("task_queue_id").alias("pool")), "task_id")
             .select("pool", F.greatest(whole_ms("scheduled", end), F.lit(0)).alias("wait"), started.alias("started"))
             .groupBy("pool", "wait").agg(F.count(F.lit(1)).alias("runs"), F.count_if("started").alias("started"))
             .withColumn("range", F.floor(F.col("wait") / RANGE_MS)))

    # Runs with a wait or a longer one: those of later ranges, and those from it on in its own range.
    later = Window.partitionBy("pool").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (waits.groupBy("pool", "range").agg(F.sum("runs").alias("in_range"))
              .select(F.struct("pool", "range").alias("key"), F.coalesce(F.sum("in_range").over(later), F.lit(0)).alias("later")))
    onwards = Window.partitionBy("pool", "range").orderBy(F.desc("wait"))
    steps = (waits.withColumn("from_here", F.sum("runs").over(onwards)).withColumn("key", F.struct("pool", "range"))
             .join(ranges, "key")
             .withColumn("stay", 1 - F.col("started") / (F.col("from_here") + F.col("later"))))

    # The product over all waits up to one: that of earlier ranges, times that of its own range so far.
    earlier = Window.partitionBy("pool").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy("pool", "range").agg(F.product("stay").alias("stay"))
              .select(F.struct("pool", "range").alias("key"), F.coalesce(F.product("stay").over(earlier), F.lit(1.0)).alias("before")))
    so_far = F.product("stay").over(Window.partitionBy("pool", "range").orderBy("wait"))
    left = F.col("left") - ROUNDING
    return (steps.withColumn("so_far", so_far).join(before, "key").withColumn("left", F.col("before") * F.col("so_far"))
            .groupBy("pool").agg(F.sum("runs").alias("runs"), F.sum("started").alias("started_runs"),
                                 F.min(F.when(left <= 0.5, F.col("wait"))).alias("median_wait_ms"),
                                 F.min(F.when(left <= 0.1, F.col("wait"))).alias("p90_wait_ms")))
