"""Load of worker pools over time, and workers that fail more than their pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.tasks import as_instant, distinct_runs, distinct_tasks


def _with_pool(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    return runs.join(distinct_tasks(tasks, "task_id", F.col("task_queue_id").alias("pool")), "task_id")


def failing_workers(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Share of bad runs (failed or exception) of each worker beside its pool's.

    ``excess`` is the distance from the pool's share in standard deviations of a
    worker that fails like its pool; NULL where none or all of the pool's runs are bad.
    """
    done = runs.where("worker_id IS NOT NULL AND reason_resolved IS NOT NULL")
    workers = (_with_pool(distinct_runs(done, "task_id", "run_id", "state", "worker_group", "worker_id"), tasks)
               .groupBy("pool", "worker_group", "worker_id")
               .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state").isin("failed", "exception")).alias("bad_runs")))
    pool = Window.partitionBy("pool")
    expected = F.col("runs") * F.col("pool_rate")
    return (workers.withColumn("bad_rate", F.col("bad_runs") / F.col("runs"))
            .withColumn("pool_rate", F.sum("bad_runs").over(pool) / F.sum("runs").over(pool))
            .withColumn("excess", F.when((F.col("pool_rate") > 0) & (F.col("pool_rate") < 1),
                                         (F.col("bad_runs") - expected) / F.sqrt(expected * (1 - F.col("pool_rate"))))))


def pool_hourly_load(runs: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Peak of running and of waiting runs, and running time, per pool and hour up to ``as_of``.

    Each span of a run is one event at its start and one at its end. Hours are
    counted on their own: each begins with the runs carried over from earlier hours,
    which come from hourly totals, so no task goes through a pool's whole history.
    """
    now = F.lit(as_instant(as_of))
    spans = F.array(
        F.struct(F.col("scheduled").alias("start"), F.coalesce("started", "resolved", now).alias("end"),
                 F.lit(0).alias("running"), F.lit(1).alias("waiting")),
        F.struct(F.col("started").alias("start"), F.coalesce("resolved", now).alias("end"),
                 F.lit(1).alias("running"), F.lit(0).alias("waiting")))
    spans = (_with_pool(distinct_runs(runs, "task_id", "run_id", "scheduled", "started", "resolved"), tasks)
             .select("pool", F.inline(spans)).withColumn("end", F.least("end", now)).where("start < end"))
    events = (spans.select("pool", F.inline(F.array(
        F.struct(F.col("start").alias("at"), "running", "waiting"),
        F.struct(F.col("end").alias("at"), (-F.col("running")).alias("running"), (-F.col("waiting")).alias("waiting")))))
        .withColumn("hour", F.date_trunc("hour", "at")))

    step = F.expr("INTERVAL 1 HOUR")
    by_hour = Window.partitionBy("pool").orderBy("hour")
    totals = events.groupBy("pool", "hour").agg(F.sum("running").alias("running"), F.sum("waiting").alias("waiting"))
    # What an hour hands on holds at the start of every hour up to the next one with events.
    carried = (totals.select("pool", "hour", F.sum("running").over(by_hour).alias("running"),
                             F.sum("waiting").over(by_hour).alias("waiting"), F.lead("hour").over(by_hour).alias("next"))
               .where("next IS NOT NULL")
               .select("pool", F.explode(F.sequence(F.col("hour") + step, F.col("next"), step)).alias("hour"),
                       "running", "waiting")
               .select("pool", F.col("hour").alias("at"), "running", "waiting", "hour"))

    within = Window.partitionBy("pool", "hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(within), F.col("hour") + step)
    return (events.unionByName(carried)
            .select("pool", "hour", F.sum("running").over(within).alias("running"),
                    F.sum("waiting").over(within).alias("waiting"),
                    (F.unix_micros(until) - F.unix_micros("at")).alias("micros"))
            .groupBy("pool", "hour").agg(F.max("running").alias("peak_running"), F.max("waiting").alias("peak_waiting"),
                                         (F.sum(F.col("running") * F.col("micros")) / 1e6).alias("running_seconds"))
            .where("peak_running > 0 OR peak_waiting > 0"))
