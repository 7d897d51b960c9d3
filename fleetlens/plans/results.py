"""Ad-hoc SQL, stored results, exports, the failure model and the coverage snapshot.

* ``run_sql`` runs caller-supplied, parameterised Spark SQL over the domain
  tables, registered as temporary views under their table names.
* ``saved_result`` stores a report under a computation instant and returns the
  latest stored copy (``LookupError`` when none was stored).
* ``export_query_result`` writes a report as JSON lines or CSV with a header.
* ``cost_map_export`` writes one JSON line per pool mapping period to cost.
* ``coverage_snapshot_refresh`` rebuilds the coverage tables of the checkouts
  and stores them under a snapshot date.

Written output goes below ``out_dir``, by default inside the session's shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import costs, models
from fleetlens.plans import cost_table, task_reports
from fleetlens.plans.coverage_reports import Checkouts
from fleetlens.session import output_dir, work_dir
from fleetlens.sources.tables import load, table_path
from fleetlens.sources.documents import snapshot_dates
from fleetlens.sources.writers import export_result, save_result, saved_result as read_saved, write_partitioned

DOMAIN_TABLES = ("ci_tasks", "task_runs", "run_costs", "task_defs", "cost_usage", "client_days")

POOL_LOAD_SQL = """
SELECT t.task_queue_id AS pool,
       count(*) AS runs,
       count(r.started) AS started_runs,
       max(timestampdiff(MILLISECOND, r.scheduled, r.started)) AS max_wait_ms
FROM (SELECT DISTINCT * FROM task_runs) r
JOIN (SELECT DISTINCT task_id, task_queue_id FROM ci_tasks) t ON r.task_id = t.task_id
WHERE r.scheduled >= :start AND r.scheduled < :end
GROUP BY t.task_queue_id
"""


def _out(spark: SparkSession, out_dir: str | None, name: str, base_dir: str) -> str:
    return os.path.join(out_dir or output_dir(spark, "results", base_dir), name)


def register_tables(spark: SparkSession, base_dir: str, tables=DOMAIN_TABLES) -> None:
    """Register the domain tables as temporary views named after them."""
    for name in tables:
        load(spark, base_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, base_dir: str, sql: str = POOL_LOAD_SQL, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL (named ``:markers``) over the domain tables."""
    register_tables(spark, base_dir)
    if args is None and sql == POOL_LOAD_SQL:
        args = {"start": dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                "end": dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)}
    return spark.sql(sql, args=args or {})


def saved_result(spark: SparkSession, base_dir: str, name: str = "outcome_rates",
                 computed_at: str = "2026-03-31T00:00:00+00:00", store: str | None = None) -> DataFrame:
    """Compute report ``name``, store it under ``computed_at`` and return the latest stored copy."""
    report = getattr(task_reports, name)(spark, base_dir)
    root = store or _out(spark, None, "store", base_dir)
    save_result(report, root, name, dt.datetime.fromisoformat(computed_at))
    return read_saved(spark, root, name)


def export_query_result(spark: SparkSession, base_dir: str, name: str = "outcome_rates", fmt: str = "csv",
                        limit: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write report ``name`` as CSV with a header (or JSON lines) and read the file back."""
    report = getattr(task_reports, name)(spark, base_dir)
    path = _out(spark, out_dir, f"export-{name}-{fmt}", base_dir)
    export_result(report, path, fmt, limit)
    reader = spark.read.schema(report.schema)
    return reader.option("header", True).csv(path) if fmt == "csv" else reader.json(path)


def cost_map_export(spark: SparkSession, base_dir: str, subscription: str = "5d1f0c2e-7a41-4e0b-9c55-0a17e3b7c001",
                    start: str = "2026-01-01", end: str = "2026-03-31", granularity: str = "month",
                    out_dir: str | None = None) -> DataFrame:
    """Write one JSON line per pool mapping each period to its cost; read it back."""
    rows = costs.cost_rows(load(spark, base_dir, "cost_usage"), subscription, start, end)
    mapped = costs.cost_map(costs.pool_days(rows).checkpoint(), granularity)
    path = _out(spark, out_dir, f"cost-map-{granularity}", base_dir)
    mapped.write.mode("overwrite").json(path)
    return spark.read.schema("pool string, costs map<string,double>").json(path)


def merge_cost_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the billing export into the current cost table and return it, one row per billing line."""
    table = _out(spark, out_dir, "cost_table", base_dir)
    cost_table.apply_batch(spark, load(spark, base_dir, "cost_usage"), table, "full-export")
    return cost_table.current_costs(spark, table)


def run_failure_model(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-10T00:00:00+00:00") -> DataFrame:
    """Failure probability of every run scheduled from ``cutoff`` on, from a model fitted on earlier runs."""
    work_dir(spark)
    return models.run_failure_model(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"), cutoff)


SNAPSHOT_TABLES = ("tier_matrix", "skip_crossref", "suite_totals")


def coverage_snapshot_refresh(spark: SparkSession, base_dir: str, snapshot_date: str = "2026-03-31",
                              out_dir: str | None = None) -> DataFrame:
    """Store the tier matrix, skip cross-reference and per-suite totals under a snapshot date.

    Each table is partitioned by ``snapshot_date``; refreshing a date replaces
    only that date. Returns the rows stored per table and revision.
    """
    c = Checkouts.load(spark, base_dir)
    root = out_dir or output_dir(spark, "snapshots", base_dir)
    day = F.lit(dt.date.fromisoformat(snapshot_date))
    parts = {"tier_matrix": c.matrix, "skip_crossref": c.crossref, "suite_totals": c.totals}
    summary = None
    for name, df in parts.items():
        write_partitioned(df.withColumn("snapshot_date", day), os.path.join(root, name), ["snapshot_date"])
        stored = read_snapshot(spark, root, name, snapshot_date)
        counts = stored.groupBy("revision").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "revision", "rows")
        summary = counts if summary is None else summary.unionByName(counts)
    return summary.select(day.alias("snapshot_date"), "table", "revision", "rows")


def read_snapshot(spark: SparkSession, root: str, table: str, snapshot_date: str | None = None) -> DataFrame:
    """One stored snapshot table: the given date, or the latest one."""
    df = spark.read.parquet(os.path.join(root, table))
    if snapshot_date is not None:
        return df.where(F.col("snapshot_date") == F.lit(dt.date.fromisoformat(snapshot_date)))
    latest = df.agg(F.max("snapshot_date").alias("snapshot_date"))
    return df.join(F.broadcast(latest), "snapshot_date", "left_semi")


def stored_snapshot_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date of the tier data and of the skip data in each stored coverage snapshot."""
    return snapshot_dates(spark.read.parquet(table_path(base_dir, "snapshot_documents")))
