"""The current cost table: billing export batches merged so the latest export of a line wins.

The table keeps the raw rows of each billing line's latest export, partitioned
by ``usage_date``. Applying a batch rewrites only the dates the batch touches:

1. read the table's rows of those dates (partition pruning through a semi-join
   on the partition column);
2. keep, per billing line, the rows with the greatest ``exported_at`` among the
   old rows and the batch, exact copies once;
3. write that to a staging folder for the batch (inside the table folder, under
   ``_staging``, which readers skip);
4. replace the touched date partitions from the staging folder, then remove it.

Step 2 is order-free and idempotent, so merging batches in any order, or
applying a batch again (as a restarted stream does), gives the same table. If
a run stops during step 4, the next run first completes that replacement, whatever
batch it was, and then merges its own batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.labels import pool_from_tags
from fleetlens.operators import costs
from fleetlens.sources.tables import SCHEMAS, validate
from fleetlens.sources.writers import new_version, write_partitioned

RAW_COLUMNS = [c.split()[0] for c in SCHEMAS["cost_usage"].split(", ")]


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Current raw rows of the cost table (empty when it does not exist yet)."""
    if not _exists(spark, table):
        return spark.createDataFrame([], SCHEMAS["cost_usage"])
    return spark.read.schema(SCHEMAS["cost_usage"]).parquet(table).select(*RAW_COLUMNS)


def _unpublished(spark: SparkSession, table: str) -> list[str]:
    """Complete staging folders of runs that stopped before their replacement was done, oldest first."""
    fs, p = _fs_path(spark, os.path.join(table, "_staging", "*", "_SUCCESS"))
    folders = sorted(str(f.getPath().getParent()) for f in fs.globStatus(p) or [])
    return [f for f in folders if not _exists(spark, os.path.join(f, "_PUBLISHED", "_SUCCESS"))]


def _publish(spark: SparkSession, stage: str, table: str) -> None:
    staged = spark.read.schema(SCHEMAS["cost_usage"]).parquet(stage).select(*RAW_COLUMNS)
    write_partitioned(staged, table, ["usage_date"])


def apply_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> None:
    """Upsert one export batch into the cost table at ``table``."""
    for stopped in _unpublished(spark, table):
        _publish(spark, stopped, table)
        spark.range(1).write.mode("overwrite").parquet(os.path.join(stopped, "_PUBLISHED"))
    stage = os.path.join(table, "_staging", f"{new_version()}-{batch_id}")
    rows = validate(batch, "cost_usage")
    dates = rows.select("usage_date").distinct()
    old = read_table(spark, table).join(dates, "usage_date", "left_semi").select(*RAW_COLUMNS)
    costs.latest_exports(old.unionByName(rows)).select(*RAW_COLUMNS).write.parquet(stage)
    _publish(spark, stage, table)
    # The batch is committed; its staging folder (made by this function) is no longer needed.
    fs, p = _fs_path(spark, stage)
    fs.delete(p, True)


def current_costs(spark: SparkSession, table: str) -> DataFrame:
    """One row per billing line of the cost table (see ``costs.merge_cost_exports``)."""
    return costs.line_totals(with_pool(read_table(spark, table)))


def with_pool(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pool", pool_from_tags("tags"))
