"""Writing tables and results: partitioned Parquet with partition replacement,
JSON lines and CSV exports, and a store of named results.

Partitioned writes use dynamic partition overwrite: a rerun, or a restart after
a failed attempt, replaces exactly the partitions present in the new data and
never appends a second copy. Files are committed by Spark's output committer,
so a failed attempt leaves the previous partitions in place.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``.

    The rows are rebalanced on the partition columns first, so each partition
    value is written by few tasks (few, large files instead of one file per
    task and value); adaptive execution splits a value holding many rows over
    several tasks and merges small ones.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def new_version() -> str:
    """A name for a table version; later ones sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")


def replace_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` as the whole new content of the table at ``path``.

    Each call writes a version folder of its own. Readers keep the previous
    version until the new one is complete; old versions stay in storage.
    """
    (df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
     .parquet(os.path.join(path, new_version())))


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of a table written by ``replace_table``."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "v*", "_SUCCESS"))
    found = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(top)
    if not found:
        raise LookupError(f"no complete table at {path!r}")
    return max(str(f.getPath().getParent()) for f in found)


def read_partitioned(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """Read a table written by ``write_partitioned`` with an explicit schema, columns in order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def export_result(df: DataFrame, path: str, fmt: str = "json", limit: int | None = None) -> None:
    """Write a result as JSON lines or as CSV with a header, optionally only the first ``limit`` rows.

    ``limit`` must be positive when given; 0 or ``None`` means all rows.
    """
    out = preview(df, limit or 0)
    if fmt == "json":
        out.write.mode("overwrite").json(path)
    elif fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result (0 means all rows; negative is an error)."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.limit(n) if n else df


def save_result(df: DataFrame, store: str, name: str, computed_at: dt.datetime) -> None:
    """Store a result under ``store/name`` in the partition of its computation instant."""
    stamp = computed_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    write_partitioned(df.withColumn("computed_at", F.lit(stamp)), os.path.join(store, name), ["computed_at"])


def saved_result(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The latest stored result of ``name``; raises ``LookupError`` when none was stored."""
    path = os.path.join(store, name)
    try:
        stored = spark.read.parquet(path)
    except Exception as exc:
        raise LookupError(f"no stored result named {name!r}") from exc
    latest = stored.agg(F.max("computed_at").alias("computed_at"))
    result = stored.join(F.broadcast(latest), "computed_at", "left_semi")
    return result.drop("computed_at")
