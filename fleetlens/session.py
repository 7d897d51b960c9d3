"""Spark session helpers: a configured session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


# Settings for large clusters: many shuffle partitions that adaptive execution
# coalesces to about 128 MB each, 256 MB scan splits, and skewed join partitions
# split once they exceed five times the median, even where the split costs an
# extra shuffle after the join (a key holding a large share of the rows would
# otherwise stay in one task). Pass them through ``conf``.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    All jobs compute calendar dates and hours in UTC, so the session time zone
    is pinned to UTC. Adaptive query execution re-plans joins and coalesces or
    splits skewed shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and hours are UTC everywhere."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (every
    executor can reach it). Only a local-mode session without that setting gets
    a fresh private temporary folder, which is then also used as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(os.path.join(path, "checkpoints"))
        _LOCAL_WORK_DIRS[key] = path
    return _LOCAL_WORK_DIRS[key]


def output_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """Stable folder below the work folder for the outputs one job derives from ``source``.

    Keyed by the input location, so jobs over different table sets never
    replace or merge each other's partitions, while a rerun over the same
    input replaces its own.
    """
    import hashlib

    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{purpose}/{key}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
