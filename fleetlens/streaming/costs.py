"""Daily cost per pool kept current from billing exports arriving as a stream.

Each micro-batch is upserted into the current cost table keyed by billing
line (see ``plans.cost_table``): a correction exported days later replaces the
earlier figure instead of adding to it, and a replayed batch changes nothing.
The stream's checkpoint records which files were taken, so a restart neither
loses nor double-applies a batch. The report is read from the cost table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.costs import daily_cost_per_subscription
from fleetlens.plans import cost_table
from fleetlens.sources.tables import table_path
from fleetlens.streaming.runs import stream_dir, stream_source


def cost_stream_by_pool(spark: SparkSession, base_dir: str, source: str | None = None,
                        out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily actual cost per subscription and pool from the billing export stream."""
    src = source or table_path(base_dir, "cost_usage")
    out = out_dir or stream_dir(spark, "cost_by_pool", src)
    table = os.path.join(out, "cost_table")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cost_table.apply_batch(batch.sparkSession, batch, table, str(batch_id))

    query = (stream_source(spark, src, "cost_usage", max_files).writeStream
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    return daily_cost_per_subscription(cost_table.with_pool(cost_table.read_table(spark, table)))


def latest_export(spark: SparkSession, out_dir: str) -> dt.date | None:
    """Day of the latest export in the cost table that ``cost_stream_by_pool`` keeps at ``out_dir``."""
    table = cost_table.read_table(spark, os.path.join(out_dir, "cost_table"))
    return table.agg(F.max(F.to_date("exported_at"))).first()[0]
