"""Cost spikes reported as the days of a bill settle.

Billing exports correct a day for some time. Once the latest export is
``settle_days`` past a day, its costs are published to a folder that a second
stream reads. That stream keeps one thing per pool: its last charged day with the
cost. A day's cost is compared with it and takes its place, so the state doesn't
grow with the history, and no day is read twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.operators.costs import SPIKE_MIN_COST, SPIKE_RATIO
from fleetlens.sources.tables import table_path
from fleetlens.streaming.costs import cost_stream_by_pool, latest_export
from fleetlens.streaming.runs import committed, stream_dir, write_updates

DAYS = "subscription string, pool string, usage_date date, cost double"
SPIKES = f"{DAYS}, prev_cost double, spike boolean"


def publish_settled_days(daily: DataFrame, folder: str, last: dt.date) -> None:
    """Write the days up to ``last`` that aren't published yet; a stopped attempt is written anew."""
    spark = daily.sparkSession
    done = committed(spark, folder, "upto")
    if done and done[-1] >= last.toordinal():
        return
    new = daily.where(F.col("usage_date") <= F.lit(last))
    if done:
        new = new.where(F.col("usage_date") > F.lit(dt.date.fromordinal(done[-1])))
    new.write.mode("overwrite").parquet(os.path.join(folder, f"upto={last.toordinal()}"))


def compare_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The new days of one pool in order, each beside the last charged day before it."""
    days = pd.concat(list(batches)).sort_values("usage_date")
    last, before = state.get if state.exists else (None, None)
    rows = []
    for day, cost in zip(days["usage_date"], days["cost"]):
        if last is not None and day <= last:
            continue
        rows.append((*key, day, cost, before, before is not None and cost > SPIKE_RATIO * before))
        last, before = day, cost
    state.update((last, before))
    yield pd.DataFrame(rows, columns=["subscription", "pool", "usage_date", "cost", "prev_cost", "spike"])


def cost_spikes_stream(spark: SparkSession, base_dir: str, source: str | None = None, out_dir: str | None = None,
                       max_files: int | None = None, settle_days: int = 5) -> DataFrame:
    """Daily costs of all pools up to the last settled day, flagging those far above the charged day before.

    Corrections that arrive after a day has settled change the cost table but not this report.
    """
    src = source or table_path(base_dir, "cost_usage")
    out = out_dir or stream_dir(spark, "cost_spikes", src)
    daily = cost_stream_by_pool(spark, base_dir, source, os.path.join(out, "costs"), max_files)
    newest = latest_export(spark, os.path.join(out, "costs"))
    days, updates = os.path.join(out, "days"), os.path.join(out, "updates")
    if newest is None:
        return spark.createDataFrame([], SPIKES)
    publish_settled_days(daily.where(F.col("cost") >= SPIKE_MIN_COST), days, newest - dt.timedelta(days=settle_days))
    compared = (spark.readStream.schema(DAYS).parquet(os.path.join(days, "*")).groupBy("subscription", "pool")
                .applyInPandasWithState(compare_days, SPIKES, "day date, cost double", "append", GroupStateTimeout.NoTimeout))
    query = (compared.writeStream.outputMode("append").option("checkpointLocation", os.path.join(out, "checkpoint"))
             .foreachBatch(write_updates(updates)).trigger(availableNow=True).start())
    query.awaitTermination()
    batches = [os.path.join(updates, f"batch_id={b}") for b in committed(spark, updates, "batch_id")]
    return spark.read.schema(SPIKES).parquet(*batches) if batches else spark.createDataFrame([], SPIKES)
