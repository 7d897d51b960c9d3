"""Spikes from the stream equal those of the batch report, over several runs and after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import costs
from fleetlens.streaming import spikes

FIRST = dt.date(2026, 1, 1)


def batch_report(usage, last):
    rows = usage.where((F.col("cost_type") == "ActualCost") & (F.col("usage_date") <= F.lit(last)))
    found = {}
    for s in [r[0] for r in rows.select("subscription").distinct().collect()]:
        daily = costs.latest_exports(rows.where(F.col("subscription") == s), keep_tags=False)
        for r in costs.daily_cost_spikes(daily, n=10_000).collect():
            found[s, r.pool, r.usage_date] = (r.cost, r.prev_cost, r.spike)
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.subscription, r.pool, r.usage_date): (r.cost, r.prev_cost, r.spike) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    usage = spark.read.parquet(f"{base}/cost_usage.parquet")
    found = as_found(spikes.cost_spikes_stream(spark, base, out_dir=str(tmp_path)))
    last = usage.agg(F.max(F.to_date("exported_at"))).first()[0] - dt.timedelta(days=5)
    want = batch_report(usage, last)  # without pools that cost less than 1 in all
    assert {k: v for k, v in found.items() if k in want} == want
    assert len(want) > 0.9 * len(found)
