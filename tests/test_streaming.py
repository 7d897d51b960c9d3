"""Streaming reports equal their batch counterparts, also across restarts and reordered input."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from fleetlens.operators import costs
from fleetlens.plans import cost_table
from fleetlens.streaming import costs as cost_stream


def _split(src: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files; returns their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    folder = tempfile.mkdtemp(prefix="stream-src-")
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_cost_stream_matches_batch_in_any_order(spark, data_root):
    base = os.path.join(data_root, "odd")
    parts = _split(os.path.join(base, "cost_usage.parquet"), 4, reverse=True)
    got = cost_stream.cost_stream_by_pool(spark, base, source=os.path.dirname(parts[0]),
                                          out_dir=tempfile.mkdtemp(), max_files=1)
    raw = spark.read.parquet(os.path.join(base, "cost_usage.parquet"))
    want = cost_stream.daily_cost_per_subscription(costs.latest_exports(raw))
    cols = ["subscription", "pool", "usage_date", "cost"]
    assert _rows(got, cols) == _rows(want, cols)


def test_cost_table_reapply_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(base, "cost_usage.parquet"))
    table = os.path.join(tempfile.mkdtemp(), "costs")
    late = raw.where(F.col("exported_at") >= "2026-02-15")
    early = raw.where(F.col("exported_at") < "2026-02-15")
    cost_table.apply_batch(spark, late, table, "1")
    cost_table.apply_batch(spark, early, table, "2")
    cost_table.apply_batch(spark, late, table, "3")
    got = cost_table.current_costs(spark, table)
    want = costs.merge_cost_exports(raw)
    cols = ["subscription", "cost_type", "usage_date", "service", "resource_id", "pool", "cost"]
    assert _rows(got, cols) == _rows(want, cols)
