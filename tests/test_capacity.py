"""Hourly pool load against a count of every run at every instant that matters."""

import datetime as dt
import os
from collections import defaultdict

from fleetlens.plans import task_reports

HOUR = dt.timedelta(hours=1)


def test_hourly_load_matches_a_plain_count(spark, data_root):
    base = os.path.join(data_root, "odd")
    as_of = dt.datetime(2026, 2, 20, 12, 30)
    pools = {r.task_id: r.task_queue_id for r in spark.read.parquet(f"{base}/ci_tasks.parquet").collect()}
    got = {(r.pool, r.hour): (r.peak_running, r.peak_waiting, round(r.running_seconds * 1e6)) for r in
           task_reports.pool_hourly_load(spark, base, as_of.isoformat()).collect()}
    runs = {(r.task_id, r.run_id): r for r in spark.read.parquet(f"{base}/task_runs.parquet").collect()}
    touching = defaultdict(lambda: ([], []))
    for (task, _), r in runs.items():
        spans = [(1, r.scheduled, r.started or r.resolved or as_of), (0, r.started, r.resolved or as_of)]
        for kind, start, end in spans:
            end = min(end, as_of)
            if task not in pools or start is None or start >= end:
                continue
            hour = start.replace(minute=0, second=0, microsecond=0)
            while hour < end:
                touching[pools[task], hour][kind].append((max(start, hour), min(end, hour + HOUR)))
                hour += HOUR
    want = {key: (*(max((sum(a <= t < b for a, b in spans) for t, _ in spans), default=0) for spans in kinds),
                  sum((b - a) // dt.timedelta(microseconds=1) for a, b in kinds[0])) for key, kinds in touching.items()}
    assert got == want and len(got) > 100
