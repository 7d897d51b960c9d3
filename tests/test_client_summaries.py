"""Distinct clients of a date range from daily summaries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.client_summaries import summarise_days
from fleetlens.plans import telemetry_reports as jobs


def _found(df):
    return {(r.os, r.os_version): r.clients for r in df.collect()}


def _close(found, exact):
    assert found.keys() == exact.keys() and len(exact) > 0
    for key, clients in exact.items():
        assert abs(found[key] - clients) <= (0.05 * clients if clients >= 100 else 5), (key, found[key], clients)


@pytest.mark.parametrize("folder,start,end", [("sf0.1", "2026-03-01", "2026-03-31"), ("sf0.1", "2026-01-05", "2026-01-05"),
                                              ("odd", "2026-01-01", "2026-03-31"), ("sf0.01", "2027-01-01", "2027-02-01")])
def test_ranges_match_exact_counts(spark, data_root, tmp_path, folder, start, end):
    base = os.path.join(data_root, folder)
    exact = (spark.read.parquet(f"{base}/client_days.parquet").where(F.col("submission_date").between(start, end))
             .groupBy("os", "os_version").agg(F.countDistinct("client_id").alias("clients")))
    found = _found(jobs.range_clients(spark, base, start, end, str(tmp_path)))
    if exact.isEmpty():
        assert found == {}
    else:
        _close(found, _found(exact))


def test_loading_order_and_repeats_change_nothing(spark, tmp_path):
    """Made-up clients: each is seen on several days, and some rows twice."""
    day = lambda k: F.date_add(F.lit(dt.date(2026, 1, 1)), k)
    rows = spark.range(120_000).select(F.concat(F.lit("c"), F.col("id") % 30_000).alias("client_id"),
                                       day((F.col("id") / 40_000).cast("int")).alias("submission_date"),
                                       F.lit("Linux").alias("os"), F.lit(None).cast("string").alias("os_version"))
    days = [rows.where(F.col("submission_date") == day(F.lit(k))) for k in range(3)]
    loads = {"once": [rows], "by day": [days[2], days[0], days[1]],
             "again": [rows, days[1].unionByName(days[1]).repartition(7, F.rand(1)), days[0].repartition(5, F.rand(2))]}
    found = set()
    for name, parts in loads.items():
        for part in parts:
            jobs.store_client_summaries(spark, part, str(tmp_path / name))
        found.add(tuple(_found(jobs.stored_range_clients(spark, str(tmp_path / name), "2026-01-01", "2026-01-03")).items()))
    assert len(found) == 1
    _close(dict(found.pop()), {("Linux", None): 30_000})


def test_a_new_load_replaces_a_day(spark, tmp_path):
    schema = "client_id string, submission_date date, os string, os_version string"
    one, two = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = spark.createDataFrame([("a", one, "Darwin", "1"), ("b", one, "Linux", "2"), ("a", two, "Darwin", "1")], schema)
    jobs.store_client_summaries(spark, first, str(tmp_path))
    jobs.store_client_summaries(spark, spark.createDataFrame([("c", one, "Darwin", "1")], schema), str(tmp_path))
    assert _found(jobs.stored_range_clients(spark, str(tmp_path), "2026-01-01", "2026-01-02")) == {("Darwin", "1"): 2}
    assert summarise_days(first.limit(0)).count() == 0
