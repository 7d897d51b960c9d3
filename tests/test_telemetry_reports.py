"""Telemetry reports agree with their SQL statements on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import telemetry
from fleetlens.plans import telemetry_reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.linux_distribution_users, jobs.LINUX_DISTRIBUTION_USERS_SQL),
    (jobs.distribution_users, jobs.DISTRIBUTION_USERS_SQL),
    (jobs.eol_os_users, jobs.EOL_OS_USERS_SQL),
    (jobs.eol_os_users_on_release, jobs.EOL_OS_USERS_ON_RELEASE_SQL),
    (jobs.windows_version_distribution, jobs.WINDOWS_VERSION_DISTRIBUTION_SQL),
    (jobs.windows_build_totals, jobs.WINDOWS_BUILD_TOTALS_SQL),
    (jobs.macos_version_dau, jobs.MACOS_VERSION_DAU_SQL),
    (jobs.macos_arch_clients, jobs.MACOS_ARCH_CLIENTS_SQL),
    (jobs.architecture_share, jobs.ARCHITECTURE_SHARE_SQL),
    (jobs.windows_active_users, jobs.WINDOWS_ACTIVE_USERS_SQL),
    (jobs.patch_adoption, jobs.PATCH_ADOPTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), base, sql)


def test_approx_daily_clients_within_error(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    approx = jobs.approx_daily_clients(spark, base)
    exact = (spark.read.parquet(os.path.join(base, "client_days.parquet"))
             .groupBy("submission_date", "os").agg(F.countDistinct("client_id").alias("exact")))
    rows = approx.join(exact, ["submission_date", "os"], "full").collect()
    assert rows
    for r in rows:
        assert r["clients"] is not None and r["exact"] is not None
        if r["exact"] >= 100:
            assert abs(r["clients"] - r["exact"]) <= 0.05 * r["exact"]
        else:
            assert abs(r["clients"] - r["exact"]) <= 5


def test_range_join_finds_every_range_of_a_point(spark):
    points = spark.createDataFrame([(1, 5), (2, 9599), (3, 9600), (4, 26201), (5, 99999), (6, -1), (7, None)],
                                   "id int, build int")
    ranges = spark.createDataFrame([(0, 9599, "a"), (9600, 10239, "b"), (26201, None, "c"), (5, 5, "d"),
                                    (None, 9, "no start"), (20, 10, "backwards")], "lo int, hi int, name string")
    for width in (1, 100, 1_000_000):
        found = telemetry.range_join(points, "build", ranges, "lo", "hi", bucket_width=width)
        assert sorted((r["id"], r["name"]) for r in found.collect()) == [
            (1, "a"), (1, "d"), (2, "a"), (3, "b"), (4, "c"), (5, "c")]
        assert found.columns == ["id", "build", "lo", "hi", "name"]
    assert telemetry.range_join(points, "build", ranges.limit(0), "lo", "hi").isEmpty()


def test_windows_active_users_matches_brute_force(spark):
    """Repeats, a NULL version, gaps over 28 days, days outside the range and other OSes."""
    import datetime as dt
    import random

    day0 = dt.date(2026, 3, 1)
    rng = random.Random(7)
    rows = []
    for client in range(40):
        for _ in range(rng.randint(0, 12)):
            d = day0 + dt.timedelta(days=rng.randint(-60, 45))
            version = rng.choice(["10.0", "6.1", None])
            os_name = rng.choice(["Windows_NT", "Windows_NT", "Linux"])
            rows.append((f"c{client}", d, os_name, version))
            if rng.random() < 0.2:
                rows.append((f"c{client}", d, os_name, version))
    frame = spark.createDataFrame(rows, "client_id string, submission_date date, os string, os_version string")
    start, end = day0, day0 + dt.timedelta(days=30)
    got = {(r["day"], r["os_version"]): (r["dau"], r["mau"])
           for r in telemetry.windows_active_users(frame, start, end).collect()}

    seen = {(c, d, v) for c, d, o, v in rows if o == "Windows_NT"}
    want = {}
    for k in range((end - start).days + 1):
        day = start + dt.timedelta(days=k)
        for v in {"10.0", "6.1", None}:
            dau = len({c for c, d, vv in seen if vv == v and d == day})
            mau = len({c for c, d, vv in seen if vv == v and day - dt.timedelta(days=27) <= d <= day})
            if dau or mau:
                want[(day, v)] = (dau, mau)
    assert got == want
