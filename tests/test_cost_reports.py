"""Cost reports agree with their SQL statements on the test tables."""

import os

import pytest

from fleetlens.plans import cost_reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.daily_cost_by_pool, jobs.DAILY_COST_BY_POOL_SQL),
    (jobs.project_cost_share, jobs.PROJECT_COST_SHARE_SQL),
    (jobs.monthly_cost_by_pool, jobs.MONTHLY_COST_BY_POOL_SQL),
    (jobs.cost_by_dimension, jobs.COST_BY_DIMENSION_SQL),
    (jobs.monthly_cost_totals, jobs.MONTHLY_COST_TOTALS_SQL),
    (jobs.period_cost_change, jobs.PERIOD_COST_CHANGE_SQL),
    (jobs.top_cost_movers, jobs.TOP_COST_MOVERS_SQL),
    (jobs.new_pools, jobs.NEW_POOLS_SQL),
    (jobs.monthly_cost_table, jobs.MONTHLY_COST_TABLE_SQL),
    (jobs.month_over_month, jobs.MONTH_OVER_MONTH_SQL),
    (jobs.daily_cost_spikes, jobs.DAILY_COST_SPIKES_SQL),
    (jobs.weekly_cost_average, jobs.WEEKLY_COST_AVERAGE_SQL),
    (jobs.merge_cost_exports, jobs.MERGE_COST_EXPORTS_SQL),
    (jobs.pool_cost_per_task, jobs.POOL_COST_PER_TASK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), base, sql)


def _forecast_by_hand(series, horizon):
    """The forecast model written out per pool: least squares on the zero-filled
    history, mean residual per weekday, floored at 0."""
    import datetime as dt

    last = max(d for days in series.values() for d in days)
    out = {}
    for pool, days in series.items():
        first = min(days)
        ts = list(range((last - first).days + 1))
        ys = [days.get(first + dt.timedelta(days=t), 0.0) for t in ts]
        n, st, sy = len(ts), sum(ts), sum(ys)
        stt, sty = sum(t * t for t in ts), sum(t * y for t, y in zip(ts, ys))
        denom = n * stt - st * st
        slope = (n * sty - st * sy) / denom if denom else 0.0
        intercept = (sy - slope * st) / n
        resid = {}
        for t, y in zip(ts, ys):
            resid.setdefault((first + dt.timedelta(days=t)).weekday(), []).append(y - intercept - slope * t)
        for k in range(1, horizon + 1):
            day = last + dt.timedelta(days=k)
            t = (day - first).days
            season = sum(resid[day.weekday()]) / len(resid[day.weekday()]) if day.weekday() in resid else 0.0
            out[(pool, day)] = (max(intercept + slope * t + season, 0.0), slope, n)
    return out


def test_pool_cost_forecast_matches_model_by_hand(spark):
    import datetime as dt
    from decimal import Decimal

    from fleetlens.operators import costs

    day0 = dt.date(2026, 2, 1)
    series = {
        "rising": {day0 + dt.timedelta(days=k): 10.0 + 0.5 * k + (3.0 if k % 7 == 2 else 0.0)
                   for k in range(40) if k not in (11, 12)},
        "single": {day0 + dt.timedelta(days=39): 5.0},
        "falling": {day0 + dt.timedelta(days=k): max(30.0 - 2.0 * k, 0.25) for k in range(20)},
    }
    rows = [(pool, d, Decimal(str(v))) for pool, days in series.items() for d, v in days.items()]
    frame = spark.createDataFrame(rows, "pool string, usage_date date, amount decimal(38,12)")
    got = {(r["pool"], r["forecast_date"]): (r["forecast_cost"], r["trend_per_day"], r["history_days"], r["weekday"])
           for r in costs.pool_cost_forecast(frame, horizon_days=14).collect()}
    want = _forecast_by_hand(series, 14)
    assert set(got) == set(want)
    for key, (cost, slope, n) in want.items():
        g = got[key]
        assert g[0] == pytest.approx(cost, abs=1e-6) and g[1] == pytest.approx(slope, abs=1e-9) and g[2] == n
        assert g[3] == key[1].strftime("%a")


def test_pool_cost_forecast_accuracy_against_model_by_hand(spark):
    import datetime as dt
    from decimal import Decimal

    from fleetlens.operators import costs

    day0 = dt.date(2026, 1, 5)
    series = {
        "flat": {day0 + dt.timedelta(days=k): 10.0 for k in range(56)},
        "rising": {day0 + dt.timedelta(days=k): 2.0 + 0.25 * k for k in range(56)},
        "weekly": {day0 + dt.timedelta(days=k): 5.0 + (4.0 if k % 7 in (5, 6) else 0.0) + 0.1 * k
                   for k in range(56) if k != 50},
        "late": {day0 + dt.timedelta(days=k): 1.0 for k in range(50, 56)},
    }
    rows = [(pool, d, Decimal(str(v))) for pool, days in series.items() for d, v in days.items()]
    frame = spark.createDataFrame(rows, "pool string, usage_date date, amount decimal(38,12)")
    got = {r["pool"]: r for r in costs.pool_cost_forecast_accuracy(frame, holdout_days=14).collect()}

    last = day0 + dt.timedelta(days=55)
    cut = last - dt.timedelta(days=14)
    train = {p: {d: v for d, v in days.items() if d <= cut} for p, days in series.items()}
    train = {p: days for p, days in train.items() if days}
    forecast = _forecast_by_hand(train, 14)
    assert set(got) == set(train) == {"flat", "rising", "weekly"}
    for pool in train:
        pairs = [(f, series[pool].get(day, 0.0)) for (p, day), (f, _, _) in forecast.items() if p == pool and day <= last]
        row = got[pool]
        assert row["days"] == len(pairs) == 14
        assert row["actual_cost"] == pytest.approx(sum(a for _, a in pairs))
        assert row["forecast_cost"] == pytest.approx(sum(f for f, _ in pairs))
        assert row["mae"] == pytest.approx(sum(abs(f - a) for f, a in pairs) / len(pairs), abs=1e-9)
        assert row["bias"] == pytest.approx(sum(f - a for f, a in pairs) / len(pairs), abs=1e-9)
    assert got["flat"]["mae"] == pytest.approx(0.0, abs=1e-9) and got["rising"]["mae"] == pytest.approx(0.0, abs=1e-9)


def test_hot_billing_line_is_split_and_exact(spark):
    """A billing line with 90 % of the rows: the latest-export join is split by adaptive
    execution under the cluster skew settings, and the totals equal a window-based count."""
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fleetlens.operators import costs

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
                "spark.sql.shuffle.partitions": "16"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.col("id") % 10 != 0
        # Made-up billing rows: one resource on one day holds 90 % of them, in two exports.
        df = spark.range(400_000).select(
            F.lit("sub").alias("subscription"), F.lit("ActualCost").alias("cost_type"),
            F.when(hot, F.lit(dt.date(2026, 1, 1)))
             .otherwise(F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 50).cast("int"))).alias("usage_date"),
            F.lit("compute").alias("service"),
            F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("r"), (F.col("id") % 997).cast("string")))
             .alias("resource_id"),
            F.create_map(F.lit("worker-pool-id"), F.lit("p")).alias("tags"),
            (F.col("id") % 1000 / 7.0).alias("cost"), F.lit("USD").alias("currency"),
            F.when(F.col("id") % 3 == 0, F.lit(dt.datetime(2026, 2, 1))).otherwise(F.lit(dt.datetime(2026, 2, 2)))
             .cast("timestamp").alias("exported_at"))
        out = costs.pool_days(costs.latest_exports(df, keep_tags=False))
        got = {(r["pool"], r["usage_date"]): r["amount"] for r in out.collect()}
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
        line = Window.partitionBy(*costs.LINE_KEY)
        ref = (df.withColumn("_m", F.max("exported_at").over(line)).where(F.col("exported_at") == F.col("_m"))
               .select(*costs.LINE_KEY, "cost", "currency", "exported_at",
                       F.col("tags")["worker-pool-id"].alias("pool")).distinct()
               .groupBy("pool", "usage_date").agg(F.sum(F.col("cost").cast("decimal(38,12)")).alias("amount")))
        assert got == {(r["pool"], r["usage_date"]): r["amount"] for r in ref.collect()}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
