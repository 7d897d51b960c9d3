"""Cloud cost analytics over billing exports.

A billing line is identified by (subscription, cost_type, usage_date, service,
resource_id). Exports are re-issued with corrections, so only the rows of a
line with its greatest ``exported_at`` count; exact repeats count once and
distinct rows of that export add up. The worker pool of a row is its
``worker-pool-id`` tag, ``(untagged)`` when missing or empty. Currency is
ignored (one currency is assumed).

The per-line reduction never gathers a line in one task: exact repeats are
dropped first (a hash aggregation combined map-side), the latest export per
line is a partial aggregate, and the rows of that export are kept by a
semi-join on (line, exported_at), which adaptive execution can split when one
line holds a large share of the rows. Every report then aggregates to
pool x day or pool x month, which is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import MONEY, UNTAGGED, money_sum, pool_from_tags, tag_value
from fleetlens.operators.joins import attach
from fleetlens.operators.tasks import as_date, distinct_tasks, rank_rows

LINE_KEY = ["subscription", "cost_type", "usage_date", "service", "resource_id"]
# Entries of the billing tag map, the form its text copy is parsed back with.
TAG_ENTRIES = "array<struct<key:string,value:string>>"

# Thresholds of the monthly review.
MOVER_MIN_DELTA = 1.0
NEW_POOL_MAX_FIRST = 1.0
NEW_POOL_MIN_LAST = 10.0
TABLE_MIN_TOTAL = 1.0
SPIKE_RATIO = 1.8
SPIKE_MIN_COST = 0.01


def latest_exports(cost_usage: DataFrame, keep_tags: bool = True) -> DataFrame:
    """Rows of each billing line's latest export, exact repeats once, with ``pool``.

    Rows count as copies only when their tag maps are equal too. Maps cannot
    be grouped, so the map is compared as its sorted entries in JSON text and
    rebuilt from that text with ``keep_tags``.

    The line key travels as one struct (struct equality matches NULL fields,
    so lines with a NULL key part stay together, as a grouping would). The
    newest ``exported_at`` per line is a partial aggregate; the semi-join on
    (line, exported_at) keeps its rows, and the de-duplication after it groups
    by the line struct and the other columns, so it reuses the join's
    partitioning: the billing rows are shuffled once. Adaptive execution
    splits the join for a line holding a large share of the rows when skewed
    joins may be split at the cost of a shuffle after them
    (``spark.sql.adaptive.forceOptimizeSkewedJoin``, in ``CLUSTER_SETTINGS``).
    """
    rows = (cost_usage.withColumn("_tags", F.to_json(F.array_sort(F.map_entries("tags"))))
            .withColumn("pool", pool_from_tags("tags"))
            .withColumn("_line", F.struct(*LINE_KEY)))
    rest = [c for c in cost_usage.columns if c not in LINE_KEY and c not in ("tags", "exported_at")]
    latest = rows.groupBy("_line").agg(F.max("exported_at").alias("exported_at"))
    unique = (rows.select("_line", "exported_at", "_tags", "pool", *rest)
              .join(latest, ["_line", "exported_at"], "left_semi").distinct())
    out = {c: F.col("_line")[c] for c in LINE_KEY}
    if keep_tags:
        out["tags"] = F.map_from_entries(F.from_json("_tags", TAG_ENTRIES))
    return unique.select(*[out.get(c, F.col(c)).alias(c) for c in cost_usage.columns if keep_tags or c != "tags"],
                         "pool")


def cost_rows(cost_usage: DataFrame, subscription: str | None, start, end,
              cost_type: str = "ActualCost", keep_tags: bool = False) -> DataFrame:
    """Current cost rows of one subscription (or all, for ``None``) in ``[start, end]``."""
    df = cost_usage.where((F.col("cost_type") == cost_type)
                          & F.col("usage_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    if subscription is not None:
        df = df.where(F.col("subscription") == subscription)
    return latest_exports(df, keep_tags)


def month_of(c: str | Column = "usage_date") -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")




def pool_days(rows: DataFrame) -> DataFrame:
    """Exact cost per (pool, usage_date) as DECIMAL ``amount``.

    Every pool report derives from this aggregate, and accepts either current
    cost rows or this frame itself; jobs materialise it once (pools x days
    rows) so the billing rows are reduced once however many aggregates a
    report takes from them.
    """
    if "amount" in rows.columns and "cost" not in rows.columns:
        return rows
    return rows.groupBy("pool", "usage_date").agg(F.sum(F.col("cost").cast(MONEY)).alias("amount"))


def _money(c: str = "amount") -> Column:
    return F.sum(F.col(c)).cast("double")


def daily_cost_per_subscription(rows: DataFrame) -> DataFrame:
    """Actual cost per (subscription, pool, usage_date) of current cost rows."""
    return (rows.where(F.col("cost_type") == "ActualCost")
            .groupBy("subscription", "pool", "usage_date").agg(money_sum("cost").alias("cost")))


def daily_cost_by_pool(rows: DataFrame) -> DataFrame:
    return pool_days(rows).select("pool", "usage_date", F.col("amount").cast("double").alias("cost"))


def monthly_cost_by_pool(rows: DataFrame) -> DataFrame:
    return pool_days(rows).groupBy("pool", month_of().alias("month")).agg(_money().alias("cost"))


def cost_by_dimension(cost_usage: DataFrame, subscription: str, start, end,
                      cost_type: str = "ActualCost", grain: str = "month",
                      dimension: str = "pool") -> DataFrame:
    """Cost summed by period (``day``, ``month`` or ``none``) and a dimension.

    ``dimension`` is ``pool``, ``service``, ``resource_id`` or any tag key
    (exact, case-sensitive; ``(untagged)`` when the key is absent).
    """
    tag_dimension = dimension not in ("pool", "service", "resource_id")
    rows = cost_rows(cost_usage, subscription, start, end, cost_type, keep_tags=tag_dimension)
    if dimension == "pool":
        value = F.col("pool")
    elif dimension in ("service", "resource_id"):
        value = F.col(dimension)
    else:
        value = F.coalesce(tag_value("tags", dimension), F.lit(UNTAGGED))
    if grain == "day":
        period = F.date_format("usage_date", "yyyy-MM-dd")
    elif grain == "month":
        period = month_of()
    elif grain == "none":
        period = F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return rows.groupBy(period.alias("period"), value.alias("value")).agg(money_sum("cost").alias("cost"))


def monthly_cost_totals(rows: DataFrame) -> DataFrame:
    """Total cost of all pools per month."""
    return pool_days(rows).groupBy(month_of().alias("month")).agg(_money().alias("total"))


def _month_bounds(monthly: DataFrame) -> DataFrame:
    """One row: first and last observed month; no row with fewer than two months."""
    return (monthly.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                        F.countDistinct("month").alias("_months"))
            .where(F.col("_months") >= 2).drop("_months"))


def period_cost_change(rows: DataFrame) -> DataFrame:
    """Totals of the first and last observed month, their change and percent change."""
    totals = monthly_cost_totals(rows)
    summary = (totals.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                          F.min_by("total", "month").alias("first_total"),
                          F.max_by("total", "month").alias("last_total"),
                          F.count(F.lit(1)).alias("_months"))
               .where(F.col("_months") >= 2))
    delta = F.col("last_total") - F.col("first_total")
    return summary.select("first_month", "last_month", "first_total", "last_total",
                          delta.alias("delta"),
                          F.when(F.col("first_total") > 0, delta * 100.0 / F.col("first_total"))
                          .alias("pct_change"))


def pool_first_last(rows: DataFrame) -> DataFrame:
    """Per pool: cost in the first and last observed month (0 where absent)."""
    monthly = monthly_cost_by_pool(rows)
    bounded = attach(monthly, _month_bounds(monthly))
    return (bounded.groupBy("pool")
            .agg(F.sum(F.when(F.col("month") == F.col("first_month"), F.col("cost")).otherwise(0.0))
                 .alias("first_cost"),
                 F.sum(F.when(F.col("month") == F.col("last_month"), F.col("cost")).otherwise(0.0))
                 .alias("last_cost")))


def top_cost_movers(rows: DataFrame, n: int = 25) -> DataFrame:
    """Pools whose cost grew most from the first to the last month (delta >= 1)."""
    movers = (pool_first_last(rows)
              .withColumn("delta", F.col("last_cost") - F.col("first_cost"))
              .where(F.col("delta") >= MOVER_MIN_DELTA))
    order = [F.col("delta").desc(), F.col("pool").asc()]
    top = movers.orderBy(*order).limit(n)
    return rank_rows(top, order).select("rank", "pool", "first_cost", "last_cost", "delta")


def new_pools(rows: DataFrame) -> DataFrame:
    """Pools costing under 1 in the first month and over 10 in the last."""
    return (pool_first_last(rows)
            .where((F.col("first_cost") < NEW_POOL_MAX_FIRST) & (F.col("last_cost") > NEW_POOL_MIN_LAST))
            .withColumn("increase", F.col("last_cost") - F.col("first_cost"))
            .orderBy(F.col("increase").desc(), F.col("pool").asc()))


def _top_pools(rows: DataFrame, n: int, min_total: float | None) -> DataFrame:
    totals = pool_days(rows).groupBy("pool").agg(_money().alias("total"))
    if min_total is not None:
        totals = totals.where(F.col("total") >= min_total)
    order = [F.col("total").desc(), F.col("pool").asc()]
    return rank_rows(totals.orderBy(*order).limit(n), order)


def monthly_cost_table(rows: DataFrame, n: int = 25) -> DataFrame:
    """Zero-filled pool x month costs of the ``n`` costliest pools (total >= 1)."""
    monthly = monthly_cost_by_pool(rows)
    months = monthly.agg(F.array_sort(F.collect_set("month")).alias("months"))
    top = _top_pools(rows, n, TABLE_MIN_TOTAL)
    grid = attach(top, months).select("rank", "pool", "total", F.explode("months").alias("month"))
    return (grid.join(monthly, ["pool", "month"], "left")
            .select("rank", "pool", "month", F.coalesce("cost", F.lit(0.0)).alias("cost"), "total"))


def month_over_month(rows: DataFrame) -> DataFrame:
    """Change per pool between each pair of consecutive observed months."""
    monthly = monthly_cost_by_pool(rows)
    pairs = monthly.agg(F.array_sort(F.collect_set("month")).alias("m")).select(
        F.expr("filter(transform(m, (x, i) -> named_struct('month', x, 'prev_month', get(m, i - 1))), "
               "p -> p.prev_month IS NOT NULL)").alias("pairs")).where(F.size("pairs") > 0)
    pools = monthly.select("pool").distinct()
    grid = attach(pools, pairs).select("pool", F.inline("pairs"))
    cur = monthly.select("pool", "month", F.col("cost").alias("_cur"))
    prev = monthly.select("pool", F.col("month").alias("prev_month"), F.col("cost").alias("_prev"))
    out = (grid.join(cur, ["pool", "month"], "left").join(prev, ["pool", "prev_month"], "left")
           .select("pool", "month", "prev_month",
                   F.coalesce("_prev", F.lit(0.0)).alias("prev_cost"),
                   F.coalesce("_cur", F.lit(0.0)).alias("cost")))
    delta = F.col("cost") - F.col("prev_cost")
    return out.select("pool", "month", "prev_month", "prev_cost", "cost", delta.alias("delta"),
                      F.when(F.col("prev_cost") > 0, delta * 100.0 / F.col("prev_cost")).alias("pct_change"))


def daily_cost_spikes(rows: DataFrame, n: int = 25) -> DataFrame:
    """Daily series of the ``n`` costliest pools, flagging days above 1.8x the previous charged day.

    Days under 0.01 are removed first, so "previous" is the latest earlier day
    with a real charge; a pool's first day is never a spike.
    """
    daily = daily_cost_by_pool(rows)
    top = _top_pools(rows, n, TABLE_MIN_TOTAL).select("pool")
    kept = daily.join(F.broadcast(top), "pool", "left_semi").where(F.col("cost") >= SPIKE_MIN_COST)
    prev = F.lag("cost").over(Window.partitionBy("pool").orderBy("usage_date"))
    return (kept.withColumn("prev_cost", prev)
            .select("pool", "usage_date", F.date_format("usage_date", "E").alias("weekday"), "cost",
                    "prev_cost",
                    F.coalesce(F.col("cost") > F.col("prev_cost") * SPIKE_RATIO, F.lit(False)).alias("spike")))


def weekly_cost_average(rows: DataFrame, n: int = 25) -> DataFrame:
    """Monday-based weekly total and daily average of the two costliest pools combined.

    The daily divisor counts dates seen in any pool that week. Fewer than two
    pools after the top-``n`` cut gives no rows.
    """
    daily = pool_days(rows)
    chosen = (_top_pools(rows, min(n, 2), None)
              .agg(F.collect_list("pool").alias("_chosen"), F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") == 2))
    week = F.date_trunc("week", F.col("usage_date")).cast("date")
    return (attach(daily, chosen)
            .groupBy(week.alias("week"))
            .agg(F.sum(F.when(F.array_contains("_chosen", F.col("pool")), F.col("amount"))
                       .otherwise(F.lit(0).cast(MONEY))).cast("double").alias("weekly_total"),
                 F.countDistinct("usage_date").alias("days"))
            .withColumn("daily_average", F.col("weekly_total") / F.col("days")))


def cost_map(rows: DataFrame, granularity: str = "month") -> DataFrame:
    """One row per pool: a map from period to summed cost (absent periods are absent)."""
    if granularity == "month":
        period = month_of()
    elif granularity == "day":
        period = F.date_format("usage_date", "yyyy-MM-dd")
    else:
        raise ValueError(f"unknown granularity {granularity!r}")
    per = pool_days(rows).groupBy("pool", period.alias("period")).agg(_money().alias("cost"))
    return per.groupBy("pool").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("period", "cost")))).alias("costs"))


def merge_cost_exports(cost_usage: DataFrame) -> DataFrame:
    """Current cost table: one row per billing line from its latest export.

    Exact copies count once; distinct rows of the latest export add. The
    result is the same whatever order batches were merged in, and merging a
    batch again changes nothing.
    """
    return line_totals(latest_exports(cost_usage))


def line_totals(latest: DataFrame) -> DataFrame:
    """One row per billing line from rows that hold only its latest export."""
    return (latest.groupBy(*LINE_KEY)
            .agg(F.min("pool").alias("pool"), money_sum("cost").alias("cost"),
                 F.min("currency").alias("currency"), F.max("exported_at").alias("exported_at")))


def pool_cost_per_task(cost_usage: DataFrame, tasks: DataFrame) -> DataFrame:
    """Daily billed cost of each pool divided by the tasks it ran that day."""
    cost = (latest_exports(cost_usage.where(F.col("cost_type") == "ActualCost"), keep_tags=False)
            .groupBy("pool", F.col("usage_date").alias("day")).agg(money_sum("cost").alias("cost")))
    counts = (distinct_tasks(tasks, "task_id", "task_queue_id", "submission_date").groupBy(F.col("task_queue_id").alias("pool"),
                                            F.col("submission_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("tasks")))
    joined = cost.join(counts, ["pool", "day"], "full")
    return joined.select("pool", "day", F.coalesce("cost", F.lit(0.0)).alias("cost"),
                         F.coalesce("tasks", F.lit(0)).alias("tasks"),
                         F.when(F.coalesce("tasks", F.lit(0)) > 0,
                                F.coalesce("cost", F.lit(0.0)) / F.col("tasks")).alias("cost_per_task"))


def pool_cost_forecast(rows: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast each pool's daily cost for the next ``horizon_days`` days.

    Model per pool: a least-squares linear trend over the zero-filled daily
    history (from the pool's first charged day to the last day of the data),
    plus the pool's mean residual per weekday. Everything is an aggregate per
    pool, so the work is spread over pools and each pool's state is a handful
    of sums. Forecasts are floored at 0.
    """
    daily = daily_cost_by_pool(rows)
    last_day = daily.agg(F.max("usage_date").alias("last_day"))
    first = daily.groupBy("pool").agg(F.min("usage_date").alias("first_day"))
    grid = attach(first, last_day).select(
        "pool", "first_day", "last_day",
        F.explode(F.sequence("first_day", "last_day")).alias("usage_date"))
    series = (grid.join(daily, ["pool", "usage_date"], "left")
              .select("pool", "first_day", "last_day", "usage_date",
                      F.coalesce("cost", F.lit(0.0)).alias("y"),
                      F.datediff("usage_date", "first_day").cast("double").alias("t")))
    fit = (series.groupBy("pool", "first_day", "last_day")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
                F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty")))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    fit = fit.withColumn("slope", F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
                         .otherwise(0.0))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    resid = (series.join(fit.select("pool", "slope", "intercept"), "pool")
             .withColumn("wd", F.dayofweek("usage_date"))
             .groupBy("pool", "wd")
             .agg(F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("season")))
    future = fit.select("pool", "first_day", "last_day", "slope", "intercept", "n",
                        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
                        .alias("forecast_date"))
    out = (future.withColumn("wd", F.dayofweek("forecast_date"))
           .join(resid, ["pool", "wd"], "left")
           .withColumn("t", F.datediff("forecast_date", "first_day").cast("double")))
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("season", F.lit(0.0))
    return out.select("pool", "forecast_date", F.date_format("forecast_date", "E").alias("weekday"),
                      F.greatest(value, F.lit(0.0)).alias("forecast_cost"),
                      F.col("slope").alias("trend_per_day"), F.col("n").alias("history_days"))


def pool_cost_forecast_accuracy(rows: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Held-out accuracy of ``pool_cost_forecast`` per pool.

    The model is fitted on the days up to ``holdout_days`` before the last day
    of the data, forecasts the days after its last fitted day, and each
    forecast day that the data covers is compared with the billed cost of that
    day (0 when nothing was billed). Pools first billed after the cut have no
    forecast and are not listed. ``mae`` is the mean absolute error per day,
    ``bias`` the mean of forecast minus actual.
    """
    daily = pool_days(rows)
    last = daily.agg(F.max("usage_date").alias("_last"))
    train = attach(daily, last).where(F.col("usage_date") <= F.date_sub("_last", holdout_days)).drop("_last")
    forecast = attach(pool_cost_forecast(train, holdout_days), last).where(F.col("forecast_date") <= F.col("_last"))
    actual = daily.select("pool", F.col("usage_date").alias("forecast_date"), F.col("amount").cast("double").alias("a"))
    pairs = (forecast.join(actual, ["pool", "forecast_date"], "left")
             .select("pool", "forecast_cost", F.coalesce("a", F.lit(0.0)).alias("actual_cost")))
    err = F.col("forecast_cost") - F.col("actual_cost")
    return (pairs.groupBy("pool")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("actual_cost").alias("actual_cost"),
                 F.sum("forecast_cost").alias("forecast_cost"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias")))
