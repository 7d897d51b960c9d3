"""Runnable cost reports: ``job(spark, base_dir, **params) -> DataFrame``.

Defaults cover the first quarter of 2026 for the largest subscription of the
billing export. The ``*_SQL`` constants state the same results in DuckDB SQL
for the default parameters; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cost_levels, cost_shares
from fleetlens.operators import costs as ops
from fleetlens.session import work_dir
from fleetlens.sources.tables import load

SUBSCRIPTION = "5d1f0c2e-7a41-4e0b-9c55-0a17e3b7c001"
START = "2026-01-01"
END = "2026-03-31"


def _rows(spark: SparkSession, base_dir: str, subscription: str | None, start, end,
          cost_type: str = "ActualCost") -> DataFrame:
    """Exact cost per pool and day of the current billing rows, materialised once.

    The checkpoint goes to the session's shared checkpoint folder; it holds
    pools x days rows and cuts the lineage back to the billing export.
    """
    work_dir(spark)
    rows = ops.cost_rows(load(spark, base_dir, "cost_usage"), subscription, start, end, cost_type)
    return ops.pool_days(rows).checkpoint()


def daily_cost_by_pool(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                       start: str = START, end: str = END) -> DataFrame:
    """Actual cost per pool and day of one subscription."""
    return ops.daily_cost_by_pool(_rows(spark, base_dir, subscription, start, end))


def daily_cost_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual cost per subscription, pool and day over the whole export."""
    rows = load(spark, base_dir, "cost_usage").where("cost_type = 'ActualCost'")
    return ops.daily_cost_per_subscription(ops.latest_exports(rows, keep_tags=False))


def project_cost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pool's daily bill shared among the projects by the running time of their runs."""
    rows = ops.latest_exports(load(spark, base_dir, "cost_usage").where("cost_type = 'ActualCost'"), keep_tags=False)
    usage = cost_shares.running_time(load(spark, base_dir, "task_runs"), load(spark, base_dir, "ci_tasks"))
    return cost_shares.project_cost_share(ops.daily_cost_by_pool(rows), usage)


def pool_cost_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting levels in each pool's daily cost, to show when it shifted for good."""
    return cost_levels.pool_cost_levels(daily_cost_by_subscription(spark, base_dir))


def monthly_cost_by_pool(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                         start: str = START, end: str = END) -> DataFrame:
    """Actual cost per pool and calendar month of one subscription."""
    return ops.monthly_cost_by_pool(_rows(spark, base_dir, subscription, start, end))


def cost_by_dimension(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                      start: str = START, end: str = END, cost_type: str = "AmortizedCost",
                      grain: str = "day", dimension: str = "service") -> DataFrame:
    """Cost of one subscription by a chosen dimension and time grain."""
    return ops.cost_by_dimension(load(spark, base_dir, "cost_usage"), subscription, start, end,
                                 cost_type, grain, dimension)


def monthly_cost_totals(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                        start: str = START, end: str = END) -> DataFrame:
    """Total cost of all pools per month."""
    return ops.monthly_cost_totals(_rows(spark, base_dir, subscription, start, end))


def period_cost_change(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                       start: str = START, end: str = END) -> DataFrame:
    """Change of the total between the first and last observed month."""
    return ops.period_cost_change(_rows(spark, base_dir, subscription, start, end))


def top_cost_movers(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                    start: str = START, end: str = END, n: int = 25) -> DataFrame:
    """Pools whose cost grew most between the first and last month."""
    return ops.top_cost_movers(_rows(spark, base_dir, subscription, start, end), n)


def new_pools(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
              start: str = START, end: str = END) -> DataFrame:
    """Pools that were almost free in the first month and cost over 10 in the last."""
    return ops.new_pools(_rows(spark, base_dir, subscription, start, end))


def monthly_cost_table(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                       start: str = START, end: str = END, n: int = 25) -> DataFrame:
    """Zero-filled pool x month table of the costliest pools."""
    return ops.monthly_cost_table(_rows(spark, base_dir, subscription, start, end), n)


def month_over_month(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                     start: str = START, end: str = END) -> DataFrame:
    """Per pool, the change between consecutive observed months."""
    return ops.month_over_month(_rows(spark, base_dir, subscription, start, end))


def daily_cost_spikes(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                      start: str = START, end: str = END, n: int = 25) -> DataFrame:
    """Daily series of the costliest pools with spike flags."""
    return ops.daily_cost_spikes(_rows(spark, base_dir, subscription, start, end), n)


def weekly_cost_average(spark: SparkSession, base_dir: str, subscription: str = SUBSCRIPTION,
                        start: str = START, end: str = END, n: int = 25) -> DataFrame:
    """Weekly total and daily average of the two costliest pools."""
    return ops.weekly_cost_average(_rows(spark, base_dir, subscription, start, end), n)


def merge_cost_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cost table: the latest export of every billing line."""
    return ops.merge_cost_exports(load(spark, base_dir, "cost_usage"))


def pool_cost_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily billed cost of each pool per task it ran."""
    return ops.pool_cost_per_task(load(spark, base_dir, "cost_usage"), load(spark, base_dir, "ci_tasks"))


def pool_cost_forecast_accuracy(spark: SparkSession, base_dir: str, holdout_days: int = 14) -> DataFrame:
    """Per pool, the error of the daily cost forecast over the last ``holdout_days`` days of the
    billing export, with the model fitted on the days before them (all subscriptions)."""
    rows = ops.latest_exports(load(spark, base_dir, "cost_usage").where("cost_type = 'ActualCost'"), keep_tags=False)
    work_dir(spark)
    return ops.pool_cost_forecast_accuracy(ops.pool_days(rows).checkpoint(), holdout_days)


def pool_cost_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast of each pool's daily actual cost (all subscriptions) for the next two weeks."""
    rows = ops.latest_exports(load(spark, base_dir, "cost_usage").where("cost_type = 'ActualCost'"), keep_tags=False)
    work_dir(spark)
    return ops.pool_cost_forecast(ops.pool_days(rows).checkpoint(), horizon_days)


def _money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,12))) AS DOUBLE)"


def _rows_sql(cost_type: str = "ActualCost", subscription: str | None = SUBSCRIPTION,
              start: str = START, end: str = END) -> str:
    sub = f"AND subscription = '{subscription}'" if subscription else ""
    dates = f"AND usage_date BETWEEN DATE '{start}' AND DATE '{end}'" if start else ""
    return f"""
WITH f AS (SELECT * FROM cost_usage WHERE cost_type = '{cost_type}' {sub} {dates}),
l AS (SELECT DISTINCT * FROM f
      QUALIFY exported_at = max(exported_at) OVER (PARTITION BY subscription, cost_type, usage_date, service, resource_id)),
rows AS (SELECT *, coalesce(nullif(tags['worker-pool-id'], ''), '(untagged)') AS pool FROM l)
"""


_ROWS = _rows_sql()
_MONTHLY = _ROWS + f""",
monthly AS (SELECT pool, strftime(usage_date, '%Y-%m') AS month, {_money('cost')} AS cost FROM rows GROUP BY ALL),
bounds AS (SELECT min(month) AS first_month, max(month) AS last_month FROM monthly
           HAVING count(DISTINCT month) >= 2),
fl AS (SELECT pool,
         sum(CASE WHEN month = first_month THEN cost ELSE 0 END) AS first_cost,
         sum(CASE WHEN month = last_month THEN cost ELSE 0 END) AS last_cost
       FROM monthly, bounds GROUP BY pool)
"""

DAILY_COST_BY_POOL_SQL = _ROWS + f"SELECT pool, usage_date, {_money('cost')} AS cost FROM rows GROUP BY ALL"

MONTHLY_COST_BY_POOL_SQL = _MONTHLY + "SELECT pool, month, cost FROM monthly"

COST_BY_DIMENSION_SQL = _rows_sql("AmortizedCost") + f"""
SELECT strftime(usage_date, '%Y-%m-%d') AS period, service AS value, {_money('cost')} AS cost
FROM rows GROUP BY ALL
"""

MONTHLY_COST_TOTALS_SQL = _ROWS + f"""
SELECT strftime(usage_date, '%Y-%m') AS month, {_money('cost')} AS total FROM rows GROUP BY ALL
"""

PERIOD_COST_CHANGE_SQL = _ROWS + f""",
t AS (SELECT strftime(usage_date, '%Y-%m') AS month, {_money('cost')} AS total FROM rows GROUP BY ALL),
s AS (SELECT min(month) AS first_month, max(month) AS last_month, arg_min(total, month) AS first_total,
             arg_max(total, month) AS last_total, count(*) AS n FROM t)
SELECT first_month, last_month, first_total, last_total, last_total - first_total AS delta,
       CASE WHEN first_total > 0 THEN (last_total - first_total) * 100.0 / first_total END AS pct_change
FROM s WHERE n >= 2
"""

TOP_COST_MOVERS_SQL = _MONTHLY + """
SELECT CAST(row_number() OVER (ORDER BY last_cost - first_cost DESC, pool) AS INTEGER) AS rank,
       pool, first_cost, last_cost, last_cost - first_cost AS delta
FROM fl WHERE last_cost - first_cost >= 1
ORDER BY delta DESC, pool LIMIT 25
"""

NEW_POOLS_SQL = _MONTHLY + """
SELECT pool, first_cost, last_cost, last_cost - first_cost AS increase
FROM fl WHERE first_cost < 1 AND last_cost > 10
ORDER BY increase DESC, pool
"""

MONTHLY_COST_TABLE_SQL = _MONTHLY + f""",
tot AS (SELECT pool, {_money('cost')} AS total FROM rows GROUP BY pool HAVING {_money('cost')} >= 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, pool) AS INTEGER) AS rank, pool, total
        FROM tot ORDER BY total DESC, pool LIMIT 25),
months AS (SELECT DISTINCT month FROM monthly)
SELECT top.rank, top.pool, months.month, coalesce(m.cost, 0.0) AS cost, top.total
FROM top CROSS JOIN months LEFT JOIN monthly m ON m.pool = top.pool AND m.month = months.month
"""

MONTH_OVER_MONTH_SQL = _MONTHLY + """,
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev_month FROM (SELECT DISTINCT month FROM monthly)),
pools AS (SELECT DISTINCT pool FROM monthly),
g AS (SELECT p.pool, m.month, m.prev_month FROM pools p CROSS JOIN months m WHERE m.prev_month IS NOT NULL),
v AS (SELECT g.pool, g.month, g.prev_month, coalesce(b.cost, 0.0) AS prev_cost, coalesce(a.cost, 0.0) AS cost
      FROM g LEFT JOIN monthly a ON a.pool = g.pool AND a.month = g.month
      LEFT JOIN monthly b ON b.pool = g.pool AND b.month = g.prev_month)
SELECT pool, month, prev_month, prev_cost, cost, cost - prev_cost AS delta,
       CASE WHEN prev_cost > 0 THEN (cost - prev_cost) * 100.0 / prev_cost END AS pct_change
FROM v
"""

DAILY_COST_SPIKES_SQL = _ROWS + f""",
daily AS (SELECT pool, usage_date, {_money('cost')} AS cost FROM rows GROUP BY ALL),
tot AS (SELECT pool, {_money('cost')} AS total FROM rows GROUP BY pool HAVING {_money('cost')} >= 1),
top AS (SELECT pool FROM tot ORDER BY total DESC, pool LIMIT 25),
kept AS (SELECT d.* FROM daily d JOIN top USING (pool) WHERE d.cost >= 0.01),
w AS (SELECT pool, usage_date, strftime(usage_date, '%a') AS weekday, cost,
             lag(cost) OVER (PARTITION BY pool ORDER BY usage_date) AS prev_cost FROM kept)
SELECT pool, usage_date, weekday, cost, prev_cost, coalesce(cost > 1.8 * prev_cost, false) AS spike FROM w
"""

WEEKLY_COST_AVERAGE_SQL = _ROWS + f""",
daily AS (SELECT pool, usage_date, {_money('cost')} AS cost FROM rows GROUP BY ALL),
tot AS (SELECT pool, {_money('cost')} AS total FROM rows GROUP BY pool),
top AS (SELECT pool FROM tot ORDER BY total DESC, pool LIMIT 2),
ok AS (SELECT count(*) = 2 AS ok FROM top)
SELECT CAST(date_trunc('week', usage_date) AS DATE) AS week,
       {_money("CASE WHEN pool IN (SELECT pool FROM top) THEN cost ELSE 0 END")} AS weekly_total,
       count(DISTINCT usage_date) AS days,
       {_money("CASE WHEN pool IN (SELECT pool FROM top) THEN cost ELSE 0 END")} / count(DISTINCT usage_date) AS daily_average
FROM daily WHERE (SELECT ok FROM ok)
GROUP BY 1
"""

MERGE_COST_EXPORTS_SQL = _rows_sql("ActualCost", None, None, None).replace(
    "WHERE cost_type = 'ActualCost'", "WHERE true") + f"""
SELECT subscription, cost_type, usage_date, service, resource_id, min(pool) AS pool, {_money('cost')} AS cost,
       min(currency) AS currency, max(exported_at) AS exported_at
FROM rows GROUP BY subscription, cost_type, usage_date, service, resource_id
"""

POOL_COST_PER_TASK_SQL = _rows_sql("ActualCost", None, None, None) + f""",
c AS (SELECT pool, usage_date AS day, {_money('cost')} AS cost FROM rows GROUP BY ALL),
t AS (SELECT task_queue_id AS pool, submission_date AS day, count(*) AS tasks
      FROM (SELECT DISTINCT task_id, task_queue_id, submission_date FROM ci_tasks) GROUP BY ALL)
SELECT coalesce(c.pool, t.pool) AS pool, coalesce(c.day, t.day) AS day, coalesce(c.cost, 0.0) AS cost,
       coalesce(t.tasks, 0) AS tasks,
       CASE WHEN coalesce(t.tasks, 0) > 0 THEN coalesce(c.cost, 0.0) / t.tasks END AS cost_per_task
FROM c FULL JOIN t ON c.pool = t.pool AND c.day = t.day
"""

PROJECT_COST_SHARE_SQL = _rows_sql("ActualCost", None, None, None) + f""",
b AS (SELECT pool, usage_date AS day, {_money('cost')} AS cost FROM rows GROUP BY ALL),
t AS (SELECT DISTINCT task_id, task_queue_id AS pool, tags.project AS project FROM ci_tasks),
r AS (SELECT DISTINCT task_id, run_id, epoch_us(started) AS started, epoch_us(resolved) AS resolved FROM task_runs
      WHERE started < resolved),
d AS (SELECT *, unnest(range(started // 86400000000, resolved // 86400000000 + 1)) AS n FROM r JOIN t USING (task_id)),
u AS (SELECT pool, DATE '1970-01-01' + n::INTEGER AS day, project,
             sum(least(resolved, (n + 1) * 86400000000) - greatest(started, n * 86400000000)) AS micros
      FROM d GROUP BY ALL HAVING micros > 0)
SELECT pool, day, project, coalesce(micros / 1e6, 0) AS running_seconds,
       cost * coalesce(micros / sum(micros) OVER (PARTITION BY pool, day), 1) AS cost
FROM b LEFT JOIN u USING (pool, day)
"""
