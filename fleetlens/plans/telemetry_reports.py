"""Runnable client telemetry reports: ``job(spark, base_dir, **params) -> DataFrame``.

Defaults read the last day of March 2026 (``as_of`` 2026-03-31) or the whole
month of March 2026. The ``*_SQL`` constants state the same results in DuckDB
SQL for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import client_summaries, sample_errors
from fleetlens.operators import telemetry as ops
from fleetlens.session import output_dir
from fleetlens.sources.tables import load
from fleetlens.sources.writers import write_partitioned

AS_OF = "2026-03-31"
START = "2026-03-01"
END = "2026-03-31"


def _clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "client_days")


def windows_version_intervals(spark: SparkSession, base_dir: str, as_of: str = AS_OF, level: float = 0.95) -> DataFrame:
    """Share of Windows clients per build group in the 1% sample, with the interval the whole population lies in."""
    sample = ops.recent_windows_sample(_clients(spark, base_dir), load(spark, base_dir, "build_groups"), as_of)
    return sample_errors.share_intervals(sample, "build_group", level=level)


def store_client_summaries(spark: SparkSession, client_days: DataFrame, path: str) -> None:
    """Summarise the days in ``client_days`` below ``path``; a day's new summaries replace its old ones."""
    write_partitioned(client_summaries.summarise_days(client_days), path, ["submission_date"])


def stored_range_clients(spark: SparkSession, path: str, start: str = START, end: str = END) -> DataFrame:
    """Estimated distinct clients per operating-system version in a range, from the summaries at ``path`` alone."""
    return client_summaries.clients_in_range(spark.read.parquet(path), start, end)


def range_clients(spark: SparkSession, base_dir: str, start: str = START, end: str = END,
                  out_dir: str | None = None) -> DataFrame:
    """Summarise all days, then answer the range from the summaries; ``stored_range_clients`` answers further ones."""
    path = out_dir or output_dir(spark, "client_summaries", base_dir)
    store_client_summaries(spark, _clients(spark, base_dir), path)
    return stored_range_clients(spark, path, start, end)


def linux_distribution_users(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct Linux clients per distribution on the day before ``as_of``."""
    return ops.linux_distribution_users(_clients(spark, base_dir), as_of)


def distribution_users(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                       distribution: str = "nixos") -> DataFrame:
    """Distinct Linux clients on one distribution on the day before ``as_of``."""
    return ops.distribution_users(_clients(spark, base_dir), as_of, distribution)


def eol_os_users(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct clients on end-of-life OS releases on the day before ``as_of``."""
    return ops.eol_os_users(_clients(spark, base_dir), as_of)


def eol_os_users_on_release(spark: SparkSession, base_dir: str, as_of: str = AS_OF, channel: str = "esr",
                            version_prefix: str = "115.") -> DataFrame:
    """End-of-life OS clients of one channel and app version prefix."""
    return ops.eol_os_users(_clients(spark, base_dir), as_of, channel, version_prefix)


def windows_version_distribution(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Estimated Windows clients per build group over 28 days, from the 1% sample."""
    return ops.windows_version_distribution(_clients(spark, base_dir), load(spark, base_dir, "build_groups"), as_of)


def windows_build_totals(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Client-day observations per Windows build group."""
    return ops.windows_build_totals(_clients(spark, base_dir), load(spark, base_dir, "build_groups"), start, end)


def macos_version_dau(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Daily active macOS clients per Darwin version."""
    return ops.macos_version_dau(_clients(spark, base_dir), start, end)


def macos_arch_clients(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Distinct macOS clients per Darwin version and architecture."""
    return ops.macos_arch_clients(_clients(spark, base_dir), start, end)


def architecture_share(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Share of macOS clients per architecture."""
    return ops.architecture_share(_clients(spark, base_dir), start, end)


def windows_active_users(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Daily and 28-day active Windows clients per OS version."""
    return ops.windows_active_users(_clients(spark, base_dir), start, end)


def patch_adoption(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Share of Windows clients per update revision within each build."""
    return ops.patch_adoption(_clients(spark, base_dir), start, end)


def approx_daily_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clients per day and OS over all telemetry."""
    return ops.approx_daily_clients(_clients(spark, base_dir))


_DAY = "WITH d AS (SELECT DISTINCT * FROM client_days WHERE submission_date = DATE '2026-03-30')\n"
_MARCH = ("WITH d AS (SELECT DISTINCT * FROM client_days "
          "WHERE submission_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')\n")
_EOL = """CASE WHEN os = 'Windows_NT' AND os_version = '6.1' THEN 'Windows 7'
          WHEN os = 'Windows_NT' AND os_version = '6.3' THEN 'Windows 8.1'
          WHEN os = 'Darwin' AND starts_with(os_version, '16.') THEN 'macOS 10.12 Sierra'
          WHEN os = 'Darwin' AND starts_with(os_version, '17.') THEN 'macOS 10.13 High Sierra'
          WHEN os = 'Darwin' AND starts_with(os_version, '18.') THEN 'macOS 10.14 Mojave' END"""

LINUX_DISTRIBUTION_USERS_SQL = _DAY + """
SELECT distribution_id, count(DISTINCT client_id) AS users FROM d WHERE os = 'Linux'
GROUP BY distribution_id ORDER BY users DESC, distribution_id NULLS FIRST
"""

DISTRIBUTION_USERS_SQL = _DAY + """
SELECT 'nixos' AS distribution_id, count(DISTINCT client_id) AS users
FROM d WHERE os = 'Linux' AND distribution_id = 'nixos'
"""

EOL_OS_USERS_SQL = _DAY + f"""
SELECT label, count(DISTINCT client_id) AS users
FROM (SELECT {_EOL} AS label, client_id FROM d) WHERE label IS NOT NULL GROUP BY label ORDER BY label
"""

EOL_OS_USERS_ON_RELEASE_SQL = _DAY + f"""
SELECT label, count(DISTINCT client_id) AS users
FROM (SELECT {_EOL} AS label, client_id FROM d
      WHERE normalized_channel = 'esr' AND starts_with(app_version, '115.'))
WHERE label IS NOT NULL GROUP BY label ORDER BY label
"""

WINDOWS_VERSION_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT client_id, build_number FROM client_days
           WHERE submission_date BETWEEN DATE '2026-03-03' AND DATE '2026-03-30'
             AND os = 'Windows_NT' AND sample_id = 42 AND build_number IS NOT NULL
             AND TRY_CAST(NULLIF(regexp_extract(app_version, '^(\\d+)', 1), '') AS BIGINT) >= 47)
SELECT g.build_group, count(DISTINCT d.client_id) AS clients, count(DISTINCT d.client_id) * 100 AS estimated_clients
FROM d JOIN build_groups g ON d.build_number >= g.min_build AND (g.max_build IS NULL OR d.build_number <= g.max_build)
GROUP BY g.build_group
"""

WINDOWS_BUILD_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT client_id, submission_date, build_number FROM client_days
           WHERE submission_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
             AND os = 'Windows_NT' AND build_number IS NOT NULL),
c AS (SELECT g.build_group, count(DISTINCT (d.client_id, d.submission_date)) AS observations
      FROM d JOIN build_groups g ON d.build_number >= g.min_build
       AND (g.max_build IS NULL OR d.build_number <= g.max_build)
      GROUP BY g.build_group)
SELECT g.build_group, coalesce(c.observations, 0) AS observations
FROM (SELECT DISTINCT build_group FROM build_groups) g LEFT JOIN c ON g.build_group = c.build_group
ORDER BY g.build_group
"""

MACOS_VERSION_DAU_SQL = _MARCH + """
SELECT submission_date, os_version, count(DISTINCT client_id) AS dau FROM d WHERE os = 'Darwin' GROUP BY ALL
"""

MACOS_ARCH_CLIENTS_SQL = _MARCH + """
SELECT os_version, architecture, count(DISTINCT client_id) AS clients FROM d WHERE os = 'Darwin' GROUP BY ALL
"""

ARCHITECTURE_SHARE_SQL = _MARCH + """,
p AS (SELECT architecture, count(DISTINCT client_id) AS clients FROM d WHERE os = 'Darwin' GROUP BY ALL)
SELECT architecture, clients, clients * 100.0 / sum(clients) OVER () AS share_pct FROM p
"""

WINDOWS_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT client_id, os_version, submission_date FROM client_days
           WHERE os = 'Windows_NT' AND submission_date BETWEEN DATE '2026-02-02' AND DATE '2026-03-31'),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)),
m AS (SELECT days.day, d.os_version, count(DISTINCT d.client_id) AS mau
      FROM days JOIN d ON d.submission_date BETWEEN days.day - 27 AND days.day GROUP BY ALL),
a AS (SELECT submission_date AS day, os_version, count(DISTINCT client_id) AS dau FROM d GROUP BY ALL)
SELECT m.day, m.os_version, coalesce(a.dau, 0) AS dau, m.mau
FROM m LEFT JOIN a ON m.day = a.day AND m.os_version IS NOT DISTINCT FROM a.os_version
"""

PATCH_ADOPTION_SQL = _MARCH + """,
p AS (SELECT build_number, ubr, count(DISTINCT client_id) AS clients FROM d
      WHERE os = 'Windows_NT' AND build_number IS NOT NULL AND ubr IS NOT NULL GROUP BY ALL)
SELECT build_number, ubr, clients, clients * 100.0 / sum(clients) OVER (PARTITION BY build_number) AS share_pct FROM p
"""
