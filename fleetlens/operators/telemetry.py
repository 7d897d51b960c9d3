"""Client telemetry: active clients by OS release, distribution, build and architecture.

``client_days`` has one row per client and active day. Exact repeated rows
count once, and a client counts once per group however many rows it has.
Distinct-client counts aggregate in two steps (distinct keys first, then a
count), so even a group holding most clients is counted with map-side
combining and no group is held whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import app_major_version, eol_label
from fleetlens.operators.joins import attach, range_join
from fleetlens.operators.tasks import as_date
from fleetlens.sources.tables import distinct_rows

# Windows clients are sampled by a fixed per-client sample id; one id of 100
# is a 1% sample.
SAMPLE_ID = 42
SAMPLE_SCALE = 100
MIN_APP_MAJOR = 47
MAU_DAYS = 28


def _day(client_days: DataFrame, day) -> DataFrame:
    return client_days.where(F.col("submission_date") == F.lit(as_date(day)))


def _between(client_days: DataFrame, start, end) -> DataFrame:
    return client_days.where(F.col("submission_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def _distinct_clients(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.select(*keys, "client_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def linux_distribution_users(client_days: DataFrame, as_of) -> DataFrame:
    """Distinct Linux clients on the day before ``as_of`` per distribution id, largest first."""
    day = _day(client_days, as_date(as_of) - dt.timedelta(days=1)).where(F.col("os") == "Linux")
    return (_distinct_clients(day, ["distribution_id"], "users")
            .orderBy(F.col("users").desc(), F.col("distribution_id").asc_nulls_first()))


def distribution_users(client_days: DataFrame, as_of, distribution: str) -> DataFrame:
    """Distinct Linux clients on one distribution the day before ``as_of``; always one row."""
    day = _day(client_days, as_date(as_of) - dt.timedelta(days=1)).where(
        (F.col("os") == "Linux") & (F.col("distribution_id") == F.lit(distribution)))
    return day.select("client_id").distinct().agg(F.count(F.lit(1)).alias("users")) \
        .select(F.lit(distribution).alias("distribution_id"), "users")


def eol_os_users(client_days: DataFrame, as_of, channel: str | None = None,
                 version_prefix: str | None = None) -> DataFrame:
    """Distinct clients per end-of-life OS release on the day before ``as_of``.

    ``channel`` and ``version_prefix`` optionally restrict to one update channel
    and app versions starting with the prefix.
    """
    day = _day(client_days, as_date(as_of) - dt.timedelta(days=1))
    if channel is not None:
        day = day.where(F.col("normalized_channel") == F.lit(channel))
    if version_prefix is not None:
        day = day.where(F.col("app_version").startswith(version_prefix))
    labelled = day.select(eol_label("os", "os_version").alias("label"), "client_id").where(F.col("label").isNotNull())
    return _distinct_clients(labelled, ["label"], "users").orderBy("label")


def windows_sample(client_days: DataFrame, build_groups: DataFrame) -> DataFrame:
    """Windows client rows of the 1% sample with app major version >= 47, in their build groups."""
    rows = (client_days.where((F.col("os") == "Windows_NT") & (F.col("sample_id") == SAMPLE_ID)
                              & F.col("build_number").isNotNull())
            .where(app_major_version("app_version") >= MIN_APP_MAJOR)
            .select("client_id", "submission_date", "build_number"))
    return range_join(rows, "build_number", build_groups, "min_build", "max_build")


def recent_windows_sample(client_days: DataFrame, build_groups: DataFrame, as_of) -> DataFrame:
    """The sampled Windows clients of the 28 days before ``as_of`` in their build groups."""
    end = as_date(as_of) - dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=MAU_DAYS)
    return windows_sample(_between(client_days, start, end), build_groups)


def windows_version_distribution(client_days: DataFrame, build_groups: DataFrame, as_of) -> DataFrame:
    """Estimated Windows clients per build group over the 28 days before ``as_of``."""
    return (_distinct_clients(recent_windows_sample(client_days, build_groups, as_of), ["build_group"], "clients")
            .withColumn("estimated_clients", F.col("clients") * SAMPLE_SCALE))


def windows_build_totals(client_days: DataFrame, build_groups: DataFrame, start, end) -> DataFrame:
    """Client-day observations per build group in ``[start, end]``; groups with none show 0."""
    rows = (_between(client_days, start, end)
            .where((F.col("os") == "Windows_NT") & F.col("build_number").isNotNull())
            .select("client_id", "submission_date", "build_number"))
    grouped = range_join(rows, "build_number", build_groups, "min_build", "max_build")
    counts = (grouped.select("build_group", "client_id", "submission_date").distinct()
              .groupBy("build_group").agg(F.count(F.lit(1)).alias("observations")))
    return (build_groups.select("build_group").distinct().join(counts, "build_group", "left")
            .select("build_group", F.coalesce("observations", F.lit(0)).alias("observations"))
            .orderBy("build_group"))


def macos_version_dau(client_days: DataFrame, start, end) -> DataFrame:
    """Daily distinct macOS clients per Darwin version."""
    rows = _between(client_days, start, end).where(F.col("os") == "Darwin")
    return _distinct_clients(rows, ["submission_date", "os_version"], "dau")


def macos_arch_clients(client_days: DataFrame, start, end) -> DataFrame:
    """Distinct macOS clients per Darwin version and CPU architecture over a range."""
    rows = _between(client_days, start, end).where(F.col("os") == "Darwin")
    return _distinct_clients(rows, ["os_version", "architecture"], "clients")


def architecture_share(client_days: DataFrame, start, end) -> DataFrame:
    """Share of distinct macOS clients per architecture (shares add to 100)."""
    rows = _between(client_days, start, end).where(F.col("os") == "Darwin")
    per = _distinct_clients(rows, ["architecture"], "clients")
    total = per.agg(F.sum("clients").alias("_all"))
    return attach(per, total).select("architecture", "clients",
                                     (F.col("clients") * 100.0 / F.col("_all")).alias("share_pct"))


def windows_active_users(client_days: DataFrame, start, end) -> DataFrame:
    """Daily (dau) and trailing-28-day (mau) distinct clients per Windows version.

    A client seen with a version on day d is active in the 28-day windows of
    days d to d + 27. Each (client, version) gathers its distinct days (a set
    combined map-side, so repeated rows collapse before the shuffle and a set
    holds at most the days of the range). In date order each day only adds
    the days past the previous day's reach, so the covered days form disjoint
    intervals; each becomes a +1 event at its first day and a -1 event after
    its last. Summing the events per (version, day) and running the sum over
    the report days gives the exact distinct count without copying a row to
    28 days. The days before ``start`` that feed the first windows are read.
    """
    s, e = as_date(start), as_date(end)
    rows = _between(client_days, s - dt.timedelta(days=MAU_DAYS - 1), e).where(F.col("os") == "Windows_NT")
    days = (rows.groupBy("client_id", "os_version")
            .agg(F.array_sort(F.collect_set("submission_date")).alias("ds")))
    before = F.concat(F.array(F.lit(None).cast("date")), F.slice("ds", 1, F.size("ds") - 1))
    seen = (days.select("os_version", F.explode(F.arrays_zip(F.col("ds").alias("d"), before.alias("p"))).alias("x"))
            .select("os_version", "x.d", "x.p"))
    first = F.greatest(F.col("d"), F.coalesce(F.date_add("p", MAU_DAYS), F.col("d")), F.lit(s))
    last = F.least(F.date_add("d", MAU_DAYS - 1), F.lit(e))
    covered = F.when(first <= last, F.array(
        F.struct(first.alias("day"), F.lit(0).alias("dau"), F.lit(1).alias("delta")),
        F.struct(F.date_add(last, 1).alias("day"), F.lit(0).alias("dau"), F.lit(-1).alias("delta"))))
    today = F.when(F.col("d") >= F.lit(s), F.array(
        F.struct(F.col("d").alias("day"), F.lit(1).alias("dau"), F.lit(0).alias("delta"))))
    per_day = (seen.select("os_version", F.explode(F.concat(F.coalesce(covered, F.array()),
                                                           F.coalesce(today, F.array()))).alias("ev"))
               .groupBy("os_version", F.col("ev.day").alias("day"))
               .agg(F.sum("ev.dau").alias("dau"), F.sum("ev.delta").alias("delta")))
    # Per version, the running sum of the events is the mau from an event day
    # up to the day before the next one (versions x days, small).
    by_day = Window.partitionBy("os_version").orderBy("day")
    mau = F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upto = F.least(F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(e)), F.lit(e))
    spans = per_day.select("os_version", "day", "dau", mau.alias("mau"), upto.alias("upto"))
    each_day = F.explode(F.sequence("day", F.greatest("day", "upto"))).alias("d")
    return (spans.where(F.col("day") <= F.lit(e)).select("os_version", "day", "dau", "mau", each_day)
            .select(F.col("d").alias("day"), "os_version",
                    F.when(F.col("d") == F.col("day"), F.col("dau")).otherwise(0).cast("bigint").alias("dau"),
                    F.col("mau").cast("bigint").alias("mau"))
            .where((F.col("dau") > 0) | (F.col("mau") > 0)))


def patch_adoption(client_days: DataFrame, start, end) -> DataFrame:
    """Share of Windows clients on each update revision (ubr) within each build."""
    rows = (_between(client_days, start, end)
            .where((F.col("os") == "Windows_NT") & F.col("build_number").isNotNull() & F.col("ubr").isNotNull()))
    per = _distinct_clients(rows, ["build_number", "ubr"], "clients")
    share = F.col("clients") * 100.0 / F.sum("clients").over(Window.partitionBy("build_number"))
    return per.select("build_number", "ubr", "clients", share.alias("share_pct"))


def approx_daily_clients(client_days: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per day and OS (HyperLogLog++, 1% standard error)."""
    return client_days.groupBy("submission_date", "os").agg(
        F.approx_count_distinct("client_id", relative_sd).alias("clients"))


def clean_client_days(client_days: DataFrame) -> DataFrame:
    """One row per (client, day): exact repeats dropped, every column kept as it is."""
    return distinct_rows(client_days, "client_days")
