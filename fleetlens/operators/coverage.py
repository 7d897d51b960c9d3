"""Coverage reports: skipped tests cross-referenced with tiers, per suite and OS.

Built from the outputs of ``operators.manifests`` (skip sets, tests per
suite) and ``operators.tiers`` (catalog, platforms, tier matrix, variants).
All inputs are per revision, so every report carries ``revision`` and groups
or joins on it; one job handles any number of checkouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import SKIP_OS, family_from_alias, family_skip_os



def four_os() -> Column:
    """The four OS names of skip conditions as an array literal."""
    return F.array(*[F.lit(o) for o in SKIP_OS])


def skip_crossref(catalog: DataFrame, skip_sets: DataFrame, never_tier1: DataFrame) -> DataFrame:
    """Per suite (catalogued or with skips): skip counts, everywhere-skips, tier-1 exposure, per-OS counts."""
    t2 = never_tier1.select("revision", "suite", F.lit(True).alias("suite_always_tier2"))
    # One row for the section itself, without an OS, and one for each OS: the manifests are read once.
    kind = "array<struct<os string, everywhere int, known int>>"
    everywhere = F.forall(four_os(), lambda o: F.array_contains("os_set", o)).cast("int")
    section = F.array(F.struct(F.lit(None).cast("string"), everywhere, F.arrays_overlap("os_set", four_os()).cast("int")))
    systems = F.transform("os_set", lambda o: F.struct(o, F.lit(0), F.lit(0)))
    per_os = (skip_sets.select("revision", "suite", F.inline(F.concat(section.cast(kind), systems.cast(kind))))
              .groupBy("revision", "suite", "os")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("everywhere").alias("everywhere"), F.sum("known").alias("known")))
    whole = F.col("os").isNull()
    counts = per_os.groupBy("revision", "suite").agg(
        F.sum(F.when(whole, F.col("n"))).alias("total_skipped"), F.sum("everywhere").alias("skipped_all_platforms"),
        F.sum("known").alias("_known_os"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(~whole, F.struct("os", "n"))))).alias("skips_by_os"))
    out = (catalog.select("revision", "suite").distinct().join(counts, ["revision", "suite"], "full")
           .join(t2, ["revision", "suite"], "left"))
    always = F.coalesce("suite_always_tier2", F.lit(False))
    return out.select(
        "revision", "suite",
        F.coalesce("total_skipped", F.lit(0)).alias("total_skipped"),
        F.coalesce("skipped_all_platforms", F.lit(0)).alias("skipped_all_platforms"),
        F.when(always, F.lit(0)).otherwise(F.coalesce("_known_os", F.lit(0))).cast("bigint").alias("tier1_affected"),
        always.alias("suite_always_tier2"),
        F.coalesce("skips_by_os", F.create_map().cast("map<string,bigint>")).alias("skips_by_os"))


def skipped_everywhere(crossref: DataFrame) -> DataFrame:
    """Suites with tests skipped on all four OSes, plus a total row (suite NULL) per revision."""
    rows = crossref.where(F.col("skipped_all_platforms") > 0) \
        .select("revision", "suite", "skipped_all_platforms", "total_skipped")
    flag = F.col("skipped_all_platforms") > 0
    totals = crossref.groupBy("revision").agg(
        F.coalesce(F.sum(F.when(flag, F.col("skipped_all_platforms"))), F.lit(0)).cast("bigint")
        .alias("skipped_all_platforms"),
        F.coalesce(F.sum(F.when(flag, F.col("total_skipped"))), F.lit(0)).cast("bigint").alias("total_skipped"))
    totals = totals.select("revision", F.lit(None).cast("string").alias("suite"), "skipped_all_platforms",
                           "total_skipped")
    return rows.unionByName(totals).orderBy("revision", F.col("suite").asc_nulls_last())


def coverage_risk(crossref: DataFrame, totals: DataFrame) -> DataFrame:
    """Suites not always tier 2, ranked by the share of their tests that are skipped."""
    risky = crossref.where((F.col("total_skipped") > 0) & ~F.col("suite_always_tier2"))
    joined = risky.join(totals.select("revision", "suite", F.col("tests").alias("total_tests")),
                        ["revision", "suite"], "left")
    total_tests = F.coalesce("total_tests", F.lit(0))
    rate = F.when(total_tests > 0, F.col("total_skipped") * 100.0 / total_tests).otherwise(F.lit(0.0))
    return (joined.select("revision", "suite", "total_skipped", total_tests.cast("bigint").alias("total_tests"),
                          rate.alias("skip_rate_pct"), "skipped_all_platforms")
            .orderBy(F.col("skip_rate_pct").desc(), "suite"))


def suite_tiers_by_os(matrix: DataFrame, platforms: DataFrame, examples: int = 5) -> DataFrame:
    """Per suite, OS family and tier: platform count and the first names for tiers 1 and 2."""
    m = matrix.join(platforms.select("revision", "platform", "os_family"), ["revision", "platform"]) \
        .where(F.col("os_family") != "Other")
    names = F.slice(F.array_sort(F.collect_list("platform")), 1, examples)
    return (m.groupBy("revision", "suite", "os_family", "tier")
            .agg(F.count(F.lit(1)).alias("platform_count"), names.alias("_names"))
            .select("revision", "suite", "os_family", "tier", "platform_count",
                    F.when(F.col("tier").isin(1, 2), F.col("_names"))
                    .otherwise(F.array().cast("array<string>")).alias("examples")))


def os_suite_classes(catalog: DataFrame, matrix: DataFrame, platforms: DataFrame, crossref: DataFrame) -> DataFrame:
    """Class of every catalogued suite per OS family: T1 if any platform there is tier 1;
    else T3 if some is 3 and none is 2; else T2. Missing cells count as 2."""
    fams = platforms.where(F.col("os_family") != "Other").select("revision", "os_family", "platform")
    grid = (catalog.select("revision", "suite").join(fams, "revision")
            .join(matrix, ["revision", "suite", "platform"], "left")
            .withColumn("tier", F.coalesce("tier", F.lit(2))))
    flags = grid.groupBy("revision", "os_family", "suite").agg(
        F.bool_or(F.col("tier") == 1).alias("_t1"), F.bool_or(F.col("tier") == 2).alias("_t2"),
        F.bool_or(F.col("tier") == 3).alias("_t3"))
    cls = F.when(F.col("_t1"), "T1").when(F.col("_t3") & ~F.col("_t2"), "T3").otherwise("T2")
    skips = crossref.select("revision", "suite", "skips_by_os")
    return (flags.join(skips, ["revision", "suite"], "left")
            .select("revision", "os_family", "suite", cls.alias("class"),
                    F.coalesce(F.try_element_at("skips_by_os", family_skip_os("os_family")), F.lit(0))
                    .cast("bigint").alias("os_skips")))


def os_skip_hotspots(classes: DataFrame, os_alias: str) -> DataFrame:
    """T1 and T2 suites with skips on one OS family, most skipped first, T1 before T2."""
    family = family_from_alias(os_alias)
    rows = classes.where(F.lit(family is not None))
    if family is not None:
        rows = rows.where(F.col("os_family") == family)
    return (rows.where(F.col("class").isin("T1", "T2") & (F.col("os_skips") > 0))
            .select("revision", "suite", "class", "os_skips")
            .orderBy(F.col("os_skips").desc(), "class", "suite"))


def os_platforms(platforms: DataFrame, os_alias: str) -> DataFrame:
    """One OS family's platforms with their default tier."""
    family = family_from_alias(os_alias)
    rows = platforms.where(F.lit(family is not None))
    if family is not None:
        rows = rows.where(F.col("os_family") == family)
    return rows.select("revision", "platform", "default_tier").orderBy("revision", "default_tier", "platform")


def first_platform(platforms: DataFrame, term: str) -> DataFrame:
    """Per revision, the first platform in sorted order containing ``term`` (any case)."""
    return (platforms.where(F.lower("platform").contains(term.lower()))
            .groupBy("revision").agg(F.min("platform").alias("platform")))


def platform_suites(matrix: DataFrame, platforms: DataFrame, term: str) -> DataFrame:
    """For the first platform matching ``term``: its default tier and its suites per tier."""
    chosen = first_platform(platforms, term).join(platforms.select("revision", "platform", "default_tier"),
                                                 ["revision", "platform"])
    return (matrix.join(chosen, ["revision", "platform"])
            .groupBy("revision", "platform", "default_tier", "tier")
            .agg(F.count(F.lit(1)).alias("suite_count"), F.array_sort(F.collect_list("suite")).alias("suites")))


def suite_variants(variants: DataFrame, suite: str) -> DataFrame:
    """Tier-forcing variants that may apply to one suite (verdict other than no)."""
    from fleetlens.operators.tiers import verdict
    v = variants.select("revision", "variant", "tier",
                        verdict(F.col("condition"), F.col("is_string"), F.lit(suite)).alias("verdict"))
    return v.where(F.col("verdict") != "no").orderBy("revision", "variant")


def search_catalog(catalog: DataFrame, platforms: DataFrame, term: str) -> DataFrame:
    """Suites and platforms whose names contain ``term``, ignoring case."""
    t = term.lower()
    suites = catalog.where(F.lower("suite").contains(t)).select(
        "revision", F.lit("suite").alias("kind"), F.col("suite").alias("name"),
        F.lit(None).cast("int").alias("default_tier"))
    plats = platforms.where(F.lower("platform").contains(t)).select(
        "revision", F.lit("platform").alias("kind"), F.col("platform").alias("name"), "default_tier")
    return suites.unionByName(plats).orderBy("revision", "kind", "name")


def coverage_summary(files: DataFrame, catalog: DataFrame, platforms: DataFrame, tier1: DataFrame, crossref: DataFrame,
                     variants: DataFrame) -> DataFrame:
    """One overview row per revision that has a file."""
    revs = files.select("revision").distinct()
    n_suites = catalog.groupBy("revision").agg(F.count(F.lit(1)).alias("suites"))
    n_plats = platforms.groupBy("revision").agg(F.count(F.lit(1)).alias("platforms"))
    n_t1 = tier1.groupBy("revision").agg(F.count(F.lit(1)).alias("tier1_platforms"))
    by_os = (platforms.where(F.col("os_family") != "Other")
             .groupBy("revision", "os_family").agg(F.count_if("tier1").alias("n"))
             .groupBy("revision")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("os_family", "n")))).alias("tier1_by_os")))
    skips = crossref.groupBy("revision").agg(
        F.sum("total_skipped").cast("bigint").alias("total_skipped"),
        F.sum("skipped_all_platforms").cast("bigint").alias("skipped_all_platforms"),
        F.sum("tier1_affected").cast("bigint").alias("tier1_affected"))
    vt = variants.groupBy("revision").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("variant", "tier")))).alias("variant_tiers"))
    out = revs
    for part in (n_suites, n_plats, n_t1, by_os, skips, vt):
        out = out.join(part, "revision", "left")
    return out.select(
        "revision", z("suites").alias("suites"), z("platforms").alias("platforms"),
        z("tier1_platforms").alias("tier1_platforms"),
        (z("platforms") - z("tier1_platforms")).alias("tier2_platforms"),
        F.coalesce("tier1_by_os", F.create_map().cast("map<string,bigint>")).alias("tier1_by_os"),
        z("total_skipped").alias("total_skipped"), z("skipped_all_platforms").alias("skipped_all_platforms"),
        z("tier1_affected").alias("tier1_affected"),
        F.coalesce("variant_tiers", F.create_map().cast("map<string,int>")).alias("variant_tiers"))


def z(c: str) -> Column:
    """A count column with 0 for missing."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def suite_skip_profile(crossref: DataFrame, term: str) -> DataFrame:
    """Skip counts of suites whose name contains ``term`` (any case), with per-OS counts."""
    per_os = [F.coalesce(F.try_element_at("skips_by_os", F.lit(o)), F.lit(0)).cast("bigint").alias(o)
              for o in SKIP_OS]
    return (crossref.where(F.lower("suite").contains(term.lower()))
            .select("revision", "suite", "total_skipped", "skipped_all_platforms", "tier1_affected", *per_os)
            .orderBy("revision", "suite"))


def compare_platforms(catalog: DataFrame, matrix: DataFrame, platforms: DataFrame, a: str, b: str) -> DataFrame:
    """Suites whose tier differs between the platforms matching ``a`` and ``b``, with the agreeing count."""
    pa = first_platform(platforms, a).withColumnRenamed("platform", "platform_a")
    pb = first_platform(platforms, b).withColumnRenamed("platform", "platform_b")
    ma = matrix.select("revision", "suite", F.col("platform").alias("platform_a"), F.col("tier").alias("tier_a"))
    mb = matrix.select("revision", "suite", F.col("platform").alias("platform_b"), F.col("tier").alias("tier_b"))
    cells = (catalog.select("revision", "suite")
             .join(pa, "revision", "left").join(pb, "revision", "left")
             .join(ma, ["revision", "suite", "platform_a"], "left")
             .join(mb, ["revision", "suite", "platform_b"], "left"))
    same = F.col("tier_a").eqNullSafe(F.col("tier_b"))
    agree = F.sum(F.when(same, 1).otherwise(0)).over(Window.partitionBy("revision"))
    return (cells.withColumn("agree_count", agree.cast("bigint")).where(~same)
            .select("revision", "platform_a", "platform_b", "suite", "tier_a", "tier_b", "agree_count")
            .orderBy("revision", "suite"))


