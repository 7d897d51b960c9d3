"""Runnable test-coverage reports over source checkouts: ``job(spark, base_dir, **params)``.

Every job reads ``source_files`` (one row per file of each revision) and
derives what it needs: configuration entries, tier-1 list, platforms, tier
rules, suite catalog, tier matrix, manifest skips and the skip
cross-reference. All reports cover every revision present.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import coverage as cov
from fleetlens.operators import manifests as man
from fleetlens.operators import skip_logic, tiers
from fleetlens.operators.covers import greedy_cover
from fleetlens.session import work_dir
from fleetlens.sources.tables import load, table_path


class Checkouts:
    """Lazily derived coverage tables of the checkouts in ``source_files``."""

    def __init__(self, source_files: DataFrame, root: str = tiers.CONFIG_ROOT):
        self.files = source_files
        self.root = root

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Checkouts":
        return cls(load(spark, base_dir, "source_files"))

    @cached_property
    def entries(self) -> DataFrame:
        # Configuration entries are a few rows per revision and feed most other
        # tables; caching them parses the YAML once per job instead of once per use.
        return tiers.config_entries(self.files, self.root).cache()

    @cached_property
    def tier1(self) -> DataFrame:
        return tiers.tier1_platforms(self.files, self.root).cache()  # a few rows as well

    @cached_property
    def platforms(self) -> DataFrame:
        return tiers.test_platforms(self.entries, self.tier1)

    @cached_property
    def rules(self) -> DataFrame:
        return tiers.suite_tier_rules(self.entries)

    @cached_property
    def variants(self) -> DataFrame:
        return tiers.variant_rules(self.entries)

    @cached_property
    def catalog(self) -> DataFrame:
        return tiers.suite_catalog(self.entries, self.rules)

    @cached_property
    def matrix(self) -> DataFrame:
        return tiers.tier_matrix(self.catalog, self.platforms, self.rules)

    @cached_property
    def never_tier1(self) -> DataFrame:
        return tiers.never_tier1_suites(self.catalog, self.matrix)

    @cached_property
    def applicability(self) -> DataFrame:
        return tiers.variant_applicability(self.variants, self.catalog)

    @cached_property
    def conditions(self) -> DataFrame:
        return man.skip_conditions(self.files)

    @cached_property
    def skip_sets(self) -> DataFrame:
        return man.skip_sets(self.conditions)

    @cached_property
    def totals(self) -> DataFrame:
        return man.manifest_suite_totals(self.files)

    @cached_property
    def crossref(self) -> DataFrame:
        return cov.skip_crossref(self.catalog, self.skip_sets, self.never_tier1)

    @cached_property
    def classes(self) -> DataFrame:
        return cov.os_suite_classes(self.catalog, self.matrix, self.platforms, self.crossref)


def tier1_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier-1 platforms of each revision, as listed in the test transform source."""
    return Checkouts.load(spark, base_dir).tier1


def test_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured test platforms with OS family and default tier."""
    return Checkouts.load(spark, base_dir).platforms


def suite_tier_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each suite's tier rule from the test kind files."""
    return Checkouts.load(spark, base_dir).rules


def variant_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants that force a tier."""
    return Checkouts.load(spark, base_dir).variants


def suite_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured suite: test-set members and suites with a tier rule."""
    return Checkouts.load(spark, base_dir).catalog


def manifest_suite_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests per suite over the test manifests."""
    return Checkouts.load(spark, base_dir).totals


def skip_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every skip condition of the manifests with section, suite and OS targets."""
    return Checkouts.load(spark, base_dir).conditions


def manifest_line_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manifest line with its section and skip-block state."""
    return man.manifest_line_context(load(spark, base_dir, "source_files"))


def skip_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """OS targets per skipped test section."""
    return Checkouts.load(spark, base_dir).skip_sets


def skip_crossref(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skipped tests cross-referenced with tiers per suite."""
    return Checkouts.load(spark, base_dir).crossref


def tier_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier of every suite on every platform."""
    return Checkouts.load(spark, base_dir).matrix


def never_tier1_suites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suites at tier 2 or worse on every platform."""
    return Checkouts.load(spark, base_dir).never_tier1


def variant_applicability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each tier-forcing variant applies to each suite."""
    return Checkouts.load(spark, base_dir).applicability


def variant_platform_applicability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each tier-forcing variant applies per suite and platform."""
    c = Checkouts.load(spark, base_dir)
    return tiers.variant_platform_applicability(c.variants, c.catalog, c.platforms)


def effective_tiers(spark: SparkSession, base_dir: str, variant: str = "a11y-checks") -> DataFrame:
    """Tier matrix with one named variant active."""
    c = Checkouts.load(spark, base_dir)
    return tiers.effective_tiers(c.matrix, c.variants, c.applicability, variant)


def compare_platforms(spark: SparkSession, base_dir: str, a: str = "linux64/opt",
                      b: str = "windows11-64/opt") -> DataFrame:
    """Suites whose tier differs between two platforms."""
    c = Checkouts.load(spark, base_dir)
    return cov.compare_platforms(c.catalog, c.matrix, c.platforms, a, b)


def skipped_everywhere(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suites with tests skipped on all four OSes, with a grand total."""
    return cov.skipped_everywhere(Checkouts.load(spark, base_dir).crossref)


def coverage_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suites ranked by the share of their tests that are skipped."""
    c = Checkouts.load(spark, base_dir)
    return cov.coverage_risk(c.crossref, c.totals)


def suite_tiers_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform counts per suite, OS family and tier."""
    c = Checkouts.load(spark, base_dir)
    return cov.suite_tiers_by_os(c.matrix, c.platforms)


def os_suite_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """T1 / T2 / T3 class of every suite per OS family."""
    return Checkouts.load(spark, base_dir).classes


def os_skip_hotspots(spark: SparkSession, base_dir: str, os: str = "windows") -> DataFrame:
    """T1 and T2 suites with skips on one OS family."""
    return cov.os_skip_hotspots(Checkouts.load(spark, base_dir).classes, os)


def os_platforms(spark: SparkSession, base_dir: str, os: str = "linux") -> DataFrame:
    """One OS family's platforms with their default tier."""
    return cov.os_platforms(Checkouts.load(spark, base_dir).platforms, os)


def platform_suites(spark: SparkSession, base_dir: str, term: str = "macosx") -> DataFrame:
    """The first platform matching a text, with its suites per tier."""
    c = Checkouts.load(spark, base_dir)
    return cov.platform_suites(c.matrix, c.platforms, term)


def suite_variants(spark: SparkSession, base_dir: str, suite: str = "mochitest-plain") -> DataFrame:
    """Tier-forcing variants that may apply to one suite."""
    return cov.suite_variants(Checkouts.load(spark, base_dir).variants, suite)


def search_catalog(spark: SparkSession, base_dir: str, term: str = "chrome") -> DataFrame:
    """Suites and platforms whose names contain a term."""
    c = Checkouts.load(spark, base_dir)
    return cov.search_catalog(c.catalog, c.platforms, term)


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One overview row per revision."""
    c = Checkouts.load(spark, base_dir)
    return cov.coverage_summary(c.files, c.catalog, c.platforms, c.tier1, c.crossref, c.variants)


def suite_skip_profile(spark: SparkSession, base_dir: str, term: str = "mochitest") -> DataFrame:
    """Skip counts of the suites matching a text."""
    return cov.suite_skip_profile(Checkouts.load(spark, base_dir).crossref, term)


def revision_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier-matrix cells added, removed or changed between each checkout and the later one that follows it."""
    files, later = load(spark, base_dir, "source_files"), spark.read.parquet(table_path(base_dir, "next_source_files"))
    pairs = (later.select("parent", "revision").distinct()
             .join(files.select(F.col("revision").alias("parent")).distinct(), "parent", "left_semi"))
    new = Checkouts(later.select("revision", "path", "content").distinct())
    return tiers.revision_tier_changes(Checkouts(files).matrix, new.matrix, pairs)


def skip_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests newly skipped, no longer skipped or skipped elsewhere in the checkout after each one."""
    later = spark.read.parquet(table_path(base_dir, "next_source_files"))
    return man.skip_changes(load(spark, base_dir, "source_files"), later)


def platform_skips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platforms on which each test is skipped or may be, its conditions evaluated as logic."""
    c = Checkouts.load(spark, base_dir)
    return skip_logic.platform_skips(c.conditions, c.platforms)


def tier1_platform_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Few platforms on which every suite that is tier 1 anywhere is tier 1, each adding most of the suites still missing."""
    work_dir(spark)
    cells = Checkouts.load(spark, base_dir).matrix.where("tier = 1")
    picks = greedy_cover(cells, "revision", "platform", "suite")
    return picks.withColumnsRenamed({"newly_covered": "suites_added", "covered_share": "suite_share"})


TIER1_PLATFORMS_SQL = r"""
WITH f AS (SELECT DISTINCT revision, content FROM source_files WHERE path = 'ci/transforms/test/other.py'),
b AS (SELECT revision,
             regexp_extract(content, '(?s)if task\["test-platform"\] in \[\s*\n(.*?)\n\s*\]:', 1) AS block
      FROM f),
l AS (SELECT revision, regexp_extract_all(block, '"([^"]+)"', 1) AS names FROM b)
SELECT revision, CAST(i - 1 AS INTEGER) AS position, names[i] AS platform
FROM l, range(1, len(names) + 1) AS t(i)
"""

MANIFEST_SUITE_TOTALS_SQL = r"""
WITH m AS (
  SELECT DISTINCT revision, path, content,
         lower(regexp_extract(path, '([^/]*)$', 1)) AS name
  FROM source_files
  WHERE ends_with(path, '.toml') AND NOT contains(path, 'node_modules') AND NOT contains(path, '.git')),
s AS (
  SELECT revision, content,
         CASE WHEN contains(name, 'xpcshell') THEN 'xpcshell'
              WHEN contains(name, 'browser') THEN 'mochitest-browser-chrome'
              WHEN contains(name, 'mochitest') THEN 'mochitest-plain'
              WHEN contains(name, 'chrome') THEN 'mochitest-chrome'
              WHEN contains(name, 'a11y') THEN 'mochitest-a11y'
              WHEN contains(name, 'reftest') THEN 'reftest'
              WHEN contains(name, 'crashtest') THEN 'crashtest'
              ELSE replace(name, '.toml', '') END AS suite
  FROM m),
lines AS (SELECT revision, suite, trim(unnest(string_split(content, chr(10))), ' ' || chr(9) || chr(13)) AS s FROM s),
h AS (SELECT revision, suite, regexp_extract(s, '^\["?([^"\]]+)"?\]', 1) AS n FROM lines)
SELECT revision, suite, count(*) AS tests FROM h WHERE n <> '' AND n <> 'DEFAULT' GROUP BY ALL
"""
