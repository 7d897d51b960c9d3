"""Test tiers of a checkout: platforms, suites, tier rules, variants, the tier matrix.

Configuration lives in YAML files under a configuration root (``ci`` by
default) of each revision:

* ``test-platforms.yml``   -- top-level keys are the test platforms;
* ``test-sets.yml``        -- lists of suite names;
* ``variants.yml``         -- variants, some forcing a tier (``replace: tier``);
* ``kinds/test/*.yml``     -- suites with a ``tier``: an integer, or a
  ``by-test-platform`` map of start-anchored regular expressions to values;
* ``transforms/test/other.py`` -- the source list of tier-1 platforms.

YAML needs a parser, so the configuration files (a handful per revision) are
parsed by a small Python function inside ``mapInPandas``; everything after that
(rule matching, cross products per revision, joins and verdicts) is Spark
expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import platform_family
from fleetlens.sources.tables import distinct_rows

CONFIG_ROOT = "ci"

CONFIG_SCHEMA = (
    "revision string, path string, doc string, ok boolean, entry string, ordinal int, "
    "members array<string>, rule_kind string, fixed_tier int, "
    "patterns array<struct<pattern:string,tier:int>>, default_tier int, "
    "variant_tier int, condition string, is_string boolean, suffix string"
)

_FIELDS = [f.split()[0] for f in CONFIG_SCHEMA.replace("array<struct<pattern:string,tier:int>>", "x")
           .split(", ")]


def _int_or_none(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _config_rows(revision: str, path: str, doc: str, content: str):
    """Rows describing one configuration file (a small per-file helper)."""
    import yaml

    base = dict.fromkeys(_FIELDS)
    base.update(revision=revision, path=path, doc=doc)
    try:
        data = yaml.safe_load(content)
    except Exception:
        yield {**base, "ok": False}
        return
    if doc == "platforms":
        if isinstance(data, dict):
            for i, key in enumerate(data):
                yield {**base, "ok": True, "entry": str(key), "ordinal": i}
        else:
            yield {**base, "ok": data is None}
        return
    if not isinstance(data, dict):
        yield {**base, "ok": data is None}
        return
    for i, (key, value) in enumerate(data.items()):
        row = {**base, "ok": True, "entry": str(key), "ordinal": i}
        if doc == "sets":
            if isinstance(value, list):
                yield {**row, "members": [str(m) for m in value]}
        elif doc == "kinds":
            if key == "task-defaults" or not isinstance(value, dict) or "tier" not in value:
                continue
            tier = value["tier"]
            if _int_or_none(tier) is not None:
                yield {**row, "rule_kind": "fixed", "fixed_tier": tier}
            elif isinstance(tier, dict) and isinstance(tier.get("by-test-platform"), dict):
                keyed = tier["by-test-platform"]
                patterns = [{"pattern": str(p), "tier": _int_or_none(v)} for p, v in keyed.items() if p != "default"]
                yield {**row, "rule_kind": "by_platform", "patterns": patterns,
                       "default_tier": _int_or_none(keyed.get("default"))}
            else:
                yield {**row, "rule_kind": "other"}
        elif doc == "variants":
            if not isinstance(value, dict):
                continue
            replace = value.get("replace")
            if not isinstance(replace, dict) or "tier" not in replace:
                continue
            when = value.get("when")
            cond = when.get("$eval", "always") if isinstance(when, dict) else "always"
            is_string = isinstance(cond, str)
            text = cond if is_string else json.dumps(cond, default=str)
            suffix = value.get("suffix")
            yield {**row, "variant_tier": _int_or_none(replace["tier"]), "condition": text,
                   "is_string": is_string, "suffix": str(suffix) if suffix is not None else str(key)}


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for revision, path, doc, content in zip(pdf["revision"], pdf["path"], pdf["doc"], pdf["content"]):
            out.extend(_config_rows(revision, path, doc, content))
        yield pd.DataFrame(out, columns=_FIELDS, dtype=object)


def config_files(source_files: DataFrame, root: str = CONFIG_ROOT) -> DataFrame:
    """The YAML configuration files of each revision, labelled by document kind."""
    p = F.col("path")
    source_files = source_files.where(p.startswith(f"{root}/") & p.endswith(".yml"))  # plain conditions reach the scan
    doc = (F.when(p == f"{root}/test-platforms.yml", "platforms")
           .when(p == f"{root}/test-sets.yml", "sets")
           .when(p == f"{root}/variants.yml", "variants")
           .when(p.rlike(rf"^{root}/kinds/test/[^/]+\.yml$") & (p != f"{root}/kinds/test/kind.yml"), "kinds"))
    return (distinct_rows(source_files, "source_files").select("revision", "path", doc.alias("doc"), "content")
            .where(F.col("doc").isNotNull()))


def config_entries(source_files: DataFrame, root: str = CONFIG_ROOT) -> DataFrame:
    """Parsed configuration entries (see ``CONFIG_SCHEMA``); ``ok`` is false for unparseable files."""
    return config_files(source_files, root).mapInPandas(_parse_batches, CONFIG_SCHEMA)


def tier1_platforms(source_files: DataFrame, root: str = CONFIG_ROOT) -> DataFrame:
    """Tier-1 platforms listed in the test transform source, in order from position 0.

    The list is the first ``if task["test-platform"] in [`` block, up to a line
    holding ``]:``; every non-empty double-quoted string in it is a platform.
    """
    files = distinct_rows(source_files, "source_files").where(F.col("path") == f"{root}/transforms/test/other.py")
    block = F.regexp_extract("content", r'(?sU)if task\["test-platform"\] in \[\s*\n(.*?)\n\s*\]:', 1)
    return (files.select("revision", F.posexplode(F.regexp_extract_all(block, F.lit(r'"([^"]+)"'), 1))
                         .alias("position", "platform"))
            .select("revision", F.col("position").cast("int").alias("position"), "platform"))


def test_platforms(entries: DataFrame, tier1: DataFrame) -> DataFrame:
    """Configured test platforms with OS family, tier-1 flag and default tier."""
    platforms = (entries.where((F.col("doc") == "platforms") & F.col("entry").isNotNull())
                 .select("revision", F.col("entry").alias("platform")).distinct())
    t1 = tier1.select("revision", "platform").distinct().withColumn("tier1", F.lit(True))
    return (platforms.join(t1, ["revision", "platform"], "left")
            .select("revision", "platform", platform_family("platform").alias("os_family"),
                    F.coalesce("tier1", F.lit(False)).alias("tier1"),
                    F.when(F.col("tier1"), 1).otherwise(2).cast("int").alias("default_tier")))


def suite_tier_rules(entries: DataFrame) -> DataFrame:
    """Tier rule of each suite; when several kind files set one, the greatest path wins."""
    rules = entries.where((F.col("doc") == "kinds") & F.col("rule_kind").isNotNull())
    w = Window.partitionBy("revision", "entry").orderBy(F.col("path").desc())
    return (rules.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("revision", F.col("entry").alias("suite"), "path", "rule_kind", "fixed_tier",
                    "patterns", "default_tier"))


def variant_rules(entries: DataFrame) -> DataFrame:
    """Variants that force a tier, with condition and suffix."""
    return (entries.where((F.col("doc") == "variants") & F.col("is_string").isNotNull())
            .select("revision", F.col("entry").alias("variant"), F.col("variant_tier").alias("tier"),
                    "condition", "is_string", "suffix"))


def suite_catalog(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Suites of a revision: members of the test-set lists and suites with a tier rule."""
    members = (entries.where((F.col("doc") == "sets") & F.col("members").isNotNull())
               .select("revision", F.explode("members").alias("suite"))
               .groupBy("revision", "suite").agg(F.lit(True).alias("in_test_sets")))
    ruled = rules.select("revision", "suite", F.lit(True).alias("has_tier_rule"))
    return (members.join(ruled, ["revision", "suite"], "full")
            .select("revision", "suite", F.coalesce("in_test_sets", F.lit(False)).alias("in_test_sets"),
                    F.coalesce("has_tier_rule", F.lit(False)).alias("has_tier_rule")))


def _first_matching_tier(patterns: Column, platform: Column) -> Column:
    """Tier of the first pattern matching the platform's start (NULL if none, or non-integer)."""
    hits = F.filter(patterns, lambda p: F.regexp_like(platform, F.concat(F.lit("^(?:"), p["pattern"], F.lit(")"))))
    return F.get(hits, 0)["tier"]


def tier_matrix(catalog: DataFrame, platforms: DataFrame, rules: DataFrame) -> DataFrame:
    """Tier of every catalogued suite on every test platform of its revision.

    The matrix is the full suite x platform product of each revision (both are
    configuration-sized). A fixed rule gives its tier; a by-platform rule the
    tier of its first matching pattern when that is an integer, else its
    integer default; otherwise 1 on a tier-1 platform and 2 elsewhere.
    """
    cells = (catalog.select("revision", "suite")
             .join(platforms.select("revision", "platform", "default_tier"), "revision")
             .join(rules.select("revision", "suite", "rule_kind", "fixed_tier", "patterns",
                                F.col("default_tier").alias("rule_default")), ["revision", "suite"], "left"))
    matched = _first_matching_tier(F.col("patterns"), F.col("platform"))
    tier = (F.when(F.col("rule_kind") == "fixed", F.col("fixed_tier"))
            .when(F.col("rule_kind") == "by_platform",
                  F.coalesce(matched, F.col("rule_default"), F.col("default_tier")))
            .otherwise(F.col("default_tier")))
    return cells.select("revision", "suite", "platform", tier.cast("int").alias("tier"))


def never_tier1_suites(catalog: DataFrame, matrix: DataFrame) -> DataFrame:
    """Catalogued suites with tier 2 or worse on every platform (all, without platforms)."""
    tier1 = matrix.where(F.col("tier") < 2).select("revision", "suite")
    return catalog.select("revision", "suite").join(tier1, ["revision", "suite"], "left_anti")


# Tokens naming suites (try names) and platforms in a variant condition.
SUITE_TOKEN_PATTERNS = (
    r'(?U)"([\w-]+)"\s*(?:==|in)\s*task\["try-name"\]',
    r'(?U)task\["try-name"\]\s*(?:==|in)\s*"([\w-]+)"',
)
PLATFORM_TOKEN_PATTERNS = (
    r'(?U)"(\w+)"\s+in\s+task\["test-platform"\]',
    r'task\["test-platform"\]\s*==\s*"([^"]+)"',
)


def _tokens(cond: Column, patterns) -> Column:
    return F.concat(*[F.regexp_extract_all(cond, F.lit(p), 1) for p in patterns])


def verdict(condition: Column, is_string: Column, suite: Column, platform: Column | None = None) -> Column:
    """Whether a variant applies: ``yes``, ``no``, ``likely`` or ``maybe``.

    Non-string conditions are ``maybe`` and ``always`` is ``yes``. When the
    condition names suites (try names) and none is a substring of the suite it
    is ``no``; likewise for platform tokens when a platform is given. A matched
    token gives ``likely`` unless the condition contains ``!`` or ``not`` (any
    case), which gives ``maybe``.
    """
    suite_tokens = _tokens(condition, SUITE_TOKEN_PATTERNS)
    suite_hit = F.exists(suite_tokens, lambda t: F.instr(suite, t) > 0)
    checks = F.size(suite_tokens) > 0
    expr = (F.when(~is_string, F.lit("maybe"))
            .when(condition == "always", F.lit("yes"))
            .when((F.size(suite_tokens) > 0) & ~suite_hit, F.lit("no")))
    if platform is not None:
        plat_tokens = _tokens(condition, PLATFORM_TOKEN_PATTERNS)
        plat_hit = F.exists(plat_tokens, lambda t: F.instr(platform, t) > 0)
        expr = expr.when((F.size(plat_tokens) > 0) & ~plat_hit, F.lit("no"))
        checks = checks | (F.size(plat_tokens) > 0)
    negated = condition.contains("!") | F.lower(condition).contains("not")
    return expr.when(checks & ~negated, F.lit("likely")).otherwise(F.lit("maybe"))


def variant_applicability(variants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Verdict of every tier-forcing variant for every catalogued suite."""
    pairs = variants.join(catalog.select("revision", "suite"), "revision")
    return pairs.select("revision", "variant", "suite",
                        verdict(F.col("condition"), F.col("is_string"), F.col("suite")).alias("verdict"))


def variant_platform_applicability(variants: DataFrame, catalog: DataFrame, platforms: DataFrame) -> DataFrame:
    """Verdict of every tier-forcing variant per suite and platform."""
    triples = (variants.join(catalog.select("revision", "suite"), "revision")
               .join(platforms.select("revision", "platform"), "revision"))
    return triples.select("revision", "variant", "suite", "platform",
                          verdict(F.col("condition"), F.col("is_string"), F.col("suite"), F.col("platform"))
                          .alias("verdict"))


def effective_tiers(matrix: DataFrame, variants: DataFrame, applicability: DataFrame, variant: str) -> DataFrame:
    """Matrix tiers with one variant active where it applies (verdict yes or likely)."""
    v = variants.where((F.col("variant") == variant) & F.col("tier").isNotNull()) \
        .select("revision", F.col("tier").alias("_vtier"))
    a = applicability.where((F.col("variant") == variant) & F.col("verdict").isin("yes", "likely")) \
        .select("revision", "suite", F.lit(True).alias("_applies"))
    joined = matrix.join(v, "revision", "left").join(a, ["revision", "suite"], "left")
    applied = F.col("_vtier").isNotNull() & F.coalesce(F.col("_applies"), F.lit(False))
    return joined.select("revision", "suite", "platform",
                         F.when(applied, F.col("_vtier")).otherwise(F.col("tier")).cast("int").alias("tier"),
                         applied.alias("variant_applied"))


def revision_tier_changes(old_matrix: DataFrame, new_matrix: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cells added, removed or changed in tier between the tier matrices of earlier and later checkouts.

    ``pairs`` names the ``parent`` that each later ``revision`` is compared with.
    """
    key = ["parent", "revision", "suite", "platform"]
    old = (old_matrix.withColumnRenamed("revision", "parent").join(pairs, "parent")
           .select(*key, F.col("tier").alias("old_tier"), F.lit(True).alias("in_old")))
    new = new_matrix.join(pairs, "revision").select(*key, F.col("tier").alias("new_tier"), F.lit(True).alias("in_new"))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(~F.col("old_tier").eqNullSafe(F.col("new_tier")), "changed"))
    return (old.join(new, key, "full").select(*key, "old_tier", "new_tier", change.alias("change"))
            .where("change IS NOT NULL"))
