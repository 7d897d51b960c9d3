"""Test manifests of source checkouts: tests per suite, skip conditions, skip sets.

``source_files`` holds one row per file of a checkout (``revision, path,
content``). Manifests are the ``*.toml`` files outside ``node_modules`` and
``.git`` (which also excludes ``.github``); the suite of a manifest comes from
its file name. Every line is split on line feeds and stripped of white space.

Skip blocks are found with a line-level state machine expressed as window
functions: each line is turned into an "open", "close" or no event, and the
state after a line is the last event so far (carried forward per file).
The same is done for the section header in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import SKIP_OS, manifest_suite
from fleetlens.sources.tables import distinct_rows

# Python-style strip(): Unicode white space and the ASCII separators 0x1c-0x1f.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
# A section header: "[name]" or ["name"]; the name has no quote or bracket.
HEADER = r'^\["?([^"\]]+)"?\]'
# An inline skip list: at least one character between the brackets.
INLINE_SKIP = r"^skip-if\s*=\s*\[(.+)\]"
QUOTED = r'"([^"]+)"'
# Conditions that name no OS but skip on every OS.
ALL_OS_CONDITIONS = ("true", "debug", "!debug", "asan", "tsan", "verify", "ccov")


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def manifest_files(source_files: DataFrame) -> DataFrame:
    """Manifest files with their suite: ``*.toml`` outside ``node_modules`` and ``.git``."""
    files = distinct_rows(source_files, "source_files")
    p = F.col("path")
    return (files.where(p.endswith(".toml") & ~p.contains("node_modules") & ~p.contains(".git"))
            .select("revision", "path", manifest_suite("path").alias("suite"), "content"))


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """One row per line (numbered from 1) with its stripped text ``s``."""
    return (manifests.select("revision", "path", "suite",
                             F.posexplode(F.split("content", "\n", -1)).alias("pos", "text"))
            .select("revision", "path", "suite", (F.col("pos") + 1).cast("int").alias("line"),
                    strip_ws(F.col("text")).alias("s")))


def _line_events(lines: DataFrame) -> DataFrame:
    s = F.col("s")
    header_like = s.startswith("[") & ~s.startswith("[[")
    name = F.regexp_extract(s, HEADER, 1)
    is_skip = s.startswith("skip-if")
    inline = F.regexp_like(s, F.lit(INLINE_SKIP))
    skip_event = (F.when(header_like, F.lit(False)).when(is_skip & inline, F.lit(False))
                  .when(is_skip, F.lit(True)).when(s == "]", F.lit(False)))
    return lines.select("*", header_like.alias("_header_like"), is_skip.alias("_is_skip"),
                        inline.alias("_inline"),
                        F.when(header_like & (name != ""), name).alias("_section_event"),
                        skip_event.alias("_skip_event"))


def line_context(lines: DataFrame) -> DataFrame:
    """Each line with the section in force and whether a skip block is open after it,
    and whether one was open before it (``open_before``)."""
    ev = _line_events(lines)
    w = Window.partitionBy("revision", "path").orderBy("line")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return ev.select(
        "*",
        F.coalesce(F.last("_section_event", ignorenulls=True).over(upto), F.lit("DEFAULT")).alias("section"),
        F.coalesce(F.last("_skip_event", ignorenulls=True).over(upto), F.lit(False)).alias("in_skip"),
        F.coalesce(F.last("_skip_event", ignorenulls=True).over(before), F.lit(False)).alias("open_before"))


def manifest_line_context(source_files: DataFrame) -> DataFrame:
    """Every manifest line with its section and the skip-block state after it."""
    return (line_context(manifest_lines(manifest_files(source_files)))
            .select("revision", "path", "line", "section", "in_skip"))


def os_targets(cond: Column) -> Column:
    """Sorted distinct OS names a skip condition targets.

    ``os == 'x'`` adds x; ``os != 'x'`` adds the four OS names except x; a whole
    condition of true, debug, !debug, asan, tsan, verify or ccov adds all four.
    Boolean structure is ignored and unknown names are kept.
    """
    four = F.array(*[F.lit(o) for o in SKIP_OS])
    eq = F.regexp_extract_all(cond, F.lit(r"""(?U)os\s*==\s*['"](\w+)['"]"""), 1)
    ne = F.regexp_extract_all(cond, F.lit(r"""(?U)os\s*!=\s*['"](\w+)['"]"""), 1)
    not_x = F.flatten(F.transform(ne, lambda x: F.array_except(four, F.array(x))))
    whole = F.when(strip_ws(cond).isin(*ALL_OS_CONDITIONS), four).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.concat(eq, not_x, whole)))


def skip_conditions(source_files: DataFrame) -> DataFrame:
    """One row per skip condition string, with its line, section, suite and OS targets."""
    manifests = manifest_files(source_files).where(F.col("content").contains("skip-if"))
    ctx = line_context(manifest_lines(manifests))
    s = F.col("s")
    text = (F.when(F.col("_is_skip") & F.col("_inline"), F.regexp_extract(s, INLINE_SKIP, 1))
            .when(F.col("_is_skip"), s)
            .when(F.col("open_before") & ~F.col("_header_like") & (s != "]"), s))
    emitted = ctx.select("revision", "path", "line", "section", "suite", text.alias("_text")) \
        .where(F.col("_text").isNotNull())
    return (emitted.select("revision", "path", "line", "section", "suite",
                           F.posexplode(F.regexp_extract_all("_text", F.lit(QUOTED), 1)).alias("ordinal", "condition"))
            .select("revision", "path", "line", F.col("ordinal").cast("int").alias("ordinal"), "section",
                    "suite", "condition", os_targets(F.col("condition")).alias("os_targets")))


def skip_sets(conditions: DataFrame) -> DataFrame:
    """Union of OS targets per skipped (revision, path, section); empty sets are kept."""
    return (conditions.groupBy("revision", "path", "section", "suite")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("os_targets")))).alias("os_set"))
            .select("revision", "path", "section", "suite", "os_set"))


def manifest_suite_totals(source_files: DataFrame) -> DataFrame:
    """Tests per suite: header lines ``[name]`` / ``["name"]`` other than DEFAULT.

    Every manifest counts, ``[[bin]]``-style lines and repeated headers too.
    """
    lines = manifest_lines(manifest_files(source_files))
    name = F.regexp_extract("s", HEADER, 1)
    return (lines.where((name != "") & (name != "DEFAULT"))
            .groupBy("revision", "suite").agg(F.count(F.lit(1)).alias("tests")))


def skip_changes(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Skipped tests that differ between checkouts and the later ones that follow them.

    ``new_files`` names the ``parent`` revision of each of its own. One row per
    section that is skipped on one side only, or for other systems: ``added``,
    ``changed``, ``lifted`` (the section is still there) or ``removed``.
    """
    key = ["parent", "revision", "path", "section"]
    pairs = (new_files.select("parent", "revision").distinct()
             .join(old_files.select(F.col("revision").alias("parent")).distinct(), "parent", "left_semi"))
    new_files = new_files.join(pairs, ["parent", "revision"], "left_semi").dropDuplicates(["revision", "path"])
    old = (skip_sets(skip_conditions(old_files)).withColumnRenamed("revision", "parent").join(pairs, "parent")
           .select(*key, F.col("suite").alias("old_suite"), F.col("os_set").alias("old_os")))
    new = (skip_sets(skip_conditions(new_files)).join(pairs, "revision")
           .select(*key, F.col("suite").alias("new_suite"), F.col("os_set").alias("new_os")))
    default = new_files.select("revision", "path", F.lit("DEFAULT").alias("section"))
    standing = (manifest_line_context(new_files).select("revision", "path", "section").unionByName(default).distinct()
                .withColumn("stands", F.lit(True)))
    change = (F.when(F.col("old_os").isNull(), "added").when(F.col("new_os").isNotNull(), "changed")
              .when(F.col("stands"), "lifted").otherwise("removed"))
    return (old.join(new, key, "full").where(~F.col("old_os").eqNullSafe(F.col("new_os")))
            .join(standing, ["revision", "path", "section"], "left")
            .select(*key, F.coalesce("new_suite", "old_suite").alias("suite"), "old_os", "new_os", change.alias("change")))
