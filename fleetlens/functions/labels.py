"""Column expressions that label rows: pools, platforms, OS families, releases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNTAGGED = "(untagged)"
POOL_TAG = "worker-pool-id"

# The four OS names used by manifest skip conditions, in this order.
SKIP_OS = ("linux", "win", "mac", "android")

# Platform-name prefixes and the OS family each one names.
PLATFORM_FAMILIES = (("linux", "Linux"), ("windows", "Windows"), ("macosx", "macOS"),
                     ("android", "Android"))

# OS family -> the OS name manifest skip conditions use for it.
FAMILY_SKIP_OS = {"Linux": "linux", "Windows": "win", "macOS": "mac", "Android": "android"}

# Accepted spellings (compared lower-cased) of each OS family.
FAMILY_ALIASES = {
    "linux": "Linux", "lin": "Linux",
    "windows": "Windows", "win": "Windows",
    "macos": "macOS", "mac": "macOS", "osx": "macOS",
    "android": "Android", "andr": "Android",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value(tags: str | Column, key: str) -> Column:
    """Value of ``key`` in a tag map; NULL for a NULL map or a missing key."""
    return F.try_element_at(col(tags), F.lit(key))


def pool_from_tags(tags: str | Column = "tags") -> Column:
    """Worker pool of a billing row: the ``worker-pool-id`` tag, or ``(untagged)``
    when the map is NULL, the key is missing or the value is empty."""
    return F.coalesce(F.nullif(tag_value(tags, POOL_TAG), F.lit("")), F.lit(UNTAGGED))


def pool_or_unknown(queue: str | Column = "task_queue_id") -> Column:
    """Pool of a task for push breakdowns: its queue id, or ``unknown``."""
    return F.coalesce(col(queue), F.lit("unknown"))


def provisioner(queue: str | Column) -> Column:
    """Part of a queue id before its first ``/``; NULL without a ``/``."""
    q = col(queue)
    return F.when(F.instr(q, "/") > 0, F.substring_index(q, "/", 1))


def worker_type(queue: str | Column) -> Column:
    """Part of a queue id after its first ``/``; NULL without a ``/``."""
    q = col(queue)
    pos = F.instr(q, "/")
    return F.when(pos > 0, q.substr(pos + 1, F.length(q)))


def task_suite(tags: str | Column = "tags") -> Column:
    """Suite of a task: tag ``test_suite``, else ``kind``, else ``other``.

    NULL counts as absent; an empty string is kept as it is."""
    t = col(tags)
    return F.coalesce(t.getField("test_suite"), t.getField("kind"), F.lit("other"))


def platform_family(platform: str | Column) -> Column:
    """OS family of a test platform by case-sensitive name prefix, else ``Other``."""
    p = col(platform)
    expr = None
    for prefix, family in PLATFORM_FAMILIES:
        cond = p.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("Other"))


def family_from_alias(alias: str) -> str | None:
    """OS family named by a user-supplied alias (case-insensitive), or None."""
    return FAMILY_ALIASES.get((alias or "").strip().lower())


def family_skip_os(family: str | Column) -> Column:
    """Skip-condition OS name of an OS family column (NULL for ``Other``)."""
    f = col(family)
    expr = None
    for fam, short in FAMILY_SKIP_OS.items():
        expr = F.when(f == fam, F.lit(short)) if expr is None else expr.when(f == fam, F.lit(short))
    return expr


# End-of-life OS releases: (os, version test, label). Windows versions match
# exactly; Darwin kernel versions match by prefix.
EOL_RELEASES = (
    ("Windows_NT", "exact", "6.1", "Windows 7"),
    ("Windows_NT", "exact", "6.3", "Windows 8.1"),
    ("Darwin", "prefix", "16.", "macOS 10.12 Sierra"),
    ("Darwin", "prefix", "17.", "macOS 10.13 High Sierra"),
    ("Darwin", "prefix", "18.", "macOS 10.14 Mojave"),
)


def eol_label(os_col: str | Column = "os", version: str | Column = "os_version") -> Column:
    """Name of the end-of-life OS release of a client row, NULL for others."""
    o, v = col(os_col), col(version)
    expr = None
    for os_name, test, value, label in EOL_RELEASES:
        match = (v == value) if test == "exact" else v.startswith(value)
        cond = (o == os_name) & match
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def app_major_version(version: str | Column = "app_version") -> Column:
    """Leading digits of an app version as an integer; NULL without them."""
    digits = F.regexp_extract(col(version), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def manifest_suite(path: str | Column = "path") -> Column:
    """Suite of a test manifest from its lower-cased file name.

    First hit wins: xpcshell; browser -> mochitest-browser-chrome; mochitest ->
    mochitest-plain; chrome -> mochitest-chrome; a11y -> mochitest-a11y;
    reftest; crashtest. Otherwise the file name without ``.toml``.
    """
    name = F.lower(F.substring_index(col(path), "/", -1))
    rules = (("xpcshell", "xpcshell"), ("browser", "mochitest-browser-chrome"),
             ("mochitest", "mochitest-plain"), ("chrome", "mochitest-chrome"),
             ("a11y", "mochitest-a11y"), ("reftest", "reftest"), ("crashtest", "crashtest"))
    expr = None
    for needle, suite in rules:
        cond = name.contains(needle)
        expr = F.when(cond, F.lit(suite)) if expr is None else expr.when(cond, F.lit(suite))
    return expr.otherwise(F.replace(name, F.lit(".toml"), F.lit("")))


def whole_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MILLISECOND", col(start), col(end))


# Exact type money is summed in.
MONEY = "decimal(38,12)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, returned as double.

    Adding as DECIMAL makes the result independent of partitioning and row
    order, so reruns and repartitioned inputs agree to the last digit."""
    return F.sum(col(c).cast(MONEY)).cast("double")


def json_object(text: str | Column) -> Column:
    """Parsed JSON object of a text column; NULL when not a valid JSON object."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(c))
