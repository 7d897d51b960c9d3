"""Skip conditions as logic: hand-worked conditions, random expressions and whole checkouts."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.operators import manifests, skip_logic
from fleetlens.plans import coverage_reports

ALL = len(skip_logic.TRAITS)
# (system, debug, asan, tsan, ccov) of a few platforms.
WIN, WIN_DEBUG, LINUX_ASAN, OTHER = (("win", 0, 0, 0, 0), ("win", 1, 0, 0, 0), ("linux", 0, 1, 0, 0), (None, 0, 0, 0, 0))


def verdict(condition, platform):
    return skip_logic.evaluate(condition)[skip_logic.TRAITS.index(platform)]


@pytest.mark.parametrize("condition,expected", [
    # Made-up conditions with their value on WIN, WIN_DEBUG, LINUX_ASAN and OTHER.
    ("os == 'win'", (True, True, False, False)),
    ("!(os == 'win')", (False, False, True, True)),
    ("os != 'win' && asan", (False, False, True, False)),
    ("!os=='win'||debug", (False, True, True, True)),
    ("debug || os == 'linux' && asan", (False, True, True, False)),
    ("(debug || os == 'linux') && !asan", (False, True, False, False)),
    ("os == 'solaris'", (False, False, False, None)),
    ("os != 'solaris'", (True, True, True, None)),
    ("bits == 64 && os == 'win'", (None, None, False, False)),
    ("bits == 64 || os == 'win'", (True, True, None, None)),
    ("os_version >= '10.15' || true", (True,) * 4),
    ("!headless", (None,) * 4), ("false", (False,) * 4), ("Debug", (None,) * 4), ('os == "win"', (True, True, False, False)),
    # Not conditions at all: unknown everywhere, whatever their parts say.
    *[(text, (None,) * 4) for text in ("os", "os = 'win'", "true &&", "(true", "true)", "true false", "os == win || true", "",
                                       "true & true", "! && true", "debug == 1", "os < 'win' || true", "bits == 64x || true")],
    ("(" * 50_000 + "true" + ")" * 50_000, (True,) * 4),
])
def test_conditions_worked_out_by_hand(condition, expected):
    assert tuple(verdict(condition, p) for p in (WIN, WIN_DEBUG, LINUX_ASAN, OTHER)) == expected


ATOMS = {"os == 'mac'": lambda t: t[0] == "mac", "os != 'linux'": lambda t: t[0] != "linux", "debug": lambda t: t[1],
         "tsan": lambda t: t[3], "ccov": lambda t: t[4], "true": lambda t: True, "false": lambda t: False,
         "fission": None, "bits < 64": None, "os == 'beos'": lambda t: None if t[0] is None else False}
TREES = st.recursive(st.sampled_from(sorted(ATOMS)).map(lambda a: ("atom", a)),
                     lambda inner: st.tuples(st.just("!"), inner) | st.tuples(st.sampled_from(["&&", "||"]), inner, inner))


def possible(tree, traits):
    """The values that a tree can take if every unknown part may be true or false."""
    if tree[0] == "atom":
        value = ATOMS[tree[1]] and ATOMS[tree[1]](traits)
        return {True, False} if value is None else {bool(value)}
    sides = [possible(t, traits) for t in tree[1:]]
    if tree[0] == "!":
        return {not v for v in sides[0]}
    return {(a and b) if tree[0] == "&&" else (a or b) for a in sides[0] for b in sides[1]}


def text_of(tree, outer=0):
    if tree[0] == "atom":
        return tree[1]
    binds = {"||": 1, "&&": 2, "!": 3}[tree[0]]
    parts = [text_of(t, binds) for t in tree[1:]]
    text = "!" + parts[0] if tree[0] == "!" else f"{parts[0]}{tree[0]} {parts[1]}"
    return f"({text})" if binds < outer else text


@given(TREES)
def test_random_expressions(tree):
    for traits, value in zip(skip_logic.TRAITS, skip_logic.evaluate(text_of(tree))):
        seen = possible(tree, traits)
        assert value == (None if len(seen) == 2 else seen.pop())


def test_platforms_of_a_checkout(spark):
    files = [("r1", "t/browser.toml", "[DEFAULT]\nskip-if = [\"os == 'android'\"]\n[\"a.js\"]\nskip-if = [\n"
              "  \"!(os == 'win')\",\n  \"bits == 32\",\n]\n[\"b.js\"]\n[\"c.js\"]\nskip-if = [\"debug && asan\"]\n"),
             ("r2", "t/chrome.toml", "[\"d.js\"]\nskip-if = [\"true\"]\n")]
    conditions = manifests.skip_conditions(spark.createDataFrame(files, "revision string, path string, content string"))
    platforms = spark.createDataFrame([("r1", "windows11-64/opt", "Windows"), ("r1", "linux64-asan/debug", "Linux"),
                                       ("r1", "fuchsia/opt", "Other")], "revision string, platform string, os_family string")
    found = {(r.revision, r.section): (r.suite, r.skipped, r.maybe)
             for r in skip_logic.platform_skips(conditions, platforms).collect()}
    assert found == {("r1", "DEFAULT"): ("mochitest-browser-chrome", [], []),
                     ("r1", "a.js"): ("mochitest-browser-chrome", ["fuchsia/opt", "linux64-asan/debug"], ["windows11-64/opt"]),
                     ("r1", "c.js"): ("mochitest-browser-chrome", ["linux64-asan/debug"], []),
                     ("r2", "d.js"): ("mochitest-chrome", [], [])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    """Every platform of every section, judged one condition at a time."""
    base = os.path.join(data_root, folder)
    platforms = [r.asDict() for r in coverage_reports.test_platforms(spark, base).collect()]
    expected = {}
    for c in coverage_reports.skip_conditions(spark, base).collect():
        seen = expected.setdefault((c.revision, c.path, c.section), (set(), set()))
        for p in (p for p in platforms if p["revision"] == c.revision):
            name = p["platform"]
            system = {"Linux": "linux", "Windows": "win", "macOS": "mac", "Android": "android"}.get(p["os_family"])
            value = verdict(c.condition, (system, name.endswith("/debug"), *(w in name for w in ("asan", "tsan", "ccov"))))
            if value is not False:
                seen[value is None].add(name)
    found = coverage_reports.platform_skips(spark, base).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        skipped, maybe = expected[r.revision, r.path, r.section]
        assert (r.skipped, r.maybe) == (sorted(skipped), sorted(maybe - skipped))
