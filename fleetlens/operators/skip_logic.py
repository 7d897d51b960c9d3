"""Skip conditions of test manifests as three-valued logic over platforms.

What a condition can say about a platform depends on its operating system and on
a few words in its name. So each condition is evaluated once for every
combination of these traits, and the platforms look their own combination up.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlens.functions.labels import SKIP_OS, family_skip_os

BUILD_WORDS = ("debug", "asan", "tsan", "ccov")
SYSTEMS = (*SKIP_OS, None)  # None: a platform of another family
TRAITS = [(system, *(bool(bits >> k & 1) for k in range(len(BUILD_WORDS))))
          for system in SYSTEMS for bits in range(1 << len(BUILD_WORDS))]

_TOKEN = re.compile(r"""\s*(?:(?P<operator>&&|\|\||!(?!=)|[()])
                       |(?P<name>[^\W\d]\w*)(?:\s*(?P<compare>==|!=|<=|>=|<|>)\s*
                          (?:'(?P<single>[^']*)'|"(?P<double>[^"]*)"|(?P<number>-?\d+(?:\.\d+)?)(?![\w.])))?)\s*""", re.VERBOSE)
_BINDS = {"||": 1, "&&": 2, "!": 3}

Verdicts = tuple[bool | None, ...]  # of each combination of traits; None: unknown
UNKNOWN: Verdicts = (None,) * len(TRAITS)


def _term(token: re.Match) -> Verdicts | None:
    """What a name or comparison says; None if it is none that conditions may have."""
    name, compare = token["name"], token["compare"]
    if name == "os":
        text = token["single"] if token["single"] is not None else token["double"]
        if compare not in ("==", "!=") or text is None:
            return None
        known = text in SKIP_OS
        return tuple(None if system is None and not known else (system == text) == (compare == "==")
                     for system, *_ in TRAITS)
    if name in ("true", "false") or name in BUILD_WORDS:
        if compare:
            return None
        return tuple(t[1 + BUILD_WORDS.index(name)] if name in BUILD_WORDS else name == "true" for t in TRAITS)
    return UNKNOWN


def _either(a: bool | None, b: bool | None) -> bool | None:
    return True if a or b else None if a is None or b is None else False


def _both(a: bool | None, b: bool | None) -> bool | None:
    return False if a is False or b is False else None if a is None or b is None else True


def _apply(operator: str, values: list[Verdicts]) -> None:
    last = values.pop()
    if operator == "!":
        values.append(tuple(None if v is None else not v for v in last))
    else:
        values.append(tuple(map(_both if operator == "&&" else _either, values.pop(), last)))


@lru_cache(maxsize=10_000)
def evaluate(condition: str) -> Verdicts:
    """Whether ``condition`` holds, for each of ``TRAITS``; unknown throughout if it can't be read.

    Operators wait on a stack until a looser one or a closing parenthesis comes,
    so that deeply nested conditions need no recursion.
    """
    values: list[Verdicts] = []
    waiting: list[str] = []
    at, after_value = 0, False
    while at < len(condition):
        token = _TOKEN.match(condition, at)
        if not token:
            return UNKNOWN
        at, operator = token.end(), token["operator"]
        if after_value != (operator in ("&&", "||", ")")):
            return UNKNOWN
        if operator is None:
            value = _term(token)
            if value is None:
                return UNKNOWN
            values.append(value)
            after_value = True
        elif operator in ("!", "("):
            waiting.append(operator)
        else:
            while waiting and waiting[-1] != "(" and (operator == ")" or _BINDS[waiting[-1]] >= _BINDS[operator]):
                _apply(waiting.pop(), values)
            if operator == ")":
                if not waiting:
                    return UNKNOWN
                waiting.pop()
            else:
                waiting.append(operator)
                after_value = False
    if not after_value or "(" in waiting:
        return UNKNOWN
    while waiting:
        _apply(waiting.pop(), values)
    return values[0]


@F.pandas_udf(StringType())
def _any_holds(conditions: pd.Series) -> pd.Series:
    """One letter per combination of traits: t(rue), f(alse) or u(nknown)."""
    letters = {True: "t", False: "f", None: "u"}

    def combined(texts) -> str:
        verdicts = (False,) * len(TRAITS)
        for text in texts:
            verdicts = tuple(map(_either, verdicts, evaluate(text)))
        return "".join(map(letters.get, verdicts))

    return conditions.map(combined)


def _trait_number(platform: Column, family: Column) -> Column:
    """Place of a platform's combination in ``TRAITS``."""
    system = F.coalesce(F.array_position(F.array(*map(F.lit, SKIP_OS)), family_skip_os(family)) - 1, F.lit(len(SKIP_OS)))
    words = [platform.endswith("/debug"), *(platform.contains(w) for w in BUILD_WORDS[1:])]
    bits = sum((w.cast("int") * (1 << k) for k, w in enumerate(words)), F.lit(0))
    return (system * (1 << len(BUILD_WORDS)) + bits).cast("int")


def platform_skips(conditions: DataFrame, platforms: DataFrame) -> DataFrame:
    """Platforms on which each section with conditions is skipped, and those on which it may be.

    ``conditions`` are those of ``manifests.skip_conditions``, ``platforms`` those
    of ``tiers.test_platforms``. A section is skipped where any of its conditions
    holds; ``maybe`` lists the platforms where none holds but one is unknown.
    """
    sections = (conditions.groupBy("revision", "path", "section", "suite")
                .agg(_any_holds(F.array_sort(F.collect_set("condition"))).alias("verdicts")))
    listed = platforms.groupBy("revision").agg(F.array_sort(F.collect_list(F.struct(
        "platform", _trait_number(F.col("platform"), F.col("os_family")).alias("trait")))).alias("platforms"))

    def where(letter: str) -> Column:
        found = F.filter("platforms", lambda p: F.substring(F.col("verdicts"), p["trait"] + 1, F.lit(1)) == letter)
        return F.coalesce(F.transform(found, lambda p: p["platform"]), F.array().cast("array<string>"))

    return (sections.join(listed, "revision", "left")
            .select("revision", "path", "section", "suite", where("t").alias("skipped"), where("u").alias("maybe")))
