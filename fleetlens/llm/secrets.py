"""Secrets in texts: single patterns, and credentials whose parts stand near each other.

Some parts of a credential say little alone: a user or client identifier, a long
random string, the address of a service. They are reported only where they
complete each other: an identifier and a secret whose scopes overlap, and then
also the addresses in that scope. One value can't be both parts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

SCOPE_CHARS = 300  # parts at most this far apart can belong to one credential

# Reported wherever they stand: kind, pattern, the group whose length counts, its least length.
SINGLE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")

# Parts of a credential that are reported only together.
_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client|access_?key|key)_?(?:id)?["']?\x20*[:=]\x20*["']?"""
                         r"""[A-Za-z0-9@._-]{3,}""", re.IGNORECASE | re.ASCII)
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+")


def single_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each single pattern; too short ones are dropped."""
    lower = text.lower()
    assigned = any(word in lower for word in ("passw", "secret", "token", "apikey", "api_key"))
    return [(kind, m.start(), m.end()) for kind, pattern, group, least in SINGLE
            if kind != "assign" or assigned  # cheap test first: without a name nothing is assigned
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _looks_random(value: str) -> bool:
    return bool(re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value))


class _Spans:
    """Spans by their starts and ends, for questions about their surroundings in logarithmic time."""

    def __init__(self, spans: Iterable[Span]) -> None:
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.ends = sorted(end for _, end in ordered)
        self.reach = list(accumulate((end for _, end in ordered), max))  # the last end of the spans so far

    def touch(self, start: int, end: int) -> bool:
        """Whether some span has a character in ``start:end``."""
        at = bisect_left(self.starts, end)
        return at > 0 and self.reach[at - 1] > start

    def beside(self, start: int, end: int) -> bool:
        """Whether some span ends shortly before ``start`` or begins shortly after ``end``."""
        before, after = bisect_left(self.ends, start - SCOPE_CHARS), bisect_left(self.starts, end)
        return (before < len(self.ends) and self.ends[before] <= start
                or after < len(self.starts) and self.starts[after] <= end + SCOPE_CHARS)


def linked_spans(text: str, single: list[Span]) -> list[Span]:
    """Weak parts that complete a credential; parts inside a ``single`` span aren't repeated."""
    taken = _Spans(single)

    def free(kind: str, pattern: re.Pattern[str]) -> list[Span]:
        return [(kind, m.start(), m.end()) for m in pattern.finditer(text) if not taken.touch(m.start(), m.end())]

    secrets = [s for s in single if s[0] != "access"]
    secrets += [s for s in free("random", _RANDOM) if _looks_random(text[s[1]:s[2]])]
    if not secrets:
        return []
    identifiers = [s for s in single if s[0] == "access"]
    if ":" in text or "=" in text:
        identifiers += free("identifier", _IDENTIFIER)
    to_secrets, to_identifiers = _Spans(secrets), _Spans(identifiers)
    found = [s for s in secrets if to_identifiers.beside(*s[1:])] + [s for s in identifiers if to_secrets.beside(*s[1:])]
    if found and "://" in text:
        parts = _Spans(found)
        found += [e for e in free("endpoint", _ENDPOINT) if parts.touch(e[1] - SCOPE_CHARS - 1, e[2] + SCOPE_CHARS + 1)]
    return [s for s in found if s[0] in ("identifier", "random", "endpoint")]


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Single spans and linked spans of a whole text, in code points, end exclusive, in order."""
    text = text or ""
    single = single_spans(text)
    order: Callable[[Span], tuple[int, int]] = lambda s: (s[1], KINDS.index(s[0]))
    return sorted(single, key=order), sorted(linked_spans(text, single), key=order)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str | None) -> str | None:
    """The text with every secret part replaced by ``[kind]``; service addresses stay readable."""
    single, linked = find_secrets(text)
    out, done = [], 0
    for kind, start, end in sorted((s for s in single + linked if s[0] != "endpoint"), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redacted(text: Column) -> Column:
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return clean.asNondeterministic()(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_assign, n_access, n_hex, n_linked, base_sha256, spans``.

    ``spans`` lists all findings as ``kind:start:end``, ordered by start and then
    kind; ``base_sha256`` is the SHA-256 of the single findings' list. A NULL text
    counts as empty; repeated rows stay; other columns are ignored.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                single, linked = find_secrets(text)
                kinds = [s[0] for s in single]
                spans = sorted(single + linked, key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append((*(kinds.count(k) for k in KINDS[:3]), len(linked),
                             hashlib.sha256(_listed(single).encode()).hexdigest(), _listed(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"])

    return docs.select(id_col, scan.asNondeterministic()(text_col).alias("found")).select(id_col, "found.*")
