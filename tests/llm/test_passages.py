from __future__ import annotations

import hashlib
import random

import pytest

from fleetlens.llm import passages


def plain_removal(texts):
    """Look up every string of 50 bytes in all documents with a smaller id."""
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k in gone and k - 1 not in gone for k in range(len(data)))
        result[i] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("rows_at_once", ["3", "10000"])
def test_matches_a_plain_lookup(spark, documents, rows_at_once):
    """Documents judged together, and documents that only meet after the shuffle."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (49, 50, 51, 80, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 3000, "ab" * 60, "x" * 51]
    for _ in range(60):
        texts.append("".join(rng.choice([*shared, prose(rng.choice([3, 60]))]) for _ in range(rng.choice([1, 4]))))
    texts = {200 - 3 * i: t for i, t in enumerate(texts)}
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        got = {r["doc_id"]: tuple(r)[1:5] for r in passages.remove_repeated_passages(
            documents([(i, t, None, None) for i, t in texts.items()])).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == plain_removal(texts)


def test_rows_with_the_same_or_no_id(documents):
    text = "the same long passage stands in each of these rows, word for word"
    rows = [(1, text, None, None), (1, text, None, None), (1, "more: " + text, None, None), (None, text, None, None),
            (2, text, None, None)]
    got = sorted(((r["doc_id"], r["n_removed"]) for r in passages.remove_repeated_passages(documents(rows)).collect()), key=str)
    assert got == [(1, 0), (1, 0), (1, 0), (2, len(text)), (None, 0)]


def test_empty_table(documents):
    assert passages.remove_repeated_passages(documents([])).count() == 0
