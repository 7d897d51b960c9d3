"""Ranked search agrees with scoring every document, on tables and on small made-up texts."""

import math
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm import ranked_search as search
from tests.conftest import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def score_all(docs, asked, k):
    """Every document scored for every query, without an index."""
    texts = [(key, terms(text)) for key, text in docs]
    texts = [(key, words) for key, words in texts if words]
    total = sum(len(words) for _, words in texts)
    out = set()
    for query in {q for q, _ in asked}:
        wanted = {t for q, text in asked if q == query for t in terms(text)}
        hits = []
        for key, words in texts:
            length = 50 + 50 * len(words) * len(texts) // total
            score = 0
            for t in wanted & set(words):
                holding, tf = sum(t in w for _, w in texts), words.count(t)
                weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * length))
            if score > 0:
                hits.append((-score, key is not None, key))
        out |= {(query, rank, hit[2], -hit[0]) for rank, hit in enumerate(sorted(hits)[:k], 1)}
    return out


# Made-up texts: repeated documents, a NULL id, a NULL text, one without terms, letters outside ASCII, a long one.
DOCS = [(5, "red fox"), (2**60 + 1, "Red fox, red fox"), (None, "fox ÉTÉ x1"), (7, None), (8, "... \u0085"), (5, "red fox"),
        (9, "a b c red " * 300), (3, "été fox\x00hen"), (1, "hen hen a"), (4, "red fox")]
ASKED = [(1, "RED fox"), (2, "ÉTÉ Été"), (None, "hen a b"), (1, "hen"), (3, "unheard of"), (4, None)]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_odd_rows(spark, k):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, rank string, score int").repartition(3)
    asked = spark.createDataFrame(ASKED, "item_id int, text string")
    found = search.rank_documents(docs, asked, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == score_all(DOCS, ASKED, k) and len({r[:2] for r in rows}) == len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    asked = spark.createDataFrame([(1, "red")], "item_id int, text string")
    assert search.rank_documents(docs, asked).count() == 0
    assert search.rank_documents(spark.createDataFrame([("a", "red")], docs.schema), asked.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(queries.benchmark_search(spark, base), base, search.RANKED_SEARCH_SQL)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=6, max_size=6), min_size=1, max_size=12), st.integers(1, 40))
def test_skipping_loses_no_document(table, least):
    """Whatever the scores, a block returns exactly the documents that reach the threshold."""
    import numpy as np

    grid = np.array(table)  # documents by terms, 0 where a document lacks the term
    docs = [np.flatnonzero(column) for column in grid.T]
    scores = [column[at] for column, at in zip(grid.T, docs)]
    both = [np.flatnonzero((a > 0) & (b > 0)) for a, b in zip(grid.T, grid.T[1:])]
    joint = [int((a + b)[at].max(initial=0)) for a, b, at in zip(grid.T, grid.T[1:], both)]
    found, total = search.best_in_block(docs, scores, both, joint, len(grid), least)
    expected = [(k, s) for k, s in enumerate(grid.sum(axis=1).tolist()) if s >= least]
    assert list(zip(found.tolist(), total.tolist())) == expected


def test_pairs_tighten_the_bound():
    assert search.rest_bounds([5, 4, 3], [5, 4])[:3] == [8, 4, 3]  # the terms never meet: 5 + 4 + 3 is 12
    assert search.rest_bounds([5, 4, 3], [9, 7])[:3] == [12, 7, 3]
