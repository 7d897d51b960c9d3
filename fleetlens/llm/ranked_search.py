"""Ranked search for the words of many queries, with scores in whole numbers.

The index holds one row per block of documents: its terms and where they occur.
For the terms that the queries ask for, every block also stores the highest score
each can add, and for neighbouring terms of a query the list of documents that have
both, with the highest score the two add together. A search walks through the
blocks and carries each query's lowest useful score along. Bounds combined from
pairs and single terms tell which frequent terms cannot lift a document over it;
documents that have only such terms are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import fresh_dir

BLOCK_TERMS = 4_000_000  # a block is closed once its documents have so many terms
BLOCK_DOCS = 65_536  # so that a place in a block fits 16 bits
QUERY_BYTES = 4_000_000  # queries are answered in groups of about this much text, which every task gets

# Letters of A-Z fold to lower case; ASCII characters that are neither letters nor digits separate terms.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(128)) + bytes(range(128, 256))

RANKED_SEARCH_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
d AS (SELECT doc_id, terms, len(terms) AS n FROM texts WHERE len(terms) > 0),
c AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM d),
tf AS (SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM d) GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, c GROUP BY term, docs),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
s AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total))))::BIGINT
             AS score
      FROM q JOIN tf USING (term) JOIN w USING (term), c GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 50
"""


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_FOLD).split()


class _Codes(dict):
    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code


def _block(ids: list, texts: list[np.ndarray], codes: _Codes) -> dict:
    """A row of the index; ``places`` and ``counts`` hold the documents of each term, one term after the other."""
    lengths = np.array([len(t) for t in texts], np.int64)
    keys = np.concatenate(texts).astype(np.int64) << 16 | np.repeat(np.arange(len(texts)), lengths)
    keys, counts = np.unique(keys, return_counts=True)
    return {"ids": ids, "lengths": lengths, "documents": int((lengths > 0).sum()), "total": int(lengths.sum()),
            "terms": list(codes), "found": np.bincount(keys >> 16, minlength=len(codes)),
            "places": (keys & 0xFFFF).astype("<u2").tobytes(), "counts": counts.astype("<u4").tobytes()}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents, one row per block; NULL texts have no terms."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Places follow the order of the ids: among equal scores the smaller id comes first.
            rows = sorted(zip(batch["key"], batch["text"]), key=lambda row: (row[0]["id"] is not None, row[0]["id"]))
            ids, texts, codes, size = [], [], _Codes(), 0
            for key, text in rows:
                words = terms_of(text)
                ids.append(key)
                texts.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK_TERMS or len(ids) == BLOCK_DOCS:
                    yield pd.DataFrame([_block(ids, texts, codes)])
                    ids, texts, codes, size = [], [], _Codes(), 0
            if ids:
                yield pd.DataFrame([_block(ids, texts, codes)])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    path = fresh_dir(docs.sparkSession, "search_index")
    # Ids travel in a struct: a NULL among plain numbers would turn them all into floating point.
    (docs.select(F.struct(F.col(id_col).alias("id")).alias("key"), text.alias("text"))
     .mapInPandas(blocks, f"ids array<struct<id {dict(docs.dtypes)[id_col]}>>, lengths array<long>, documents long, total long, "
                          "terms array<binary>, found array<long>, places binary, counts binary").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


class Queries(NamedTuple):
    """A group of queries: their terms with weights, and per query its terms, heaviest first."""

    ids: list
    terms: dict[bytes, int]
    weights: np.ndarray
    chosen: list[list[int]]
    pairs: dict[tuple[int, int], int]


def _weigh(index: DataFrame, asked: dict, documents: int) -> Queries:
    """Weigh the terms of ``asked`` (query id -> set of terms) by the share of documents that have them."""
    spark = index.sparkSession
    words = spark.createDataFrame([(bytearray(t),) for t in sorted(set().union(*asked.values()))], "term binary")
    entry = F.explode(F.arrays_zip("terms", "found")).alias("e")
    found = (index.select(entry).select(F.col("e.terms").alias("term"), F.col("e.found").alias("found"))
             .join(words, "term").groupBy("term").agg(F.sum("found").alias("found")).collect())
    weights = {bytes(r.term): math.floor(1000 * math.log((2 * documents + 2) / (2 * r.found + 1))) for r in found}
    order = sorted(weights, key=lambda t: (-weights[t], t))
    terms = {t: k for k, t in enumerate(order)}
    chosen = [sorted(terms[t] for t in ts if t in terms) for ts in asked.values()]
    pairs = {p: k for k, p in enumerate(sorted({p for c in chosen for p in zip(c, c[1:])}))}
    return Queries(list(asked), terms, np.array([weights[t] for t in order], np.int64), chosen, pairs)


def _cut(lists: list[np.ndarray], kind: str) -> tuple[np.ndarray, bytes]:
    return np.array([len(x) for x in lists], np.int64), b"".join(x.astype(kind).tobytes() for x in lists)


def _uncut(sizes: np.ndarray, data: bytes, kind: str) -> list[np.ndarray]:
    values, ends = np.frombuffer(data, kind), list(accumulate(sizes.tolist(), initial=0))
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def pair_lists(index: DataFrame, queries: Queries, documents: int, total: int) -> DataFrame:
    """The stored scores of the queries' terms per block, and the lists of their neighbouring pairs with joint maxima."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                places = _uncut(row.found, row.places, "<u2")
                counts = _uncut(row.found, row.counts, "<u4")
                length = 50 + 50 * np.asarray(row.lengths) * documents // total
                at = {queries.terms[t]: k for k, t in enumerate(row.terms) if t in queries.terms}
                none = np.zeros(0, np.int64)
                docs, scores = [none] * len(queries.terms), [none] * len(queries.terms)
                for term, k in at.items():
                    tf, docs[term] = counts[k].astype(np.int64), places[k]
                    scores[term] = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[docs[term]]))
                both, joint, filled = [], [], None
                dense = np.zeros(len(row.ids), np.int64)
                for a, b in queries.pairs:  # in order, so that the scores of ``a`` are spread out once
                    if a != filled:
                        dense[:] = -1
                        dense[docs[a]] = scores[a]
                        filled = a
                    other = dense[docs[b]]
                    shared = other >= 0
                    both.append(docs[b][shared])
                    joint.append(int((other + scores[b])[shared].max(initial=0)))
                sizes, doc_bytes = _cut(docs, "<u2")
                pair_sizes, pair_bytes = _cut(both, "<u2")
                yield pd.DataFrame([{"ids": row.ids, "sizes": sizes, "docs": doc_bytes, "scores": _cut(scores, "<i8")[1],
                                     "pair_sizes": pair_sizes, "pair_docs": pair_bytes, "pair_max": joint}])

    path = fresh_dir(index.sparkSession, "search_lists")
    (index.select("ids", "lengths", "terms", "found", "places", "counts")
     .mapInPandas(score, f"ids {dict(index.dtypes)['ids']}, sizes array<long>, docs binary, scores binary, "
                         "pair_sizes array<long>, pair_docs binary, pair_max array<long>").write.parquet(path))
    return index.sparkSession.read.parquet(path)


def rest_bounds(maxima: list[int], pair_maxima: list[int]) -> list[int]:
    """For each place in a query, the most that its terms from there on can add to one document.

    ``pair_maxima[k]`` is the most that terms k and k + 1 add together. The bound
    covers the terms by pairs and single terms in the way that gives the least sum.
    """
    rest = [0] * (len(maxima) + 2)
    for k in range(len(maxima) - 1, -1, -1):
        rest[k] = maxima[k] + rest[k + 1]
        if k + 1 < len(maxima):
            rest[k] = min(rest[k], max(pair_maxima[k], maxima[k], maxima[k + 1]) + rest[k + 2])
    return rest


def best_in_block(docs: list[np.ndarray], scores: list[np.ndarray], pair_docs: list[np.ndarray], pair_maxima: list[int],
                  size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a block that reach ``least`` (1 or more) for one query."""
    maxima = [int(s.max(initial=0)) for s in scores]
    rest = rest_bounds(maxima, pair_maxima)
    needed = next(k for k, bound in enumerate(rest) if bound < least)  # a result has one of the terms before it
    if not needed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # With the last needed term alone, a document may need the next term as well.
    paired = needed < len(docs) and maxima[needed - 1] + rest[needed + 1] < least
    done = needed - 1 if paired else needed
    total = np.zeros(size, np.int64)
    for k in range(done):
        total[docs[k]] += scores[k]
    reached = total > 0
    if paired:
        reached[pair_docs[needed - 1]] = True
    found = np.flatnonzero(reached)
    total = total[found]
    for k in range(done, len(docs)):
        useful = total + rest[k] >= least
        found, total = found[useful], total[useful]
        if not len(found):
            break
        if len(docs[k]):
            at = np.minimum(np.searchsorted(docs[k], found), len(docs[k]) - 1)
            total = total + np.where(docs[k][at] == found, scores[k][at], 0)
    useful = total >= least
    return found[useful], total[useful]


def _order(hit: tuple[int, object]) -> tuple:
    return -hit[0], hit[1] is not None, hit[1]


def search(lists: DataFrame, queries: Queries, k: int, id_type: str, query_type: str) -> DataFrame:
    """``query, id, score``: the ``k`` best documents of each query, and others that some task found good."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, object]]] = [[] for _ in queries.ids]
        for batch in batches:
            for row in batch.itertuples():
                docs, scores = _uncut(row.sizes, row.docs, "<u2"), _uncut(row.sizes, row.scores, "<i8")
                pair_docs = _uncut(row.pair_sizes, row.pair_docs, "<u2")
                for q, terms in enumerate(queries.chosen):
                    pairs = [queries.pairs[p] for p in zip(terms, terms[1:])]
                    least = best[q][-1][0] if len(best[q]) == k else 1
                    found, total = best_in_block([docs[t] for t in terms], [scores[t] for t in terms],
                                                 [pair_docs[p] for p in pairs], [row.pair_max[p] for p in pairs],
                                                 len(row.ids), least)
                    if len(found) > k:  # places are in order of the ids
                        top = np.lexsort((found, -total))[:k]
                        found, total = found[top], total[top]
                    if len(found):
                        hits = [(s, row.ids[at]["id"]) for s, at in zip(total.tolist(), found.tolist())]
                        best[q] = sorted(best[q] + hits, key=_order)[:k]
        rows = [(queries.ids[q], doc, score) for q, hits in enumerate(best) for score, doc in hits]
        yield pd.DataFrame(rows, columns=["query", "id", "score"], dtype=object)

    return lists.mapInPandas(find, f"query {query_type}, id {id_type}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``<query_id>, rank, <id_col>, score``: the ``k`` best documents for each query, from rank 1.

    Only scores above 0 count; equal scores rank by ascending id. Queries with one
    id are one query, a NULL id is an id. Repeated documents are ranked one by
    one. Queries and documents without terms, and empty tables, give no rows.
    """
    index = build_index(docs, id_col, text_col)
    documents, total = index.agg(F.sum("documents"), F.sum("total")).first()
    id_type, query_type = dict(docs.dtypes)[id_col], dict(queries.dtypes)[query_id]
    texts = queries.select(F.col(query_id).alias("id"), F.coalesce(query_text, F.lit("")).cast("binary").alias("text"))
    groups = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES)
    hits = docs.sparkSession.createDataFrame([], f"query {query_type}, id {id_type}, score long")
    for group in range(groups if total else 0):
        asked: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect():
            asked.setdefault(row.id, set()).update(terms_of(bytes(row.text)))
        weighed = _weigh(index, asked, documents)
        hits = hits.unionByName(search(pair_lists(index, weighed, documents, total), weighed, k, id_type, query_type))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
