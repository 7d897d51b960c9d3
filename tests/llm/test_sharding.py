"""Shards hold every row once and are equal in bytes, words and rows."""

import zlib

import numpy as np

from fleetlens.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size int"


def rows_of(spark, rows, shards, partitions=7):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(partitions)
    return sharding.shard_documents(docs, shards).collect()


def test_odd_rows_and_places(spark):
    # Made-up texts: NULL and empty ones, repeated rows, a NULL id, letters of several bytes, one very long text.
    rows = [(1, None), (2, ""), (3, "é ñ"), (3, "é ñ"), (None, "a b"), (None, "a b"), (4, "word " * 9000), *((k, f"t {k}") for k in range(9, 60))]
    found = rows_of(spark, rows, 4)
    expected = sorted((k or -1, len((t or "").encode()) + 1, len((t or "").split()), zlib.crc32((t or "").encode())) for k, t in rows)
    assert sorted((r.doc_id or -1, r.size, r.tokens, r.text_crc32) for r in found) == expected
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert rows_of(spark, [], 4) == []


def test_equal_loads_and_whole_groups(spark):
    """A third of the rows are copies of one text, which no shard could hold; smaller groups of copies stay together."""
    rng = np.random.default_rng(5)
    rows = [(k, "copied text " * 20) for k in range(2000)]
    rows += [(10_000 + k, " ".join(["w"] * n) + f" {k // 4}") for k, n in enumerate(np.repeat(rng.integers(1, 300, 1000), 4).tolist())]
    found = rows_of(spark, rows, 16)
    loads = np.zeros((16, 3))
    shards_of = {}
    for r in found:
        loads[r.shard] += (r.size, r.tokens, 1)
        shards_of.setdefault(r.text_crc32, set()).add(r.shard)
    largest = 4 * np.array([max(r.size for r in found if r.doc_id >= 10_000), max(r.tokens for r in found if r.doc_id >= 10_000), 1])
    apart = np.ptp(loads, axis=0)
    assert apart[0] < largest[0] and (apart < 2 * largest + 4).all()  # no fuller than by a group or two
    assert sorted(map(len, shards_of.values()))[:-1] == [1] * 1000 and max(map(len, shards_of.values())) > 3


def test_places_where_the_product_is_highest():
    loads = np.array([[4.0, 1], [1, 4], [2, 2], [3, 1], [1, 3], [1, 1]])
    placed = sharding.place(loads, 2, np.ones(2))
    sums = np.array([loads[placed == s].sum(axis=0) for s in (0, 1)])
    assert np.abs(sums - loads.sum(axis=0) / 2).max() <= 1
    assert len(sharding.place(np.zeros((0, 3)), 3)) == 0 and sharding.place(np.zeros((2, 3)), 3).tolist() == [0, 0]
