from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import fingerprints


def test_likeness_follows_shared_text(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(0, 60, 2):
        base = [rng.choice(words) for _ in range(400)]
        rows += [(i, " ".join(base), None, None), (i + 1, " ".join(base[:200] + rng.choices(words, k=200)), None, None)]
    got = documents(rows).select("doc_id", fingerprints.print_column(F.col("text")).alias("p"))
    left, right = got.where("doc_id % 2 = 0"), got.select((F.col("doc_id") - 1).alias("doc_id"), F.col("p").alias("q"))
    near = [r[0] for r in left.join(right, "doc_id").select(fingerprints.likeness(F.col("p"), F.col("q"))).collect()]
    assert all(0.2 < x < 0.8 for x in near) and 0.4 < sum(near) / len(near) < 0.6


def test_equal_texts_have_equal_fingerprints(documents):
    texts = [None, "", "one", "ONE", "a b", "b a", "é " * 100_000]
    got = documents([(i, t, None, None) for i, t in enumerate(texts)]).select(
        fingerprints.as_hex(fingerprints.print_column(F.col("text")))).collect()
    prints = [r[0] for r in got]
    assert prints[0] == prints[1] == "0" * 64 and prints[2] == prints[3] and prints[4] != prints[5]
    assert all(len(p) == 64 for p in prints)


@pytest.mark.parametrize("at_once, pairs, radius", [(8192, 1 << 18, 7), (50, 5, 7), (8192, 1 << 18, 31), (50, 5, 31), (9, 99, 0)])
def test_search_finds_all_within_the_radius(spark, monkeypatch, at_once, pairs, radius):
    monkeypatch.setattr(fingerprints, "QUERY_PRINTS", at_once)
    monkeypatch.setattr(fingerprints, "PAIRS", pairs)
    rng = random.Random(at_once)
    prints = []
    for _ in range(12):
        base = rng.getrandbits(256)
        for _ in range(12):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(256), rng.randint(0, radius))))
    prints += [prints[0]] * 3
    signed = lambda w: w - (1 << 64) if w >> 63 else w
    split = lambda p: [signed(p >> 64 * k & (1 << 64) - 1) for k in range(4)]
    table = spark.createDataFrame([(split(p), 1) for p in prints] + [(None, 1)], "print array<long>, n_near int")
    got = {tuple(r[0]): r[1] for r in fingerprints.near_counts(table, table, radius=radius).collect()}
    assert got == {tuple(split(p)): sum((p ^ q).bit_count() <= radius for q in prints) for p in prints}


def test_lightly_edited_copies_are_near(documents):
    rng = random.Random(2)
    words = [rng.choice([f"w{i}" for i in range(3000)]) for _ in range(400)]
    edited = [*words[:100], "new", *words[101:300], "other", *words[301:]]
    texts = [" ".join(words), " ".join(edited), " ".join(rng.sample(words, 400))]
    prints = documents([(i, t, None, None) for i, t in enumerate(texts)]).select(
        fingerprints.print_column(F.col("text")).alias("print")).checkpoint()
    assert sorted(r["n_near"] for r in fingerprints.near_counts(prints, prints).collect()) == [1, 2, 2]


def test_empty_table(spark):
    table = spark.createDataFrame([], "print array<long>")
    assert fingerprints.near_counts(table, table).count() == 0
