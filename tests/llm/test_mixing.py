from __future__ import annotations

import random

import pytest

from fleetlens.llm import mixing


def plain_targets(words, weights, share, most):
    """Share by weight again and again until no source is above its limit."""
    target, rest, free = [0.0] * len(words), share * sum(words), set(range(len(words)))
    while free:
        level = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * level > most * words[i]}
        for i in full or free:
            target[i] = most * words[i] if full else weights[i] * level
            rest -= target[i]
        free -= full or free
    return target


def rows_of_sources(seed, sources):
    rng = random.Random(seed)
    return [(i, "word\x0b" * rng.choice([0, 1, 30, 300]), None, rng.choice(sources)) for i in range(3000)]


@pytest.mark.parametrize("sources", [["a"] * 8 + ["b", "Z", "é", None], ["only"], [f"s{i}" for i in range(9)]])
def test_targets_and_totals(documents, monkeypatch, sources):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rows = rows_of_sources(len(sources), sources)
    got = mixing.mix_sources(documents(rows)).collect()
    names = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len(r[1].split()) for r in rows}
    words = [sum(size[i] for i in size if source[i] == n) for n in names]
    expected = dict(zip(names, plain_targets(words, [(5, 2, 1)[k % 3] for k in range(len(names))], 1.5, 2.0)))
    taken = dict.fromkeys(names, 0)
    for r in got:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == words[names.index(source[r["doc_id"]])]
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] in (0, 1, 2)
        taken[source[r["doc_id"]]] += r["taken"]
    assert len(got) == len(rows)
    for name in names:
        assert abs(taken[name] - expected[name]) <= 300
    again = mixing.mix_sources(documents(rows[::-1])).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_better_documents_are_taken_more_often(spark, documents):
    rows = [(i, "one two three", None, "a" if i % 3 else "b") for i in range(3000)]
    quality = spark.createDataFrame([(i, 4.0 if i % 2 else 0.25) for i in range(3000)], "doc_id long, weight double")
    got = mixing.mix_sources(documents(rows), quality=quality, share=0.4).where("copies > 0").collect()
    assert sum(r["doc_id"] % 2 for r in got) > 0.8 * len(got)


def test_odd_rows(documents):
    assert mixing.mix_sources(documents([])).count() == 0
    got = mixing.mix_sources(documents([(None, None, None, None), (1, "a b", None, "x"), (1, "a b", None, "x")])).collect()
    assert sorted((r["size"], r["source_size"]) for r in got) == [(0, 0), (2, 4), (2, 4)]
