from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlens.llm import simhash_dedup
from fleetlens.llm.bits import link_near


def plain_fingerprint(text, size=3):
    """The fingerprint bit by bit, straight from its definition."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if bin(prints[a] ^ prints[b]).count("1") <= radius:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in prints}


def mixed_texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", "  \t\n", "One", "ONE", "one two", "É  x y", "a b c", "A b\x0bC", "word " * 5000]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(rng.choice([1, 4])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("group_rows", [2048, 3])
def test_groups_match_all_pairs(spark, documents, monkeypatch, group_rows):
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", group_rows)
    texts = mixed_texts()
    got = {r["doc_id"]: r for r in simhash_dedup.simhash_groups(
        documents([(100 - i, t, None, None) for i, t in enumerate(texts)])).collect()}
    prints = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints, 2)


def test_repeated_rows_and_null_ids(documents):
    rows = [(5, "same text here", None, None)] * 2 + [(None, "same text here", None, None), (None, "other", None, None)]
    got = sorted(map(tuple, simhash_dedup.simhash_groups(documents(rows)).select("doc_id", "component_id").collect()),
                 key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]


def test_empty_table(documents):
    assert simhash_dedup.simhash_groups(documents([])).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("n", [100, 10**6, 10**10])
def test_every_pair_within_the_radius_is_probed(radius, n):
    rng = np.random.default_rng(radius)
    p = rng.uniform(0.05, 0.95, 64)
    both = np.outer(p, p) * n
    np.fill_diagonal(both, p * n)
    plan = simhash_dedup.plan_search(n, both, radius)
    for _ in range(300):
        flipped = set(rng.choice(64, radius, replace=False).tolist())
        assert any(len(flipped & set(group)) <= t for group, t in plan)


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2, (4000, 64))
    twins = [3, 17, 29, 41, 55]
    bits[:, twins] = bits[:, [3]]
    groups = simhash_dedup.group_bits(4000, (bits.T @ bits).astype(float), 4)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert any(set(twins) <= set(g) for g in groups)


def test_forest_connects_what_all_links_connect():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 9, 120).astype(np.uint64))
    left, right = link_near(prints, 1)
    assert len(left) < len(prints)
    links = {i: int(p) for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for _ in prints:
        for a, b in zip(left, right):
            root[a] = root[b] = min(root[a], root[b])
    assert dict(enumerate(root)) == plain_groups(links, 1)
