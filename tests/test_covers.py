"""Short lists of picks cover everything and stay near the shortest list there is."""

import os
import random
from itertools import combinations

import pytest

from fleetlens.operators.covers import greedy_cover
from fleetlens.plans import coverage_reports


@pytest.mark.parametrize("seed", range(4))
def test_length_against_the_shortest_cover(spark, seed):
    """Made-up sets of up to 12 items, small enough to try every combination."""
    rng = random.Random(seed)
    sets = {f"p{k}": set(rng.sample(range(12), rng.randint(1, 6))) for k in range(9)}
    pairs = spark.createDataFrame([("r", p, i) for p, items in sets.items() for i in items], "r string, pick string, item int")
    picks = [r.pick for r in greedy_cover(pairs, "r", "pick", "item").orderBy("rank").collect()]
    everything = set().union(*sets.values())
    assert set().union(*(sets[p] for p in picks)) == everything
    best = next(n for n in range(1, 10) for c in combinations(sets, n) if set().union(*(sets[p] for p in c)) == everything)
    assert len(picks) <= best * sum(1 / k for k in range(1, max(map(len, sets.values())) + 1))


def test_platforms_cover_all_tier1_suites(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    suites = {}
    for r in coverage_reports.tier_matrix(spark, base).where("tier = 1").collect():
        suites.setdefault(r.revision, {}).setdefault(r.platform, set()).add(r.suite)
    found = sorted(coverage_reports.tier1_platform_cover(spark, base).collect(), key=lambda r: (r.revision, r["rank"]))
    assert {r.revision for r in found} == suites.keys()
    for revision, platforms in suites.items():
        missing = set().union(*platforms.values())
        for r in (r for r in found if r.revision == revision):
            assert r.suites_added == len(platforms[r.platform] & missing) == max(len(s & missing) for s in platforms.values())
            missing -= platforms[r.platform]
        assert not missing and r.suite_share == 1
