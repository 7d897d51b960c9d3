"""Error bars of sampled shares: they hold the share of the whole population as often as they say."""

import os

import numpy as np
import pytest

from fleetlens.operators import sample_errors
from fleetlens.plans import telemetry_reports


def test_intervals_hold_the_true_share():
    """A made-up population of 300 samples: 95% intervals should miss about 15 times."""
    rng = np.random.default_rng(7)
    population = rng.random((300, 900)) < 0.2
    held = 0
    for k, sample in enumerate(population):
        times = sample_errors.drawn_times(rng.integers(0, 1 << 63, 900), 400)
        low, high = np.percentile((times * sample[:, None]).sum(axis=0) / times.sum(axis=0), [2.5, 97.5])
        held += low <= 0.2 <= high
    assert 0.91 <= held / 300 <= 0.98


def test_draws_are_poisson_and_repeatable():
    keys = np.arange(5000)
    times = sample_errors.drawn_times(keys, 50)
    assert (times == sample_errors.drawn_times(keys, 50)).all()
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
    assert abs(np.corrcoef(times[:, 0], times[:, 1])[0, 1]) < 0.05 and abs(np.corrcoef(times[0], times[1])[0, 1]) < 0.5


def test_groups_and_repeats(spark):
    """Made-up clients: half are in a, one in ten in both; rows repeat; partitioning changes nothing."""
    rows = [(f"c{k}", g) for k in range(1000) for g in ("a", "b") if (k % 2 == 0) == (g == "a") or k % 10 == 0]
    members = spark.createDataFrame(rows * 2 + [("c1", None)], "client_id string, build_group string")
    found = {r.build_group: tuple(r)[1:] for r in sample_errors.share_intervals(members.repartition(5), "build_group").collect()}
    assert {g: v[:2] for g, v in found.items()} == {"a": (500, 0.5), "b": (600, 0.6)}
    for _, share, low, high in found.values():
        assert low < share < high and 0.04 < high - low < 0.09  # four standard errors of 1.6 percent
    again = {r.build_group: tuple(r)[1:] for r in sample_errors.share_intervals(members.repartition(2), "build_group").collect()}
    assert again == found
    assert sample_errors.share_intervals(members.limit(0), "build_group").count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_windows_versions(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    counts = {r.build_group: r.clients for r in telemetry_reports.windows_version_distribution(spark, base).collect()}
    found = telemetry_reports.windows_version_intervals(spark, base).collect()
    assert {r.build_group: r.clients for r in found} == counts
    assert all(0 <= r.share_low <= r.share <= r.share_high <= 1 for r in found)
