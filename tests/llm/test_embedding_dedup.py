from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import embedding_dedup
from tests.llm.test_simhash_dedup import plain_groups


def expected(rows, threshold=0.98):
    """Links and groups by comparing all pairs."""
    links, apart = dict.fromkeys([r[0] for r in rows], 0), {}
    unit = {}
    for i, vector, label in rows:
        ok = vector is not None and len(vector) and None not in vector and np.isfinite(vector).all() and np.any(vector)
        if ok and label is not None:
            v = np.array(vector, np.float32).astype(float)
            unit[i] = (label, v / np.linalg.norm(v))
    ids = sorted(unit)
    root = {i: i for i in links}
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            (la, va), (lb, vb) = unit[a], unit[b]
            if la == lb and len(va) == len(vb) and va @ vb >= threshold:
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("tile_rows", [1024, 10])
def test_links_match_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(tile_rows)
    centres = rng.normal(size=(12, 40))
    rows = []
    for i in range(260):
        vector = centres[i % 12] + rng.normal(size=40) * rng.choice([0, 0.05, 0.12, 0.15])
        rows.append((1000 - i, (vector * rng.choice([1, 3])).astype(np.float32).tolist(), int(rng.integers(2))))
    rows += [(1, None, 1), (2, [], 1), (3, [0.0] * 40, 1), (4, [float("nan")] * 40, 1), (5, [None] * 40, 1),
             (6, [float("inf")] * 40, 1), (7, centres[0].tolist(), None), (8, centres[0].tolist(), None),
             (9, [1.0, 2.0], 1), (10, [2.0, 4.0], 1), (11, [5.0], 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                  "vec_id long, embedding array<float>, label int, component_id int, n int")
    got = {r[0]: tuple(r)[1:] for r in embedding_dedup.near_vectors(table).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>, label int"
    got = embedding_dedup.near_vectors(spark.createDataFrame([(3, [1.0, 0.0], 1)] * 2 + [(4, [0.0, 1.0], 1)], schema))
    assert sorted(map(tuple, got.collect())) == [(3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True)]
    assert embedding_dedup.near_vectors(spark.createDataFrame([], schema)).count() == 0
