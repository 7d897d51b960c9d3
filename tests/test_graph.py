"""Dependency depth and critical paths against a brute-force walk of the graph."""

import datetime as dt
import os
import random
import sys
import threading

import pytest

from fleetlens.operators import graph


def _brute_depths(rows):
    ids = {r["taskId"] for r in rows}
    deps = {r["taskId"]: [d for d in set(r["dependencies"] or []) if d in ids and d != r["taskId"]] for r in rows}
    memo, state = {}, {}

    def depth(x):
        if x in memo:
            return memo[x]
        if state.get(x) == 1:
            return None
        state[x] = 1
        ds = [depth(d) for d in deps[x]]
        state[x] = 2
        memo[x] = None if any(d is None for d in ds) else (0 if not ds else 1 + max(ds))
        return memo[x]

    result = {}

    def run():
        sys.setrecursionlimit(1_000_000)
        for x in deps:
            result[x] = depth(x)

    threading.stack_size(256 * 1024 * 1024)
    t = threading.Thread(target=run)
    t.start()
    t.join()
    return result


@pytest.mark.parametrize("folder,at_once", [("sf0.01", 10_000), ("odd", 10_000), ("sf0.01", 3), ("sf0.1", 20)])
def test_depth_matches_brute_force(spark, data_root, folder, at_once, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_AT_ONCE", at_once)
    monkeypatch.setattr(graph, "FOLD", 2)
    path = os.path.join(data_root, folder, "task_defs.parquet")
    defs = spark.read.parquet(path)
    want = _brute_depths([r.asDict() for r in defs.select("taskId", "dependencies").collect()])
    assert {r["task_id"]: r["depth"] for r in graph.dependency_depth(defs).collect()} == want


@pytest.mark.parametrize("seed", range(3))
def test_links_in_any_direction(spark, seed, monkeypatch):
    """Made-up tasks whose prerequisites may be newer and in any group, with cycles across groups."""
    monkeypatch.setattr(graph, "LINKS_AT_ONCE", 5)
    monkeypatch.setattr(graph, "FOLD", 3)
    rng, t0 = random.Random(seed), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    order = rng.sample(range(200), 200)
    rows = [(f"t{i}", rng.choice([None, *(f"g{k}" for k in range(30))]), t0 + dt.timedelta(minutes=i // 2),
             [f"t{order[rng.randrange(place)]}" for _ in range(rng.randrange(4))] if place else None)
            for place, i in enumerate(order)]
    rows += [("x", "g1", t0, ["y", "t5"]), ("y", "g2", None, ["x"]), ("z", "g3", t0, ["y"]), ("w", "g4", t0, ["t7"])]
    defs = spark.createDataFrame(rows, "taskId string, taskGroupId string, created timestamp, dependencies array<string>")
    want = _brute_depths([{"taskId": r[0], "dependencies": r[3]} for r in rows])
    assert {r["task_id"]: r["depth"] for r in graph.dependency_depth(defs).collect()} == want
    assert want["x"] is want["z"] is None and max(d for d in want.values() if d is not None) > 5


def test_cycles_and_missing_deps(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up definitions for the test: a -> b -> c -> b is a cycle; d has an unknown prerequisite.
    rows = [("a", "g", t0, ["b"]), ("b", "g", t0, ["c"]), ("c", "g", t0, ["b", "c"]),
            ("d", "g", t0, ["zzz", "e", "e"]), ("e", "g", t0, None), ("f", "h", t0, [])]
    defs = spark.createDataFrame(rows, "taskId string, taskGroupId string, created timestamp, "
                                       "dependencies array<string>")
    got = {r["task_id"]: r for r in graph.dependency_depth(defs).collect()}
    assert got["a"]["depth"] is None and got["b"]["depth"] is None and got["c"]["depth"] is None
    assert got["d"]["depth"] == 1 and got["d"]["known_deps"] == 1 and got["d"]["missing_deps"] == 1
    assert got["e"]["depth"] == 0 and got["f"]["depth"] == 0 and got["c"]["known_deps"] == 1


def test_critical_path_small_graph(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up tasks: x (10 s) <- y (5 s), x <- z (1 s), y <- w (2 s): longest chain x, y, w = 17 s.
    defs = spark.createDataFrame(
        [("x", "g", t0, None), ("y", "g", t0, ["x"]), ("z", "g", t0, ["x"]), ("w", "g", t0, ["y", "z"])],
        "taskId string, taskGroupId string, created timestamp, dependencies array<string>")
    def run(task, secs):
        return (task, 0, t0, t0 + dt.timedelta(seconds=secs))
    runs = spark.createDataFrame([run("x", 10), run("y", 5), run("z", 1), run("w", 2)],
                                 "task_id string, run_id bigint, started timestamp, resolved timestamp")
    row = graph.group_critical_path(defs, runs).collect()[0]
    assert (row["critical_path_ms"], row["tasks_on_path"], row["end_task_id"]) == (17000, 3, "w")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_depth_matches_brute_force(spark, data_root, folder):
    defs = spark.read.parquet(os.path.join(data_root, folder, "task_defs.parquet"))
    rows = [r.asDict() for r in defs.select("taskId", "taskGroupId", "dependencies").collect()]
    group = {r["taskId"]: r["taskGroupId"] for r in rows}
    local = [{"taskId": r["taskId"],
              "dependencies": [d for d in (r["dependencies"] or [])
                               if d in group and group[r["taskId"]] is not None and group[d] == group[r["taskId"]]]}
             for r in rows]
    want = _brute_depths(local)
    outside = {r["taskId"]: len({d for d in (r["dependencies"] or []) if d in group and d != r["taskId"]})
               - len(set(x["dependencies"]) - {r["taskId"]})
               for r, x in zip(rows, local)}
    got = {r["task_id"]: r for r in graph.group_dependency_depth(defs).collect()}
    assert {k: v["group_depth"] for k, v in got.items()} == want
    assert {k: v["outside_deps"] for k, v in got.items()} == outside
    assert any(v["outside_deps"] > 0 for v in got.values()) or folder == "odd"
