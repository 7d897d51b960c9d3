"""Labels that fail together and the list of labels that catches every broken push."""

import os
import random

import pytest

from fleetlens.operators import failures
from fleetlens.plans import task_reports
from fleetlens.sources.tables import SCHEMAS


def one_by_one(fails):
    """Labels picked greedily from rows of (project, group, label)."""
    out = []
    for project in {p for p, _, _ in fails}:
        left = {(g, label) for p, g, label in fails if p == project}
        everything, rank, caught = len({g for g, _ in left}), 0, 0
        while left:
            gains = {label: sum(x == label for _, x in left) for _, label in left}
            label = min(gains, key=lambda x: (-gains[x], x))
            groups = {g for g, x in left if x == label}
            left = {(g, x) for g, x in left if g not in groups}
            rank, caught = rank + 1, caught + len(groups)
            out.append((project, rank, label, len(groups), round(caught / everything, 9)))
    return sorted(out, key=repr)


def screened(df):
    return sorted(((r.project, r["rank"], r.label, r.newly_caught, round(r.caught_share, 9)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed,labels", [(1, 6), (2, 25), (3, 60)])
def test_rounds_pick_as_one_by_one(spark, seed, labels):
    """Made-up failures with many ties, a NULL project and passes in between."""
    rng = random.Random(seed)
    fails = {(rng.choice(["a", None, "b"]), f"g{rng.randrange(40)}", f"é{rng.randrange(labels)}") for _ in range(220)}
    rows = [(*f, True) for f in fails] + [("a", "g1", "passes", False), ("c", "g2", "passes", False)]
    verdicts = spark.createDataFrame(rows, "project string, task_group_id string, label string, failed boolean")
    assert screened(failures.failure_screen(verdicts)) == one_by_one(fails)
    assert failures.failure_screen(verdicts.where("NOT failed")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screen_of_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    groups = {r.task_id: (r.project, r.task_group_id, r.label)
              for r in spark.read.parquet(f"{base}/ci_tasks.parquet").select("task_id", "task_group_id", "tags.project", "tags.label").collect()}
    states = {}
    for r in spark.read.parquet(f"{base}/task_runs.parquet").select("task_id", "state").collect():
        if groups.get(r.task_id, (0, 0, None))[2] is not None:
            states.setdefault(groups[r.task_id], set()).add(r.state)
    fails = {key for key, seen in states.items() if "failed" in seen and "completed" not in seen}
    assert screened(task_reports.failure_screen(spark, base)) == one_by_one(fails)


def test_failing_together(spark):
    """Made-up pushes: x and y fail together in g0 and g1, z fails alone; more than 64 pushes where all pass."""
    states = {("g0", "x"): ["failed"], ("g0", "y"): ["failed", "exception"], ("g1", "x"): ["failed"], ("g1", "y"): ["failed"],
              ("g2", "x"): ["failed"], ("g2", "y"): ["failed", "completed"], ("g3", "x"): ["exception"], ("g3", "y"): ["failed"],
              ("g4", "z"): ["failed"], ("g5", "z"): ["failed"], ("g5", "x"): ["failed"], ("g6", None): ["failed"]}
    states |= {(f"p{k}", label): ["completed"] for k in range(300) for label in "xyz"}
    tags = lambda label: (None, None, label, *[None] * 8)
    tasks = [(f"{g}{label}", g, "q", "s", None, tags(label)) for g, label in states]
    runs = [(f"{g}{label}", k, state, *[None] * 8) for (g, label), found in states.items() for k, state in enumerate(found)]
    schema = lambda name: SCHEMAS[name]
    verdicts = failures.label_verdicts(spark.createDataFrame(runs * 2, schema("task_runs")), spark.createDataFrame(tasks * 2, schema("ci_tasks")))
    found = [tuple(r) for r in failures.failing_together(verdicts).collect()]
    assert found == [("x", "y", 303, 3, 2, 2, 2 * 303 / 6)]


@pytest.mark.parametrize("blocks", [1, 3, 16])
def test_pairs_as_counted_one_by_one(spark, blocks):
    """Made-up verdicts of labels that sort differently by code point and by UTF-16 unit, and of NULL groups."""
    rng = random.Random(blocks)
    labels = [f"{start}{k}" for start in ("a", "Z", "é", "\uffee", "\U0001f600") for k in range(6)]
    rows = [(f"g{g}", label, rng.random() < 0.3) for g in range(90) for label in rng.sample(labels, rng.randrange(20))]
    verdicts = spark.createDataFrame(rows + [(None, label, True) for label in labels],
                                     "task_group_id string, label string, failed boolean")
    ran, failed = ({label: {g for g, x, bad in rows if x == label and bad >= least} for label in labels} for least in (0, 1))
    expected = set()
    for a in labels:
        for b in labels:
            both = len(failed[a] & failed[b])
            if a < b and both >= 2:
                n, a_failed, b_failed = len(ran[a] & ran[b]), len(failed[a] & ran[b]), len(ran[a] & failed[b])
                expected.add((a, b, n, a_failed, b_failed, both, both * n / (a_failed * b_failed)))
    found = [tuple(r) for r in failures.failing_together(verdicts, blocks).collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert failures.failing_together(verdicts.where("NOT failed"), blocks).count() == 0


def shuffled_rows(plan):
    """Rows written by the shuffles of a plan that has run."""
    name, below = plan.getClass().getSimpleName(), plan.children()
    if name == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStageExec"):
        children = [plan.plan()]
    else:
        children = [below.apply(k) for k in range(below.size())]
    written = plan.metrics().get("shuffleRecordsWritten")
    return (written.get().value() if written.isDefined() else 0) + sum(map(shuffled_rows, children))


def test_shuffled_rows_grow_with_verdicts(spark):
    """Made-up pushes in which all labels fail: 4,950 pairs over 200 pushes, but only 20,000 verdicts."""
    verdicts = spark.range(200).selectExpr("concat('g', id) AS task_group_id", "explode(sequence(1, 100)) AS k").selectExpr(
        "task_group_id", "concat('label', k) AS label", "true AS failed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = failures.failing_together(verdicts)
        assert {r.both_ran for r in pairs.collect()} == {200}
        rows = shuffled_rows(pairs._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 20_000 <= rows < 4 * 20_000
