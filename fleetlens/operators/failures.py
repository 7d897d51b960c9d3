"""Task labels that fail in pushes: which fail together, and which few would have caught every broken push."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.covers import greedy_cover

LEAST_PUSHES = 2
_NUMBERING_PARTS = 64  # pushes are numbered within so many parts, each sorted by a task of its own


def label_verdicts(runs: DataFrame, tasks: DataFrame, *by: Column) -> DataFrame:
    """``task_group_id, label, failed`` (and ``by``): whether a label passed or failed in a task group.

    It passed if any run of its tasks completed, and failed if one failed instead;
    labels without either give no row. Repeated rows cannot change that, so
    nothing is de-duplicated.
    """
    per_task = (runs.where(F.col("state").isin("completed", "failed")).groupBy("task_id")
                .agg(F.bool_or(F.col("state") == "completed").alias("passed")))
    labels = tasks.select("task_id", "task_group_id", F.col("tags.label").alias("label"), *by).where("label IS NOT NULL")
    keys = [c for c in labels.columns if c != "task_id"]
    return labels.join(per_task, "task_id").groupBy(*keys).agg((~F.bool_or("passed")).alias("failed"))


def _numbered_groups(verdicts: DataFrame) -> DataFrame:
    """``task_group_id, number``: every task group under an int of its own."""
    part = F.pmod(F.xxhash64("task_group_id"), F.lit(_NUMBERING_PARTS)).cast("int")
    place = F.row_number().over(Window.partitionBy("part").orderBy("task_group_id")) - 1
    return (verdicts.select("task_group_id").distinct().withColumn("part", part)
            .select("task_group_id", (place * _NUMBERING_PARTS + F.col("part")).alias("number")))


def _pairs_of_blocks(blocks: tuple, labels: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a label of the first block and one of the second that fail together at least twice, with their counts.

    ``labels`` has ``block, label, verdicts``; a verdict is twice the task group's
    number, plus 1 if the label failed there.
    """
    first, second = (labels[labels["block"] == block] for block in blocks)
    theirs = np.concatenate([np.empty(0, np.int32), *second["verdicts"]])
    owner = np.repeat(np.arange(len(second)), np.fromiter(map(len, second["verdicts"]), int))
    order = np.argsort(theirs)
    theirs, outcome = theirs[order], 4 * owner[order] + (theirs[order] & 1)
    found = [np.empty((0, 6), int)]
    for x, own in enumerate(first["verdicts"]):
        start, end = np.searchsorted(theirs, own & ~1), np.searchsorted(theirs, own | 1, "right")
        met = end - start  # labels of the second block in the task group of each own verdict
        at = np.arange(met.sum()) + np.repeat(start - np.cumsum(met) + met, met)
        counts = np.bincount(outcome[at] + np.repeat(2 * (own & 1), met), minlength=4 * len(second)).reshape(len(second), 4)
        y = np.flatnonzero(counts[:, 3] >= LEAST_PUSHES)
        if blocks[0] == blocks[1]:
            y = y[y > x]
        found.append(np.column_stack((np.full(len(y), x), y, counts[y])))
    x, y, neither, y_only, x_only, both = np.concatenate(found).T
    return pd.DataFrame({"x": first["label"].to_numpy()[x], "y": second["label"].to_numpy()[y],
                         "both_ran": neither + y_only + x_only + both, "x_failed": x_only + both,
                         "y_failed": y_only + both, "both_failed": both})


def failing_together(verdicts: DataFrame, blocks: int = 16) -> DataFrame:
    """Pairs of labels that fail in the same task groups, with how much more often than by chance.

    Labels that fail at least twice are dealt into ``blocks``, and every two blocks
    are compared where they meet. So each verdict is shuffled ``blocks`` times, as a
    number, and pairs not at all. A task holds two blocks at a time; more blocks
    make them smaller.
    """
    verdict = F.col("number") * 2 + F.col("failed").cast("int")
    labels = (verdicts.join(_numbered_groups(verdicts), "task_group_id").groupBy("label")
              .agg(F.collect_list(verdict).alias("verdicts"), F.count_if("failed").alias("fails"))
              .where(F.col("fails") >= LEAST_PUSHES)
              .withColumn("block", F.pmod(F.xxhash64("label"), F.lit(blocks)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    pairs = (labels.select(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                           "block", "label", "verdicts").groupBy("first", "second")
             .applyInPandas(_pairs_of_blocks, "x string, y string, both_ran long, x_failed long, y_failed long, "
                                              "both_failed long"))
    in_order = F.col("x") < F.col("y")
    pairs = pairs.select(F.least("x", "y").alias("label_a"), F.greatest("x", "y").alias("label_b"), "both_ran",
                         F.when(in_order, F.col("x_failed")).otherwise(F.col("y_failed")).alias("a_failed"),
                         F.when(in_order, F.col("y_failed")).otherwise(F.col("x_failed")).alias("b_failed"), "both_failed")
    lift = F.col("both_failed") * F.col("both_ran") / (F.col("a_failed") * F.col("b_failed"))
    return pairs.withColumn("lift", lift)


def failure_screen(verdicts: DataFrame) -> DataFrame:
    """Per ``project``, labels picked one by one: always the one that fails in most broken task groups not yet caught."""
    picks = greedy_cover(verdicts.where("failed"), "project", "label", "task_group_id")
    return picks.withColumnsRenamed({"newly_covered": "newly_caught", "covered_share": "caught_share"})
