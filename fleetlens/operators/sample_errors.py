"""How far a share measured on a sample of clients can be off.

The Poisson bootstrap counts every client of the sample 0, 1, 2, ... times in each
of many imagined samples. The counts follow from a hash of the client, so all
imagined samples are drawn in one pass, in any partitioning, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import attach

SAMPLES = 400
_TIMES = np.cumsum([exp(-1) / factorial(k) for k in range(12)])  # chance to be drawn at most k times


def drawn_times(keys: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """How often each client (one hash per row) is in each imagined sample (one per column)."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return np.searchsorted(_TIMES, (mixed >> np.uint64(11)) / float(1 << 53), side="right")


def share_intervals(members: DataFrame, group: str, member: str = "client_id", level: float = 0.95,
                    samples: int = SAMPLES) -> DataFrame:
    """``<group>, clients, share, share_low, share_high``: the share of all members that each group has.

    A member counts once per group. The interval holds the middle ``level`` of the
    shares in the imagined samples.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str | None, np.ndarray] = {}
        everyone = np.zeros(samples, np.int64)
        for batch in batches:
            times = drawn_times(batch["key"].to_numpy(), samples)
            everyone += times.sum(axis=0)
            rows = pd.Series(np.repeat(np.arange(len(batch)), batch["groups"].map(len)))
            for name, at in rows.groupby(np.concatenate(batch["groups"].to_numpy()) if len(batch) else []):
                totals[name] = totals.get(name, 0) + times[at.to_numpy()].sum(axis=0)
        for name, drawn in totals.items():
            yield pd.DataFrame({"name": name, "sample": range(samples), "drawn": drawn, "everyone": 0})
        yield pd.DataFrame({"name": None, "sample": range(samples), "drawn": 0, "everyone": everyone})

    each = (members.where(F.col(group).isNotNull()).groupBy(member).agg(F.collect_set(group).alias("groups"))
            .select(F.xxhash64(member).alias("key"), "groups"))
    drawn = (each.mapInPandas(draw, "name string, sample int, drawn long, everyone long").groupBy("name", "sample")
             .agg(F.sum("drawn").alias("drawn"), F.sum("everyone").alias("everyone")))
    everyone = drawn.where("name IS NULL").select("sample", F.col("everyone").alias("of"))
    margin = (1 - level) / 2
    ends = F.percentile(F.try_divide("drawn", "of"), F.array(F.lit(margin), F.lit(1 - margin)))
    intervals = (drawn.where("name IS NOT NULL").join(everyone, "sample").groupBy(F.col("name").alias(group))
                 .agg(ends.alias("ends")))
    counts = each.select(F.explode("groups").alias(group)).groupBy(group).agg(F.count(F.lit(1)).alias("clients"))
    return (attach(counts.join(intervals, group), each.agg(F.count(F.lit(1)).alias("whole")))
            .select(group, "clients", (F.col("clients") / F.col("whole")).alias("share"),
                    F.col("ends")[0].alias("share_low"), F.col("ends")[1].alias("share_high")))
